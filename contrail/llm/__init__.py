"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``pages`` table; ``jobs``
applies them to the tables of a data folder with production parameters.
"""
