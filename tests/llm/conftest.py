"""Small made-up document tables with odd rows for the text-corpus operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from prose import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, print string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, repeated and very long texts, a null id, and extra columns whose names operators use inside."""
    texts = [None, "", " \n ", "one", prose(1, 200), prose(1, 200), prose(2, 30_000), "é" * 5000, prose(3, 60)]
    rows = [(i, t, "en", "s", len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(4, 80), None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
