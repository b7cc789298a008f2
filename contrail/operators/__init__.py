"""Generic DataFrame operators: lookups, quality checks, versions, graphs, sketches, sampling and models."""
