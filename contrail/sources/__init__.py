"""Readers and writers: Parquet tables, landed CSV files, staged copies and JDBC."""
