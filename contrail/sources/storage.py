"""File-system checks through Spark's Hadoop layer, so they work on shared storage and not only local disk."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker is present."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when ``path`` does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class SourceFile(NamedTuple):
    """A file as its folder lists it."""

    path: str
    length: int
    modified: int


def list_files(spark: SparkSession, path: str) -> list[SourceFile]:
    """The file at ``path``, or the files directly in that folder except markers and hidden ones."""
    fs, p = _fs_path(spark, path)
    files = [s for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    return [SourceFile(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in files]


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """The first ``size`` bytes of a file, or all if it is shorter."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        limited = spark.sparkContext._jvm.org.apache.commons.io.input.BoundedInputStream(stream, size)
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(limited))
    finally:
        stream.close()
