"""JDBC append and read-back against an embedded in-process Derby database (no server, no port)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from contrail.sources.jdbc import jdbc_append, jdbc_scan

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_twice_then_overwrite(spark):
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex[:8]};create=true"
    rows = spark.range(1, 101).select(F.col("id"), (F.col("id") * 1.5).alias("distance"))
    jdbc_append(rows, url, "SERVING", DERBY, mode="append", writers=2)
    jdbc_append(rows, url, "SERVING", DERBY, mode="append")
    assert jdbc_scan(spark, url, "SERVING", DERBY).count() == 200
    jdbc_append(rows, url, "SERVING", DERBY, mode="overwrite")
    back = jdbc_scan(spark, url, "SERVING", DERBY, partition_column="ID", lower_bound=1, upper_bound=100, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in back.collect()) == list(range(1, 101))
