"""Distributed 1-based ranking over a global sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in `order` without moving them into one partition.

    The rows are range-partitioned and sorted, each row learns its position
    inside its partition, and a small table of per-partition row counts
    (one row per partition) gives every partition its starting offset.  The
    sorted rows are checkpointed: both uses must see the same partitions.
    """
    s = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()).checkpoint()
    s = s.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    out = s.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_local", "_offset")
