"""Consecutive positions in a sort order, without a single-task window.

A window with no partition key (or a few keys) puts every row of a group in
one task.  Here the frame is sorted with range partitioning, which spreads it
over many tasks, checkpointed to the shared folder so that every later pass
sees the same rows in the same places, and numbered from per-partition sizes:
only one small row per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small
from flatcast.session import shared_folder


def with_positions(frame: DataFrame, order: Sequence[Column], name: str = "_pos") -> DataFrame:
    """`frame` plus `name`, the row's position 0..n-1 in `order`.

    `order` must be a total order up to identical rows; identical rows are
    interchangeable, so their positions are too.
    """
    spark = frame.sparkSession
    shared_folder(spark)
    sorted_rows = (
        frame.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # Persisted first, so the sort runs once for both the count and the write.
        ordered = sorted_rows.checkpoint()
    finally:
        sorted_rows.unpersist()
    sizes = sorted(
        (r["_pid"], r["_n"], r["_first"])
        for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).collect()
    )
    offsets, start = [], 0
    for pid, n, first in sizes:
        offsets.append((pid, start, first))
        start += n
    table = F.broadcast(spark.createDataFrame(offsets, "_pid int, _start long, _first long"))
    return ordered.join(table, "_pid").select(
        *frame.columns, (F.col("_start") + F.col("_mid") - F.col("_first")).alias(name)
    )


def rank_within(frame: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """0-based rank of each row within its group in `order`, computed without per-group windows."""
    positioned = with_positions(frame, [*[F.col(g).asc_nulls_first() for g in groups], *order], "_pos")
    starts = positioned.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    return (
        positioned.join(broadcast_if_small(starts), list(groups))
        .withColumn(name, (F.col("_pos") - F.col("_start")).cast("int"))
        .drop("_pos", "_start")
    )
