"""Distributed generation of synthetic listings and requests.

Every value is a salted 64-bit hash of (seed, column, id), so a row depends
only on its id and the parameters: the same parameters give the same rows
under any partitioning, and rows are generated in parallel from
`spark.range`.  City and street are drawn with replacement from dictionary
rows (repeated rows weigh more) by hashing to a row position and joining the
positioned dictionary, broadcast when it is measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small
from flatcast.operators.ordering import with_positions

FLOOR_RANGE = (1, 20)
ROOMS_RANGE = (1, 5)
PRICE_RANGE = (1_000_000, 10_000_000)
ROWS_PER_PARTITION = 2_000_000


def uniform_int(seed: int, tag: str, low: int, high: int) -> Column:
    """A uniform integer on [low, high] from the row's id."""
    span = high - low + 1
    return (F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("id")), F.lit(span))).cast("long")


def positioned(values: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each dictionary row with a consecutive position `_pos` in `order`.

    `order` must name every column, so that rows tying on it are identical
    and any of them may take either position.  A row-id tiebreak lets the
    range partitioner split a value repeated very often across tasks.
    """
    tied = values.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie")]
    return with_positions(tied, keys).drop("_tie")


def draw_from(rows: DataFrame, dictionary: DataFrame, column: str, output: str, seed: int, order: Sequence[str]) -> DataFrame:
    """Add `output`, drawn uniformly over the dictionary's rows (with replacement)."""
    size = dictionary.count()
    if size == 0:
        return rows.withColumn(output, F.lit(None).cast("string"))
    lookup = positioned(dictionary, order).select(F.col("_pos"), F.col(column).alias(output))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit(output), F.col("id")), F.lit(size))
    return rows.withColumn("_pos", pick).join(broadcast_if_small(lookup), "_pos", "left").drop("_pos")


def synthesize(
    spark: SparkSession,
    cities: DataFrame,
    streets: DataFrame,
    n: int,
    seed: int = 42,
    id_offset: int = 0,
    with_price: bool = True,
    city_column: str = "city",
    street_column: str = "street_name",
) -> DataFrame:
    """n synthetic listings (or requests, without price), ids id_offset .. id_offset + n - 1."""
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION)) if n else 1
    rows = spark.range(id_offset, id_offset + n, 1, parts)
    rows = draw_from(rows, cities, city_column, "city", seed, [city_column, *[c for c in cities.columns if c != city_column]])
    rows = draw_from(rows, streets, street_column, "street", seed, [street_column, *[c for c in streets.columns if c != street_column]])
    cols = [
        F.col("id"),
        F.col("city"),
        F.col("street"),
        uniform_int(seed, "floor", *FLOOR_RANGE).cast("int").alias("floor"),
        uniform_int(seed, "rooms", *ROOMS_RANGE).cast("int").alias("rooms"),
    ]
    if with_price:
        cols.append(uniform_int(seed, "price", *PRICE_RANGE).alias("price"))
    return rows.select(*cols)
