"""Hand-kept dictionaries of city and street names.

Repeated rows are kept: they act as sampling weights for the generator.
Dictionaries may be CSV files with a header (values read as text) or Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dictionary(spark: SparkSession, path: str, column: str) -> DataFrame:
    """One row per dictionary row: the named column exactly as stored.

    CSV values are read as text with spaces kept; with Spark's CSV defaults an
    empty field reads as null.
    """
    if path.lower().endswith(".csv"):
        frame = spark.read.option("header", True).csv(path)
    else:
        frame = spark.read.parquet(path)
    return frame.select(column)


def dictionary_weights(values: DataFrame, column: str, source: str) -> DataFrame:
    """(source, value, rows, share) for every distinct value; null is a value of its own.

    The dictionary's row total is one scalar taken first, so the shares need
    no global window or join.
    """
    total = values.count()
    counts = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.lit(source).alias("source"), "value", "rows", (F.col("rows") / F.lit(float(max(total, 1)))).alias("share")
    )
