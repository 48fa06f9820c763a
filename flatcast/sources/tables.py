"""Stored tables.

A table folder holds one Parquet dataset per table, named `<table>.parquet`.
The same tables can live in a database reached over JDBC; the JDBC helpers
read in parallel ranges of a column and append with one transaction per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTINGS_TABLE = "flat_listings"
ANSWERS_TABLE = "stored_answers"
LISTING_MESSAGES = "listing_messages"
REQUEST_MESSAGES = "request_messages"
CITY_DICTIONARY = "city_names"
STREET_DICTIONARY = "street_names"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


MISSING_DATA = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def is_missing_data(exc: AnalysisException) -> bool:
    """True when a read failed because the folder does not exist or holds no files."""
    return (exc.getCondition() or "") in MISSING_DATA


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table; an empty or missing folder gives an empty frame with `schema`."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if is_missing_data(exc):
            return spark.createDataFrame([], schema)
        raise


def read_in_date_ranges(rows: DataFrame, column: str = "created_at", ranges: int = 8) -> DataFrame:
    """The same rows, read as up to `ranges` spans of `column` side by side.

    Each span is a filter that reaches the scan, so a table stored by date
    reads every folder once.  Rows without a date come with the first span.
    """
    ends = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if ends["lo"] is None:
        return rows
    days = (ends["hi"] - ends["lo"]).days + 1
    starts = sorted({ends["lo"] + dt.timedelta(days=days * i // ranges) for i in range(1, ranges)} - {ends["lo"]})
    date = F.col(column)
    if not starts:
        return rows
    spans = [date.isNull() | (date < F.lit(starts[0]))]
    spans += [(date >= F.lit(a)) & (date < F.lit(b)) for a, b in zip(starts, starts[1:])]
    spans += [date >= F.lit(starts[-1])]
    return reduce(DataFrame.unionAll, [rows.where(span) for span in spans])


def row_count(rows: DataFrame) -> DataFrame:
    """One row: row_count and is_empty, for write reports and empty-input checks."""
    return rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("is_empty", F.col("row_count") == 0)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = "created_at",
    num_partitions: int = 8,
    bounds: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Read a whole table over JDBC, in `num_partitions` parallel ranges of `partition_column`.

    Without `bounds`, the column's min and max are fetched by a one-row query
    that runs in the database.  An empty table gives an empty frame.
    """

    def load(**options: str) -> DataFrame:
        # A reader keeps every option it was given, so each load has its own.
        return spark.read.format("jdbc").option("url", url).options(**properties).options(**options).load()

    if partition_column is None:
        return load(dbtable=table)
    if bounds is None:
        ends = load(query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}").first()
        if ends is None or ends["lo"] is None:
            return load(dbtable=table)
        bounds = (ends["lo"], ends["hi"])
    return load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(bounds[0]),
        upperBound=str(bounds[1]),
        numPartitions=str(num_partitions),
    )


def append_jdbc(rows: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append rows to a database table, one transaction per task (at-least-once on retry)."""
    rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).options(**properties).save()
