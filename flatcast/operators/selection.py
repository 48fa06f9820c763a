"""Selecting the trainer's rows from the stored listings table.

The training window keeps `created_at >= as_of - 28 days` with no upper bound,
so it spans 29 dates through `as_of` and keeps any later date too.  Training
rows are window rows with city, street, floor, rooms and price all present;
empty strings count as present and repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.functions.columns import all_present, date_literal, first_null_reason
from flatcast.schemas import REQUIRED_LISTING_FIELDS, STORED_LISTING_COLUMNS

WINDOW_DAYS = 28


def latest_load_date(listings: DataFrame, column: str = "created_at") -> dt.date | None:
    """The latest load date in the table; the default run date of the trainer."""
    return listings.agg(F.max(column)).first()[0]


def resolve_as_of(listings: DataFrame, as_of: dt.date | str | None) -> dt.date | None:
    if as_of is None:
        return latest_load_date(listings)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def in_window(as_of: dt.date | str | None, days: int = WINDOW_DAYS):
    """Condition `created_at >= as_of - days`; no `as_of` (an empty table) selects nothing."""
    if as_of is None:
        return F.lit(False)
    return F.col("created_at") >= F.date_sub(date_literal(as_of), days)


def recent_window(listings: DataFrame, as_of: dt.date | str | None, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows loaded on or after `as_of - days`; null dates drop."""
    return listings.where(in_window(as_of, days))


def known_location(listings: DataFrame) -> DataFrame:
    """Rows whose city and street are both present; empty strings pass."""
    return listings.where(F.col("city").isNotNull() & F.col("street").isNotNull())


def usable(listings: DataFrame) -> DataFrame:
    """Rows with every field the model needs."""
    return listings.where(all_present(REQUIRED_LISTING_FIELDS))


def training_rows(listings: DataFrame, as_of: dt.date | str | None, days: int = WINDOW_DAYS) -> DataFrame:
    """The rows the trainer learns from, all six stored columns unchanged."""
    return usable(recent_window(listings, as_of, days)).select(*STORED_LISTING_COLUMNS)


def training_rejects(listings: DataFrame, as_of: dt.date | str | None, days: int = WINDOW_DAYS) -> DataFrame:
    """Window rows set aside because a required field is null, with the first such field."""
    window = recent_window(listings, as_of, days).select(*STORED_LISTING_COLUMNS)
    return window.where(~all_present(REQUIRED_LISTING_FIELDS)).withColumn(
        "reason", first_null_reason(REQUIRED_LISTING_FIELDS)
    )


def select_feature_columns(rows: DataFrame) -> DataFrame:
    """Drop the load date; keep locations, the numeric features in table order, and price."""
    numeric = [c for c in rows.columns if c not in ("price", "city", "street", "created_at", "key")]
    return rows.select("city", "street", *numeric, "price")


def window_summary(listings: DataFrame, as_of: dt.date | str | None, days: int = WINDOW_DAYS) -> DataFrame:
    """Row counts at each stage of training-row selection.

    The whole table is only counted, which reads no column.  The window is
    first reduced to its (city, street) pairs, so that distinct values are
    counted over pairs instead of over copies of every row.
    """
    training = all_present(REQUIRED_LISTING_FIELDS)
    pairs = (
        recent_window(listings, as_of, days)
        .groupBy("city", "street")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(training).alias("usable"))
    )
    located = F.col("city").isNotNull() & F.col("street").isNotNull()

    def total(rows) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0).cast("bigint"))

    return pairs.agg(
        F.lit(listings.count()).cast("bigint").alias("table_rows"),
        total(F.col("rows")).alias("window_rows"),
        total(F.when(located, F.col("rows"))).alias("located_rows"),
        total(F.col("usable")).alias("training_rows"),
        F.count_distinct(F.when(F.col("usable") > 0, F.col("city"))).alias("distinct_cities"),
        F.count_distinct(F.when(F.col("usable") > 0, F.col("street"))).alias("distinct_streets"),
    )
