"""Stamping, id assignment and conforming rows to the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.schemas import TEXT_LIMIT


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def batch_utc_date() -> Column:
    """The UTC date of the current micro-batch.

    In a streaming plan Spark pins `current_timestamp()` to the batch time kept
    in the offset log, so a replayed batch gets the same date as its first run.
    """
    return utc_date(F.current_timestamp())


def date_literal(day: dt.date | str | None) -> Column:
    """A date literal; None means today's UTC date, taken once so a whole write shares it."""
    if day is None:
        day = utc_today()
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day).cast("date")


def stamp_load_date(rows: DataFrame, load_date: dt.date | str | None = None, column: str = "created_at") -> DataFrame:
    """Add the load date; one value for every row of the write."""
    return rows.withColumn(column, date_literal(load_date))


def assign_row_ids(rows: DataFrame, column: str = "id") -> DataFrame:
    """Prefix a 64-bit id that is unique within the frame but not consecutive.

    Ids come from the partition number and the row's position in it, so no
    shuffle or driver round trip is needed.
    """
    return rows.select(F.monotonically_increasing_id().alias(column), *rows.columns)


def text_fits(column: str, limit: int = TEXT_LIMIT) -> Column:
    """True when the text has at most `limit` characters (code points); null fits."""
    return F.col(column).isNull() | (F.length(F.col(column)) <= limit)


def text_fits_all(columns: Sequence[str], limit: int = TEXT_LIMIT) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & text_fits(c, limit)
    return cond


def too_long_reason(columns: Sequence[str], limit: int = TEXT_LIMIT) -> Column:
    """Name of the first over-long text column as `<name>_too_long`, else null."""
    branches = None
    for c in columns:
        cond = F.col(c).isNotNull() & (F.length(F.col(c)) > limit)
        branches = F.when(cond, F.lit(f"{c}_too_long")) if branches is None else branches.when(cond, F.lit(f"{c}_too_long"))
    return branches


def first_null_reason(columns: Sequence[str]) -> Column:
    """Name of the first null column among `columns`, in order, else null."""
    branches = None
    for c in columns:
        cond = F.col(c).isNull()
        branches = F.when(cond, F.lit(c)) if branches is None else branches.when(cond, F.lit(c))
    return branches


def all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def stored_prediction(prediction: Column) -> Column:
    """Round a price half to even and store it as a whole number."""
    return F.bround(prediction, 0).cast("long")


def conform_answers(answers: DataFrame, id_column: str = "id", prediction_column: str = "prediction") -> DataFrame:
    """Fit answers to the answers table: id as decimal text, prediction rounded half to even.

    Adds `stored_id`, `stored_prediction` and `accepted` (the id text fits the
    table's text limit).  Nulls stay null.
    """
    return (
        answers.withColumn("stored_id", F.col(id_column).cast("string"))
        .withColumn("stored_prediction", stored_prediction(F.col(prediction_column)))
        .withColumn("accepted", text_fits("stored_id"))
    )


def conform_listings(listings: DataFrame, text_columns: Sequence[str] = ("city", "street")) -> DataFrame:
    """Flag listings whose text fits the listings table; values are not trimmed or changed."""
    return listings.withColumn("accepted", text_fits_all(text_columns))
