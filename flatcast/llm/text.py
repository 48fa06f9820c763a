"""Words and table helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """`docs` without the rows whose id is in `dropped`; rows without an id stay."""
    return docs.join(broadcast_if_small(dropped.select(id_col)), id_col, "left_anti").select(*docs.columns)
