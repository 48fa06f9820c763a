"""Train/test splits.

The repeatable split hashes a row's own values with a salt, so equal rows land
on the same side and the result does not depend on partitioning or row order.
It uses md5, which other engines share, so an outside check can recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "\u001f"
_NULL_MARK = "\u0000"


def row_bucket(columns: Sequence[str], salt: int | str = 42, buckets: int = 100) -> Column:
    """A bucket in [0, buckets) from md5 of the salt and the columns' text."""
    parts = [F.lit(str(salt))] + [F.coalesce(F.col(c).cast("string"), F.lit(_NULL_MARK)) for c in columns]
    digest = F.md5(F.concat_ws(_SEPARATOR, *parts))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def hash_side(columns: Sequence[str], salt: int | str = 42, train_share: float = 0.8) -> Column:
    """'train' for about `train_share` of rows, 'test' for the rest, by row values."""
    cut = int(round(train_share * 100))
    return F.when(row_bucket(columns, salt) < cut, F.lit("train")).otherwise(F.lit("test"))


def hash_split(rows: DataFrame, columns: Sequence[str] | None = None, salt: int | str = 42, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) by a hash of the row values."""
    cols = list(columns) if columns is not None else rows.columns
    side = hash_side(cols, salt, train_share)
    return rows.where(side == "train"), rows.where(side == "test")


def with_hash_side(rows: DataFrame, columns: Sequence[str] | None = None, salt: int | str = 42, train_share: float = 0.8, column: str = "side") -> DataFrame:
    cols = list(columns) if columns is not None else rows.columns
    return rows.withColumn(column, hash_side(cols, salt, train_share))


def with_random_side(rows: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, column: str = "side") -> DataFrame:
    """Seeded random split, labelled 'train'/'test'; which row goes where depends on partitioning."""
    train, test = rows.randomSplit(list(weights), seed)
    return train.withColumn(column, F.lit("train")).unionByName(test.withColumn(column, F.lit("test")))
