"""Location codes: city and street coded 0, 1, ... by falling frequency.

Ties are broken by label order; a null or unseen value gets the code equal to
the number of labels.  The codes are a fitted Spark ML `StringIndexerModel`,
kept with the regressor in the saved pipeline so that scoring uses the
training codes and never re-learns them from the rows it scores.

The indexer keeps its labels on the driver and in the model, so its size grows
with the number of distinct cities and streets, not with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatcast.operators.ordering import rank_within
from flatcast.schemas import LOCATION_COLUMNS


def location_indexer(
    input_columns: Sequence[str] = LOCATION_COLUMNS,
    output_columns: Sequence[str] | None = None,
    handle_invalid: str = "keep",
) -> StringIndexer:
    """An unfitted indexer over all location columns at once (one pass to fit).

    Codes are named `<column>_index` unless `output_columns` says otherwise.
    """
    outputs = list(output_columns) if output_columns is not None else [f"{c}_index" for c in input_columns]
    return StringIndexer(
        inputCols=list(input_columns),
        outputCols=outputs,
        handleInvalid=handle_invalid,
        stringOrderType="frequencyDesc",
    )


def fit_location_codes(rows: DataFrame, input_columns: Sequence[str] = LOCATION_COLUMNS) -> StringIndexerModel:
    return location_indexer(input_columns).fit(rows)


def with_handling(model: StringIndexerModel, handle_invalid: str) -> StringIndexerModel:
    """A copy of the fitted codes that keeps (`keep`) or drops (`skip`) null and unseen values."""
    return model.copy().setHandleInvalid(handle_invalid)


def code_table(spark: SparkSession, model: StringIndexerModel, input_columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """The fitted labels as rows (column, label, code)."""
    rows = [
        (name, label, code)
        for name, labels in zip(input_columns, model.labelsArray)
        for code, label in enumerate(labels)
    ]
    schema = T.StructType(
        [
            T.StructField("column", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("code", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def label_counts(rows: DataFrame, input_columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """(column, label, rows) for every non-null value of every location column.

    The columns are stacked and counted in one aggregation with map-side
    combining, so a hot city costs one partial count per task.
    """
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in input_columns])
        ).alias("s")
    ).select("s.column", "s.label")
    return stacked.where(F.col("label").isNotNull()).groupBy("column", "label").agg(F.count(F.lit(1)).alias("rows"))


def ranked_codes(counts: DataFrame, group_columns: Sequence[str] = ("column",)) -> DataFrame:
    """Code each label by falling count, ties by label, within each group.

    The input holds one row per distinct label.  Codes are ranks from a
    distributed sort, so no task holds all labels of a column, however many
    spellings the data carries.
    """
    return rank_within(counts, group_columns, [F.col("rows").desc(), F.col("label").asc()], "code")


def category_codes(rows: DataFrame, input_columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """(column, label, code, rows) for the training rows, without a driver round trip."""
    return ranked_codes(label_counts(rows, input_columns)).select("column", "label", "code", "rows")
