"""Feature assembly in training order: floor, rooms, city code, street code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.schemas import FEATURE_COLUMNS


def feature_assembler(columns: Sequence[str] = FEATURE_COLUMNS, output: str = "features") -> VectorAssembler:
    """Pack the numeric columns into one vector; a null input raises, so callers filter first."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def features_as_array(rows: DataFrame, column: str = "features") -> DataFrame:
    """Expose the feature vector as an array of doubles."""
    return rows.withColumn(column, vector_to_array(F.col(column)))
