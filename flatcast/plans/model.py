"""The price model: location codes, feature assembly and a regressor in one pipeline.

Saving the whole pipeline keeps the fitted codes and the feature order with
the coefficients, so a request is always coded as the training rows were and
its price never depends on which other requests arrived with it.

A model folder holds every model saved to it: `pipelines/<version>` and, for
people and other jobs, the same codes as a table in `location_codes`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.functions.columns import all_present
from flatcast.operators.categories import code_table, location_indexer
from flatcast.operators.features import feature_assembler
from flatcast.operators.regression import coefficient_rows, linear_regression
from flatcast.schemas import FEATURE_COLUMNS, REQUIRED_REQUEST_FIELDS


def price_pipeline(reg_param: float = 0.1, elastic_net_param: float = 0.0, fit_intercept: bool = True) -> Pipeline:
    return Pipeline(
        stages=[location_indexer(), feature_assembler(), linear_regression(reg_param, elastic_net_param, fit_intercept)]
    )


def fit_price_model(rows: DataFrame, reg_param: float = 0.1, elastic_net_param: float = 0.0, fit_intercept: bool = True) -> PipelineModel:
    """Fit codes and regressor on `rows`; raises on an empty input.

    The rows are read once into memory (spilling to disk) and released after the fit.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            raise ValueError("no training rows: the window holds no usable listing")
        return price_pipeline(reg_param, elastic_net_param, fit_intercept).fit(rows)
    finally:
        rows.unpersist()


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def regressor_of(model: PipelineModel) -> LinearRegressionModel:
    return next(s for s in model.stages if isinstance(s, LinearRegressionModel))


def model_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return coefficient_rows(spark, regressor_of(model), FEATURE_COLUMNS)


def answerable(requests: DataFrame) -> DataFrame:
    """Requests with city, street, floor and rooms all present; the rest get no answer."""
    return requests.where(all_present(REQUIRED_REQUEST_FIELDS))


def predict(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """`keep` columns plus the unrounded `prediction`; a row-wise plan with no shuffle."""
    cols = keep if keep is not None else rows.columns
    return model.transform(rows).select(*cols, "prediction")


def new_version() -> str:
    """A name for a saved model; names sort by time."""
    return f"v{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def save_model(model: PipelineModel, path: str) -> str:
    """Write the model to the folder `path`, where it replaces earlier ones for all who load it from now on.

    Returns its version.  Nothing is deleted, so jobs that still read an earlier
    version go on, and a bad model can be taken back by loading the one before.
    The codes are written last: a version without them was cut short and is
    never loaded.
    """
    version = new_version()
    model.save(f"{path}/pipelines/{version}")
    codes = code_table(SparkSession.active(), indexer_of(model)).withColumn("version", F.lit(version))
    codes.write.mode("append").partitionBy("version").parquet(f"{path}/location_codes")
    return version


def latest_version(path: str) -> str:
    """The version saved last; version names sort by time."""
    return SparkSession.active().read.parquet(f"{path}/location_codes").agg(F.max("version")).first()[0]


def load_model(path: str, version: str | None = None) -> PipelineModel:
    """The given version of the model in `path`, or else the latest."""
    return PipelineModel.load(f"{path}/pipelines/{version or latest_version(path)}")


def saved_codes(path: str, version: str | None = None) -> DataFrame:
    """(column, label, code) of every city and street that a saved model knows."""
    codes = SparkSession.active().read.parquet(f"{path}/location_codes")
    return codes.where(F.col("version") == (version or latest_version(path))).select("column", "label", "code")
