"""Price regressors and their evaluation.

The linear model is Spark ML's `LinearRegression` with standardisation, which
minimises

    (1/2n) sum (price - b - x.beta)^2
        + regParam * (alpha * sum_j s_j |beta_j| + (1 - alpha) / (2 s_y) * sum_j s_j^2 beta_j^2)

with s_j and s_y the population standard deviations of feature j and price.
With few features Spark solves it from one aggregated pass over the rows
(normal equations, or OWL-QN on the aggregated statistics when alpha > 0).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatcast.schemas import FEATURE_COLUMNS, LABEL_COLUMN

# The tuning grid, in grid order: regParam, then fitIntercept, then elasticNetParam.
REG_PARAMS = [0.1, 0.01]
FIT_INTERCEPTS = [False, True]
ELASTIC_NET_PARAMS = [0.0, 0.3, 1.0]
GRID = [(r, i, a) for r in REG_PARAMS for i in FIT_INTERCEPTS for a in ELASTIC_NET_PARAMS]

# The setting that tuning usually picks: an elastic net with an intercept.
WINNER_REG_PARAM = 0.1
WINNER_ELASTIC_NET_PARAM = 0.3

# The iterative solver, used with an absolute penalty, works on aggregated sums,
# so more steps cost no further pass over the rows.
SOLVER_TOLERANCE = 1e-10

TERM_NAMES = ["intercept"] + FEATURE_COLUMNS


def linear_regression(reg_param: float = 0.1, elastic_net_param: float = 0.0, fit_intercept: bool = True) -> LinearRegression:
    return LinearRegression(
        featuresCol="features",
        labelCol=LABEL_COLUMN,
        predictionCol="prediction",
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        fitIntercept=fit_intercept,
        standardization=True,
        tol=SOLVER_TOLERANCE,
    )


def random_forest(max_bins: int = 32, num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> RandomForestRegressor:
    """Random-forest regressor with Spark's default size; `max_bins` must cover every category code."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL_COLUMN,
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )


def coefficient_rows(spark: SparkSession, model: LinearRegressionModel, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per term (intercept first), in price units per unit of the feature."""
    values = [float(model.intercept)] + [float(v) for v in model.coefficients.toArray()]
    names = ["intercept"] + list(features)
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(list(zip(names, values)), schema)


def linear_prediction(intercept: float, weights: Sequence[float], features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """b + sum_j w_j x_j over the named feature columns."""
    expr = F.lit(float(intercept))
    for name, w in zip(features, weights, strict=True):
        expr = expr + F.lit(float(w)) * F.col(name).cast("double")
    return expr


def error_metrics(predictions: DataFrame, label: str = LABEL_COLUMN, prediction: str = "prediction", count_name: str = "rows") -> DataFrame:
    """One row: count, RMSE, MAE and R^2 of unrounded predictions, in one aggregation.

    R^2 = 1 - sum err^2 / sum (price - mean price)^2.  With no rows the
    metrics are null; a constant price gives a null R^2.
    """
    err = F.col(prediction) - F.col(label).cast("double")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    return agg.select(
        F.col("n").alias(count_name),
        F.sqrt("mse").alias("rmse"),
        F.col("mae"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("var") > 0, F.col("var")))).alias("r2"),
    )


def best_setting(rmses: Sequence[float | None], decimals: int | None = 2) -> int:
    """Index of the lowest RMSE (rounded to `decimals` unless None); ties go to the earlier setting."""
    best, best_key = -1, None
    for i, v in enumerate(rmses):
        if v is None or math.isnan(v):
            continue
        key = v if decimals is None else round(v, decimals)
        if best_key is None or key < best_key:
            best, best_key = i, key
    return best
