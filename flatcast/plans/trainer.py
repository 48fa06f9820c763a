"""Trainer jobs and reports over the stored listings table.

Each public function here takes a session and a table folder (one Parquet
dataset per table) and returns a DataFrame.  `as_of` defaults to the latest
load date in the table; the window keeps the 28 days before it and any later
date.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatcast import reference_sql as R
from flatcast.functions.splits import hash_split, with_hash_side, with_random_side
from flatcast.operators import selection
from flatcast.operators.categories import label_counts, location_indexer, ranked_codes
from flatcast.operators.features import feature_assembler, features_as_array
from flatcast.operators.joins import BROADCAST_ROW_LIMIT
from flatcast.operators.moments import merged_moments, moment_columns, solve_elastic_net
from flatcast.operators.regression import (
    GRID,
    WINNER_ELASTIC_NET_PARAM,
    WINNER_REG_PARAM,
    best_setting,
    error_metrics,
    linear_prediction,
    linear_regression,
    random_forest,
)
from flatcast.plans.market import with_price_slips
from flatcast.plans.model import (
    fit_price_model,
    indexer_of,
    load_model as read_model,
    model_coefficients,
    predict,
    save_model as write_model,
    saved_codes,
)
from flatcast.schemas import FEATURE_COLUMNS, LOCATION_COLUMNS, STORED_LISTING_COLUMNS
from flatcast.session import run_folder
from flatcast.sources.tables import CITY_DICTIONARY, LISTINGS_TABLE, read_table

SPLIT_SALT = 42
# Days of listings that a model is tested on unless a date is given.
TEST_DAYS = 7
VALIDATION_SALT = 4242

# Reference SQL (DuckDB) for the queries below, compared with them in tests.
TRAINING_ROWS_SQL = R.training_rows()
RECENT_WINDOW_SQL = f"SELECT city, street, floor, rooms, price, created_at FROM flat_listings WHERE {R.in_window()}"
KNOWN_LOCATION_SQL = "SELECT city, street, floor, rooms, price, created_at FROM flat_listings WHERE city IS NOT NULL AND street IS NOT NULL"
TRAINING_REJECTS_SQL = f"""SELECT city, street, floor, rooms, price, created_at,
       CASE WHEN city IS NULL THEN 'city' WHEN street IS NULL THEN 'street' WHEN floor IS NULL THEN 'floor'
            WHEN rooms IS NULL THEN 'rooms' ELSE 'price' END AS reason
FROM flat_listings
WHERE {R.in_window()} AND (city IS NULL OR street IS NULL OR floor IS NULL OR rooms IS NULL OR price IS NULL)"""
WINDOW_SUMMARY_SQL = f"""SELECT count(*) AS table_rows,
       count(*) FILTER (WHERE {R.in_window()}) AS window_rows,
       count(*) FILTER (WHERE {R.in_window()} AND city IS NOT NULL AND street IS NOT NULL) AS located_rows,
       (SELECT count(*) FROM ({TRAINING_ROWS_SQL}) t) AS training_rows,
       (SELECT count(DISTINCT city) FROM ({TRAINING_ROWS_SQL}) t) AS distinct_cities,
       (SELECT count(DISTINCT street) FROM ({TRAINING_ROWS_SQL}) t) AS distinct_streets
FROM flat_listings"""
FEATURE_COLUMNS_SQL = f"SELECT city, street, floor, rooms, price FROM ({TRAINING_ROWS_SQL}) t"
LOCATION_CODES_SQL = R.location_codes(TRAINING_ROWS_SQL)
ASSEMBLED_FEATURES_SQL = f"""WITH codes AS ({LOCATION_CODES_SQL}),
     n AS (SELECT "column", count(*) AS labels FROM codes GROUP BY "column")
SELECT t.price, [CAST(t.floor AS DOUBLE), CAST(t.rooms AS DOUBLE),
                 CAST(COALESCE(c.code, (SELECT labels FROM n WHERE "column" = 'city')) AS DOUBLE),
                 CAST(COALESCE(s.code, (SELECT labels FROM n WHERE "column" = 'street')) AS DOUBLE)] AS features
FROM ({TRAINING_ROWS_SQL}) t
LEFT JOIN codes c ON c."column" = 'city' AND c.label = t.city
LEFT JOIN codes s ON s."column" = 'street' AND s.label = t.street"""
HASH_SPLIT_SQL = f"""SELECT city, street, floor, rooms, price, created_at,
       CASE WHEN (('0x' || substr(md5(concat_ws(chr(31), '42', CAST(city AS VARCHAR), CAST(street AS VARCHAR), CAST(floor AS VARCHAR),
                  CAST(rooms AS VARCHAR), CAST(price AS VARCHAR), CAST(created_at AS VARCHAR))), 1, 8))::BIGINT % 100) < 80
            THEN 'train' ELSE 'test' END AS side
FROM ({TRAINING_ROWS_SQL}) t"""


def _listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LISTINGS_TABLE).select(*STORED_LISTING_COLUMNS)


def _training(spark: SparkSession, tables: str, as_of: dt.date | str | None) -> DataFrame:
    listings, day = _window_input(spark, tables, as_of)
    return selection.training_rows(listings, day)


def _window_input(spark: SparkSession, tables: str, as_of: dt.date | str | None) -> tuple[DataFrame, dt.date | None]:
    listings = _listings(spark, tables)
    return listings, selection.resolve_as_of(listings, as_of)


def filter_recent_window(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stored listings loaded in the 28 days before the run date, or later."""
    listings, day = _window_input(spark, tables, as_of)
    return selection.recent_window(listings, day)


def filter_known_location(spark: SparkSession, tables: str) -> DataFrame:
    """Stored listings whose city and street are both present."""
    return selection.known_location(_listings(spark, tables))


def training_set(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The rows the trainer learns from: window, known location, no null feature or price."""
    return _training(spark, tables, as_of)


def training_rejects(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Window rows set aside because a required field is null, with the first null field."""
    listings, day = _window_input(spark, tables, as_of)
    return selection.training_rejects(listings, day)


def training_window_summary(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Counts of rows at each stage of training-row selection."""
    listings, day = _window_input(spark, tables, as_of)
    return selection.window_summary(listings, day)


def select_feature_columns(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Training rows reduced to locations, numeric features in table order, and price."""
    return selection.select_feature_columns(_training(spark, tables, as_of))


def category_codes(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, model_path: str | None = None) -> DataFrame:
    """The city and street codes stored with a price model, and how many training rows have each: column, label, code, rows.

    Without `model_path`, a model is fitted on the training rows and saved
    first.  There are no codes if there is nothing to fit.
    """
    rows = _training(spark, tables, as_of)
    counts = label_counts(rows)
    if model_path is None:
        if rows.isEmpty():
            return ranked_codes(counts).select("column", "label", "code", "rows")
        model_path = run_folder(spark, "price-model")
        write_model(fit_price_model(rows), model_path)
    codes = saved_codes(model_path).join(counts, ["column", "label"], "left")
    return codes.select("column", "label", "code", F.coalesce("rows", F.lit(0)).alias("rows"))


def assemble_features(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """price and the feature vector [floor, rooms, city code, street code] of each training row."""
    rows = _training(spark, tables, as_of)
    coded = Pipeline(stages=[location_indexer(), feature_assembler()]).fit(rows).transform(rows)
    return features_as_array(coded).select("price", "features")


def hash_train_test_split(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, salt: int = SPLIT_SALT) -> DataFrame:
    """Training rows with side 'train' or 'test', decided by the row's own values."""
    return with_hash_side(_training(spark, tables, as_of), STORED_LISTING_COLUMNS, salt)


def random_train_test_split(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, seed: int = 42) -> DataFrame:
    """Training rows split at random 80/20 with a fixed seed."""
    return with_random_side(_training(spark, tables, as_of), (0.8, 0.2), seed)


def fit_linear_regression(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, reg_param: float = 0.1) -> DataFrame:
    """Coefficients of the ridge price model fitted on all training rows."""
    return model_coefficients(spark, fit_price_model(_training(spark, tables, as_of), reg_param, 0.0, True))


def fit_elastic_net(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Coefficients of the elastic-net price model with the tuned winner's settings."""
    model = fit_price_model(_training(spark, tables, as_of), WINNER_REG_PARAM, WINNER_ELASTIC_NET_PARAM, True)
    return model_coefficients(spark, model)


def regression_metrics(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """RMSE, MAE and R^2 of the ridge model's predictions on its own training rows."""
    rows = _training(spark, tables, as_of)
    model = fit_price_model(rows)
    return error_metrics(predict(model, rows, ["price"]))


def holdout_predictions(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, salt: int = SPLIT_SALT) -> DataFrame:
    """Each held-out training row priced by a ridge model fitted on the other training rows."""
    fit_rows, held_out = hash_split(_training(spark, tables, as_of), STORED_LISTING_COLUMNS, salt)
    model = fit_price_model(fit_rows)
    return predict(model, held_out, STORED_LISTING_COLUMNS)


def evaluation_date(listings: DataFrame, as_of: dt.date | str | None) -> dt.date | None:
    """`as_of`, or else a week before the latest load date, so that there are later listings to test on."""
    day = selection.resolve_as_of(listings, as_of)
    return day - dt.timedelta(days=TEST_DAYS) if day is not None and as_of is None else day


def before_and_after(listings: DataFrame, day: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Usable listings of the four weeks up to `day`, to fit on, and all later ones, to test on."""
    recent = selection.usable(selection.recent_window(listings, day))
    return recent.where(F.col("created_at") <= F.lit(day)), recent.where(F.col("created_at") > F.lit(day))


def measured(fit_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """test_rows, rmse, mae and r2 of the ridge model fitted on `fit_rows`; the metrics are null without any."""
    if fit_rows.isEmpty():
        return error_metrics(test_rows.withColumn("prediction", F.lit(None).cast("double")), count_name="test_rows")
    return error_metrics(predict(fit_price_model(fit_rows), test_rows, ["price"]), count_name="test_rows")


def evaluate_model_on_new_listings(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The ridge model as of `as_of` (default: a week before the latest load date), measured on listings loaded later."""
    listings = _listings(spark, tables)
    return measured(*before_and_after(listings, evaluation_date(listings, as_of)))


def compare_slip_free_training(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Whether the price model gets better when price slips are set aside before training.

    One row for the model fitted on all rows and one for that fitted without
    slips.  Both are measured on the same later listings, those without slips.
    """
    listings = _listings(spark, tables)
    day = evaluation_date(listings, as_of)
    marked = with_price_slips(listings, read_table(spark, tables, CITY_DICTIONARY))
    recent = selection.recent_window(marked.withColumn("slip", F.col("reason").isNotNull()), day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows, test_rows = before_and_after(recent, day)
        ordinary = ~F.col("slip")
        rows = []
        for name, fitted_on in (("all", fit_rows), ("without_slips", fit_rows.where(ordinary))):
            found = measured(fitted_on, test_rows.where(ordinary)).first()
            rows.append((name, fitted_on.count(), *found))
    finally:
        recent.unpersist()
    return spark.createDataFrame(rows, "model string, fit_rows bigint, test_rows bigint, rmse double, mae double, r2 double")


def save_model(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Fit the ridge model, save it as the latest in the folder `path`, and report the coefficients read back."""
    target = path or run_folder(spark, "price-model")
    write_model(fit_price_model(_training(spark, tables, as_of)), target)
    return model_coefficients(spark, read_model(target))


def load_model(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Price the training rows with the model after a save and reload."""
    rows = _training(spark, tables, as_of)
    target = path or run_folder(spark, "price-model")
    write_model(fit_price_model(rows), target)
    return predict(read_model(target), rows, STORED_LISTING_COLUMNS)


def fit_random_forest(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, salt: int = SPLIT_SALT) -> DataFrame:
    """A 20-tree, depth-5 forest on coded rows, measured on the hash hold-out.

    The codes carry category metadata, so the forest treats them as
    categories; `maxBins` is raised to cover every code, unseen included.
    """
    fit_rows, held_out = hash_split(_training(spark, tables, as_of), STORED_LISTING_COLUMNS, salt)
    fit_rows = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prep = Pipeline(stages=[location_indexer(), feature_assembler()]).fit(fit_rows)
        bins = max([32] + [len(labels) + 1 for labels in indexer_of(prep).labelsArray])
        forest = random_forest(max_bins=bins)
        model = PipelineModel(stages=prep.stages + [forest.fit(prep.transform(fit_rows))])
    finally:
        fit_rows.unpersist()
    metrics = error_metrics(predict(model, held_out, ["price"]), count_name="holdout_rows")
    return metrics.select(
        F.lit(forest.getNumTrees()).alias("trees"),
        F.lit(forest.getMaxDepth()).alias("max_depth"),
        F.lit(bins).alias("max_bins"),
        "holdout_rows",
        "rmse",
        "mae",
        "r2",
    )


@dataclass
class TuningResult:
    grid: list[tuple[float, bool, float, float | None]]
    chosen: int
    model: PipelineModel


def fit_grid(coded: DataFrame) -> list[tuple[float, list[float]]]:
    """Intercept and coefficients of every grid setting, all solved from one pass over the coded rows."""
    sums = coded.agg(*moment_columns(FEATURE_COLUMNS, "price")).first().asDict()
    if not sums["n"]:
        raise ValueError("no training rows: the window holds no usable listing")
    return [solve_elastic_net(sums, len(FEATURE_COLUMNS), r, a, i) for r, i, a in GRID]


def _grid_rmse(fits: list[tuple[float, list[float]]], validation: DataFrame) -> list[float | None]:
    """Validation RMSE of every fitted setting, in a single aggregation."""
    errors = [linear_prediction(b, beta) - F.col("price").cast("double") for b, beta in fits]
    return list(validation.agg(*[F.sqrt(F.avg(e * e)).alias(f"r{i}") for i, e in enumerate(errors)]).first())


def tune(
    fit_rows: DataFrame, validation_rows: DataFrame, all_fit_rows: DataFrame, coding_rows: DataFrame, decimals: int | None = 2
) -> TuningResult:
    """Fit the twelve grid settings on `fit_rows`, score them on `validation_rows`, and refit
    the one with the lowest RMSE (rounded to `decimals` unless None, ties in grid order) on
    `all_fit_rows`; codes come from `coding_rows`."""
    prep = Pipeline(stages=[location_indexer(), feature_assembler()]).fit(coding_rows)
    rmses = _grid_rmse(fit_grid(prep.transform(fit_rows)), prep.transform(validation_rows))
    chosen = best_setting(rmses, decimals)
    if chosen < 0:
        raise ValueError("no validation rows: too few listings to choose a setting")
    r, i, a = GRID[chosen]
    winner = linear_regression(r, a, i).fit(prep.transform(all_fit_rows))
    grid = [(*setting, rmse) for setting, rmse in zip(GRID, rmses)]
    return TuningResult(grid, chosen, PipelineModel(stages=prep.stages + [winner]))


def tune_regression_grid(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, salt: int = SPLIT_SALT) -> DataFrame:
    """Validation RMSE of the twelve settings, with the one to refit marked."""
    rows = _training(spark, tables, as_of)
    fit_rows, validation = hash_split(rows, STORED_LISTING_COLUMNS, salt)
    result = tune(fit_rows, validation, fit_rows, rows)
    schema = T.StructType(
        [
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("fit_intercept", T.BooleanType()),
            T.StructField("elastic_net_param", T.DoubleType()),
            T.StructField("validation_rmse", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
        ]
    )
    data = [(r, i, a, v, k == result.chosen) for k, (r, i, a, v) in enumerate(result.grid)]
    return spark.createDataFrame(data, schema)


def train_price_model(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | str | None = None,
    model_path: str | None = None,
    salt: int = SPLIT_SALT,
    validation_salt: int = VALIDATION_SALT,
    rejects_path: str | None = None,
) -> DataFrame:
    """The whole trainer job: window, hold-out split, tuned grid, refit, hold-out metrics, save.

    Rows split 80/20 into fit and hold-out by their own values; fit rows split
    80/20 again for validation.  Codes are fitted on the fit rows.  The winner
    is saved with its codes and feature order as one model.  Window rows that
    lack a field are written to `rejects_path`, with the first one missing.
    """
    listings, day = _window_input(spark, tables, as_of)
    selection.training_rejects(listings, day).write.parquet(rejects_path or run_folder(spark, "training-rejects"))
    rows = selection.training_rows(listings, day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        if counts == 0:
            raise ValueError("no training rows: the window holds no usable listing")
        fit_rows, held_out = hash_split(rows, STORED_LISTING_COLUMNS, salt)
        tune_rows, validation = hash_split(fit_rows, STORED_LISTING_COLUMNS, validation_salt)
        result = tune(tune_rows, validation, fit_rows, fit_rows, decimals=None)
        r, i, a, _ = result.grid[result.chosen]
        target = model_path or run_folder(spark, "price-model")
        write_model(result.model, target)
        scored = predict(result.model, held_out, ["price"])
        metrics = error_metrics(scored, count_name="holdout_rows").first()
        fit_count = counts - metrics["holdout_rows"]
    finally:
        rows.unpersist()
    logging.getLogger(__name__).info(
        "trained price model: RMSE %s, MAE %s, R2 %s, saved to %s", metrics["rmse"], metrics["mae"], metrics["r2"], target
    )
    schema = T.StructType(
        [
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("elastic_net_param", T.DoubleType()),
            T.StructField("fit_intercept", T.BooleanType()),
            T.StructField("fit_rows", T.LongType()),
            T.StructField("holdout_rows", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("mae", T.DoubleType()),
            T.StructField("r2", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(
        [(r, a, i, fit_count, metrics["holdout_rows"], metrics["rmse"], metrics["mae"], metrics["r2"])], schema
    )


def weekly_as_of_dates(first: dt.date, last: dt.date, days: int = selection.WINDOW_DAYS) -> list[dt.date]:
    """Sundays from `first + days` to `last - 7`, inclusive."""
    start, stop = first + dt.timedelta(days=days), last - dt.timedelta(days=7)
    start += dt.timedelta(days=(6 - start.weekday()) % 7)
    out = []
    while start <= stop:
        out.append(start)
        start += dt.timedelta(days=7)
    return out


def backtest(listings: DataFrame, reg_param: float = 0.1, days: int = selection.WINDOW_DAYS) -> DataFrame:
    """Retrain ridge at every Sunday and measure it on the following week, all weeks at once.

    The Sundays run from the table's first load date + 28 days to its last
    load date - 7 days.

    Usable rows are first summed up by load date, city and street.  Those sums,
    not the rows, are copied to each Sunday whose window holds them (about
    five), and give that Sunday's codes and regression.  A second pass codes
    and prices each row in the one test week that holds it.  So the table is
    read as often for many weeks as for one, and only one row of sums per week
    reaches the driver.
    """
    spark = listings.sparkSession
    rows = selection.usable(listings).select(*STORED_LISTING_COLUMNS)
    bounds = listings.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    schema = "as_of date, fit_rows bigint, test_rows bigint, rmse double, mae double, r2 double"
    sundays = weekly_as_of_dates(bounds["lo"], bounds["hi"], days) if bounds["lo"] is not None else []
    if not sundays:
        return spark.createDataFrame([], schema)
    first, last = F.lit(sundays[0]), F.lit(sundays[-1])
    d = F.col("created_at")
    fit_weeks = F.filter(
        F.sequence(F.next_day(F.date_sub(d, 1), "Sun"), F.date_add(d, days), F.expr("INTERVAL 7 DAYS")),
        lambda s: (s >= first) & (s <= last),
    )
    counted = [c for c in FEATURE_COLUMNS if c in rows.columns]
    fit = (
        rows.groupBy("created_at", *LOCATION_COLUMNS)
        .agg(*moment_columns(counted, "price"))
        .withColumn("as_of", F.explode(fit_weeks))
        .groupBy("as_of", *LOCATION_COLUMNS)
        .agg(*merged_moments(len(counted)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    test = rows.withColumn("as_of", F.next_day(F.date_sub(d, 8), "Sun")).where(F.col("as_of").between(first, last))

    # One code table for all weeks: (as_of, column, label, code); its size is
    # weeks x distinct labels.  The unseen code of each week (its label count)
    # is one number per week and column, so it travels as a literal map.
    codes = (
        ranked_codes(label_counts_by(fit, "as_of"), ("as_of", "column"))
        .select("as_of", "column", "label", "code")
        .persist()
    )
    try:
        label_totals = codes.groupBy("column", "as_of").agg(F.count(F.lit(1)).alias("labels")).collect()
        small = sum(r["labels"] for r in label_totals) <= BROADCAST_ROW_LIMIT
        unseen = {
            c: F.create_map(*[x for r in label_totals if r["column"] == c for x in (F.lit(r["as_of"]), F.lit(r["labels"]))]).cast(
                "map<date,bigint>"
            )
            for c in LOCATION_COLUMNS
        }

        def coded(frame: DataFrame, how: str) -> DataFrame:
            out = frame
            for col_name, code_name in zip(LOCATION_COLUMNS, ["city_index", "street_index"]):
                lookup = codes.where(F.col("column") == col_name).select(
                    "as_of", F.col("label").alias(col_name), F.col("code").alias(code_name)
                )
                out = out.join(F.broadcast(lookup) if small else lookup, ["as_of", col_name], how).withColumn(
                    code_name, F.coalesce(F.col(code_name), unseen[col_name][F.col("as_of")]).cast("double")
                )
            return out

        codes_of_features = FEATURE_COLUMNS[len(counted) :]
        sums = coded(fit, "inner").groupBy("as_of").agg(*merged_moments(len(counted), codes_of_features)).collect()
        k = len(FEATURE_COLUMNS)
        coef_rows = []
        for m in sums:
            b, beta = solve_elastic_net(m.asDict(), k, reg_param)
            coef_rows.append((m["as_of"], m["n"], b, *beta))
        coef_schema = "as_of date, fit_rows bigint, b double, " + ", ".join(f"w{j} double" for j in range(k))
        coefs = F.broadcast(spark.createDataFrame(coef_rows, coef_schema))
        pred = F.col("b")
        for j, c in enumerate(FEATURE_COLUMNS):
            pred = pred + F.col(f"w{j}") * F.col(c).cast("double")
        scored = coded(test, "left").join(coefs, ["as_of"], "left").withColumn("prediction", pred)
        metrics = error_metrics_by(scored, "as_of").collect()
    finally:
        codes.unpersist()
        fit.unpersist()
    by_week = {m["as_of"]: m for m in metrics}
    fitted = {as_of: n for as_of, n, *_ in coef_rows}
    out = []
    for sunday in sundays:
        m = by_week.get(sunday)
        out.append((sunday, fitted.get(sunday, 0), *((m["test_rows"], m["rmse"], m["mae"], m["r2"]) if m else (0, None, None, None))))
    return spark.createDataFrame(out, schema)


def error_metrics_by(scored: DataFrame, group: str) -> DataFrame:
    """Per-group test_rows, RMSE, MAE and R^2 of unrounded predictions."""
    err = F.col("prediction") - F.col("price").cast("double")
    price = F.col("price").cast("double")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.when(F.var_pop(price) > 0, F.var_pop(price)))).alias("r2"),
    )


def label_counts_by(rows: DataFrame, group: str) -> DataFrame:
    """(group, column, label, rows) within each group, from rows that stand for `n` listings each."""
    stacked = rows.select(
        group,
        "n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in LOCATION_COLUMNS])).alias("s"),
    ).select(group, "n", "s.column", "s.label")
    return stacked.where(F.col("label").isNotNull()).groupBy(group, "column", "label").agg(F.sum("n").alias("rows"))


def backtest_weekly_models(spark: SparkSession, tables: str) -> DataFrame:
    """Ridge retrained at each week end and measured on the following week's listings."""
    return backtest(_listings(spark, tables))
