"""Price levels of cities and streets, and the price model built on them.

A place's level on a day is the median price of what was offered there in the
four weeks before.  It says more about a place than a code by frequency, and
never depends on listings of that day or later.

A model folder of this module holds every model that was put in use: `codes` (a
folder of `flatcast.plans.model`), `price_levels/<version>` with the levels for
pricing requests, and `in_use`, to which a row is added last.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatcast import reference_sql as R
from flatcast.functions.columns import date_literal
from flatcast.operators import selection
from flatcast.operators.features import feature_assembler
from flatcast.operators.joins import broadcast_if_small
from flatcast.operators.medians import group_medians, group_percentiles, rolling_medians
from flatcast.operators.names import with_city, with_street
from flatcast.operators.regression import error_metrics, linear_prediction, linear_regression
from flatcast.plans.market import with_price_slips
from flatcast.plans.model import answerable, fit_price_model, load_model, new_version, predict, regressor_of, save_model
from flatcast.plans.scorer import decoded_requests
from flatcast.plans.trainer import before_and_after, evaluation_date
from flatcast.schemas import POSITION_COLUMNS, STORED_LISTING_COLUMNS
from flatcast.session import run_folder
from flatcast.sources.tables import CITY_DICTIONARY, LISTINGS_TABLE, REQUEST_MESSAGES, STREET_DICTIONARY, read_table

LEVEL_FEATURES = ["floor", "rooms", "city_price", "street_price"]
# The range of offers that a recommendation names, in percent of similar listings.
RANGE_PERCENTS = {"low": 10, "high": 90}

# Reference SQL (DuckDB) for the price level mart, compared with it in tests.
PRICE_LEVELS_SQL = f"""WITH {R.spellings("city")}, {R.spellings("street")},
     offers AS (SELECT f.*, COALESCE(c.spelling, {R.clean_name("f.city")}) AS town, COALESCE(s.spelling, {R.clean_name("f.street")}) AS road
                FROM flat_listings f
                LEFT JOIN city_spellings c ON c.key = {R.name_key("f.city", "city")}
                LEFT JOIN street_spellings s ON s.key = {R.name_key("f.street", "street")}
                WHERE f.city IS NOT NULL AND f.street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL),
     days AS (SELECT DISTINCT created_at AS day FROM offers),
     history AS (SELECT day, town, road, price FROM offers JOIN days ON created_at BETWEEN day - 28 AND day - 1),
     everywhere AS (SELECT day, median(price) AS m FROM history GROUP BY day),
     towns AS (SELECT day, town, median(price) AS m FROM history GROUP BY day, town),
     roads AS (SELECT day, town, road, median(price) AS m FROM history GROUP BY day, town, road)
SELECT city, street, floor, rooms, price, created_at, COALESCE(t.m, e.m) AS city_price, COALESCE(r.m, t.m, e.m) AS street_price
FROM offers o LEFT JOIN everywhere e ON e.day = created_at
LEFT JOIN towns t ON t.day = created_at AND t.town = o.town
LEFT JOIN roads r ON r.day = created_at AND r.town = o.town AND r.road = o.road"""


def _placed(rows: DataFrame, cities: DataFrame, streets: DataFrame, day: Column) -> DataFrame:
    """`rows` plus the spelling of their place, `_city` and `_street`, and `_day`, whose level they ask for."""
    return with_street(with_city(rows, cities, "_city"), streets, "_street").withColumn("_day", day)


def place_levels(offers: DataFrame) -> DataFrame:
    """Median price of each street, each city (`_street` is null) and the country (`_city` is null, too).

    `offers` has `_city`, `_street`, `price` and the one `_day` that is asked for.
    """
    place = ["_city", "_street", "_day"]
    streets = offers.groupBy(*place).agg(F.percentile("price", 0.5).alias("_level"))
    # Cities and the country have few prices for their many offers, so equal ones are counted first.
    counts = offers.groupBy("_city", "_day", "price").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_city", F.explode(F.array("_city", F.lit(None).cast("string"))))
    wider = group_medians(counts, ["_city", "_day"], "price", "_level", weight="_n").withColumn("_street", F.lit(None).cast("string"))
    return streets.unionByName(wider.select(*place, "_level")).checkpoint()


def _with_known_levels(rows: DataFrame) -> DataFrame:
    """`rows` with `city_price` and `street_price`; a place without offers takes the level of the next wider one."""
    return (
        rows.withColumn("city_price", F.coalesce("_of_city", "_of_all"))
        .withColumn("street_price", F.coalesce("_of_street", "city_price"))
        .drop("_of_street", "_of_city", "_of_all")
    )


def with_levels(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """`rows` plus the `city_price` and `street_price` that `levels` has for their place and day."""
    street, city = F.col("_street").isNotNull(), F.col("_street").isNull() & F.col("_city").isNotNull()
    for part, keys, name in (
        (street, ["_city", "_street", "_day"], "_of_street"),
        (city, ["_city", "_day"], "_of_city"),
        (F.col("_city").isNull(), ["_day"], "_of_all"),
    ):
        rows = rows.join(broadcast_if_small(levels.where(part).select(*keys, F.col("_level").alias(name))), keys, "left")
    return _with_known_levels(rows)


def with_price_levels(listings: DataFrame, cities: DataFrame, streets: DataFrame, days: int = selection.WINDOW_DAYS) -> DataFrame:
    """Every usable listing plus the price level of its city and street in the `days` before it was loaded.

    A street's offers are read in order of their day, with those of the days
    before at hand.  Cities and the country have too many offers for that.
    """
    day = "created_at"
    rows = with_street(with_city(selection.usable(listings), cities, "_city"), streets, "_street")
    before = Window.partitionBy("_city", "_street").orderBy(F.unix_date(day)).rangeBetween(-days, -1)
    levelled = rows.withColumn("_of_street", F.when(F.col(day).isNotNull(), F.percentile("price", 0.5).over(before)))
    for keys, name in ((["_city"], "_of_city"), ([], "_of_all")):
        levelled = levelled.join(broadcast_if_small(rolling_medians(rows, keys, day, "price", name, days).checkpoint()), [*keys, day], "left")
    return _with_known_levels(levelled).select(*listings.columns, "city_price", "street_price")


def _tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    listings = read_table(spark, tables, LISTINGS_TABLE).select(*STORED_LISTING_COLUMNS)
    return listings, read_table(spark, tables, CITY_DICTIONARY), read_table(spark, tables, STREET_DICTIONARY)


def price_level_mart(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write all usable listings with their price levels to a folder that does not exist yet, and return them."""
    target = path or run_folder(spark, "price-levels")
    with_price_levels(*_tables(spark, tables)).write.parquet(target)
    return spark.read.parquet(target)


def model_rows(listings: DataFrame, cities: DataFrame, streets: DataFrame, day: dt.date | None) -> DataFrame:
    """Listings to fit and test models of `day` on, with their price levels.

    Price slips and listings before which nothing was offered are left out.
    """
    return _level_rows(with_price_slips(listings, cities), cities, streets, day)


def _level_rows(marked: DataFrame, cities: DataFrame, streets: DataFrame, day: dt.date | None) -> DataFrame:
    # Four more weeks are read than kept: the first rows kept take their levels from them.
    history = selection.recent_window(marked, day, 2 * selection.WINDOW_DAYS)
    levelled = selection.recent_window(with_price_levels(history, cities, streets), day)
    return levelled.where(F.col("reason").isNull() & F.col("city_price").isNotNull()).drop("reason", "typical_price")


def code_rows(marked: DataFrame, day: dt.date | None) -> DataFrame:
    """The rows that `model_rows` has for `day` and for four weeks before, without price levels.

    `marked` are listings with price slips marked.  A listing has a level if
    anything was offered in the four weeks before it, so no median is needed here.
    """
    weeks = selection.WINDOW_DAYS
    offered = selection.usable(selection.recent_window(marked, day, 3 * weeks)).select("created_at").distinct()
    later = F.sequence(F.date_add("created_at", 1), F.date_add("created_at", weeks))
    levelled = offered.select(F.explode(later).alias("created_at")).distinct()
    rows = selection.usable(selection.recent_window(marked, day, 2 * weeks)).where(F.col("reason").isNull())
    return rows.join(F.broadcast(levelled), "created_at", "left_semi").select(*STORED_LISTING_COLUMNS)


def _with_features(rows: DataFrame, day: dt.date | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a model on price levels reads of `model_rows`, kept in memory: all of it, the rows up to `day` and the later ones."""
    kept = rows.select("created_at", "price", *LEVEL_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.where(F.col("created_at") <= F.lit(day)), kept.where(F.col("created_at") > F.lit(day))


def fit_level_model(rows: DataFrame) -> PipelineModel:
    """The ridge model with price levels in place of location codes."""
    return Pipeline(stages=[feature_assembler(LEVEL_FEATURES), linear_regression()]).fit(rows)


def next_day_levels(listings: DataFrame, cities: DataFrame, streets: DataFrame) -> DataFrame:
    """The level of every place on the day after the latest load date, for requests that arrive then."""
    latest = selection.latest_load_date(listings)
    offers = selection.usable(selection.recent_window(listings, latest, selection.WINDOW_DAYS - 1))
    after = F.date_add(date_literal(latest), 1) if latest else F.lit(None).cast("date")
    return place_levels(_placed(offers, cities, streets, after))


def with_request_levels(requests: DataFrame, levels: DataFrame, cities: DataFrame, streets: DataFrame) -> DataFrame:
    """Requests with the levels of their place; `levels` are those of a single day."""
    day = levels.agg(F.max("_day")).first()[0]
    return with_levels(_placed(requests, cities, streets, F.lit(day).cast("date")), levels)


def put_in_use(model: PipelineModel, levels: DataFrame | None, path: str) -> None:
    """Save a model in the folder `path` with all it needs to price requests, and make it the one in use.

    `levels` belong to a model on price levels; one on location codes has none.
    """
    if levels is None:
        kind, version = "codes", save_model(model, f"{path}/codes")
    else:
        kind, version = "price_levels", new_version()
        model.save(f"{path}/price_levels/{version}/pipeline")
        levels.write.parquet(f"{path}/price_levels/{version}/levels")
    row = SparkSession.active().createDataFrame([(version, kind)], "version string, model string")
    row.coalesce(1).write.mode("append").parquet(f"{path}/in_use")


def _level_prediction(model: PipelineModel) -> Column:
    """The price by a model on price levels; null where a level is."""
    fitted = regressor_of(model)
    return linear_prediction(fitted.intercept, fitted.coefficients.toArray(), LEVEL_FEATURES)


def price_with_model_in_use(requests: DataFrame, path: str, cities: DataFrame, streets: DataFrame) -> DataFrame:
    """Answerable requests plus `prediction` by the model that was last put in use in `path`."""
    spark = requests.sparkSession
    version, kind = spark.read.parquet(f"{path}/in_use").agg(F.max(F.struct("version", "model")).alias("last")).first()["last"]
    if kind == "codes":
        return predict(load_model(f"{path}/codes", version), answerable(requests))
    folder = f"{path}/price_levels/{version}"
    priced = with_request_levels(answerable(requests), spark.read.parquet(f"{folder}/levels"), cities, streets)
    return priced.select(*requests.columns, _level_prediction(PipelineModel.load(f"{folder}/pipeline")).alias("prediction"))


def promote_best_price_model(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Compare new price models with the saved one on the listings loaded after `as_of`, and put the best in use.

    The saved model is the one on location codes as fitted four weeks earlier.
    It stays untouched in `path` unless a new one has a lower RMSE; a new folder
    starts with it.
    """
    listings, cities, streets = _tables(spark, tables)
    day = evaluation_date(listings, as_of)
    marked = with_price_slips(listings, cities)
    # Only the model on price levels needs them, and it needs no names of places.
    coded = code_rows(marked, day)
    fit_rows, test_rows = before_and_after(coded, day)
    earlier, _ = before_and_after(coded, day and day - dt.timedelta(days=selection.WINDOW_DAYS))
    kept, level_fit_rows, level_test_rows = _with_features(_level_rows(marked, cities, streets, day), day)
    try:
        models, found = {}, []
        for name, fitted_on, tested_on, fit in (
            ("saved", earlier, test_rows, fit_price_model),
            ("codes", fit_rows, test_rows, fit_price_model),
            ("price_levels", level_fit_rows, level_test_rows, fit_level_model),
        ):
            count = fitted_on.count()
            models[name] = fit(fitted_on) if count else None
            priced = predict(models[name], tested_on, ["price"]) if count else tested_on.withColumn("prediction", F.lit(None).cast("double"))
            found.append((name, count, *error_metrics(priced, count_name="test_rows").first()))
    finally:
        kept.unpersist()
    # The first of equal ones, and the saved model if none could be measured.
    best = min(found, key=lambda row: float("inf") if row[3] is None else row[3])[0]
    if models[best] and (best != "saved" or path is None):
        levels = next_day_levels(listings, cities, streets) if best == "price_levels" else None
        put_in_use(models[best], levels, path or run_folder(spark, "promoted-model"))
    schema = "model string, fit_rows bigint, test_rows bigint, rmse double, mae double, r2 double, in_use boolean"
    return spark.createDataFrame([(*row, row[0] == best) for row in found], schema)


def price_ranges(test_rows: DataFrame, prediction: Column) -> DataFrame:
    """(rooms, low, high): between which multiples of their predicted price most listings are offered; null `rooms` stand for any."""
    ratios = test_rows.withColumn("_predicted", prediction).where("_predicted > 0")
    rooms = F.explode(F.array("rooms", F.lit(None).cast("int")))
    ratios = ratios.select(rooms.alias("rooms"), (F.col("price") / F.col("_predicted")).alias("ratio"))
    return group_percentiles(ratios, ["rooms"], "ratio", RANGE_PERCENTS).checkpoint()


def recommend_price_ranges(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """A price for each answerable request, and the range in which eight of ten such flats are offered.

    The range comes from how far listings after `as_of` with as many rooms (any,
    if there are none) are from their predicted price.
    """
    listings, cities, streets = _tables(spark, tables)
    day = evaluation_date(listings, as_of)
    kept, fit_rows, test_rows = _with_features(model_rows(listings, cities, streets, day), day)
    try:
        prediction = F.lit(None).cast("double") if fit_rows.isEmpty() else _level_prediction(fit_level_model(fit_rows))
        ranges = price_ranges(test_rows, prediction)
    finally:
        kept.unpersist()
    usual = ranges.where("rooms is null").first()
    requests = answerable(decoded_requests(read_table(spark, tables, REQUEST_MESSAGES)))
    levelled = with_request_levels(requests, next_day_levels(listings, cities, streets), cities, streets)
    priced = levelled.select(*POSITION_COLUMNS, "id", "rooms", prediction.alias("prediction"))
    bound = lambda name: F.when(
        F.col("prediction") > 0, F.col("prediction") * F.coalesce(name, F.lit(usual[name] if usual else None).cast("double"))
    ).alias(name)
    known = broadcast_if_small(ranges.where("rooms is not null"))
    return priced.join(known, "rooms", "left").select(*POSITION_COLUMNS, "id", "prediction", bound("low"), bound("high"))
