"""Jobs that put listings of one place together: the cleaned layer, price slips, the price mart, comparables.

Cities and streets are compared by their dictionary spelling (see
`flatcast.operators.names`), so that other case, padding, Unicode forms and a
leading "г. " do not split a place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatcast import reference_sql as R
from flatcast.functions.codec import decode_messages
from flatcast.functions.columns import all_present, text_fits_all
from flatcast.operators import selection
from flatcast.operators.joins import broadcast_if_small
from flatcast.operators.medians import group_medians
from flatcast.operators.names import with_city, with_street
from flatcast.plans.model import answerable
from flatcast.plans.scorer import decoded_requests
from flatcast.schemas import LISTING_MESSAGE, POSITION_COLUMNS, REQUIRED_LISTING_FIELDS, STORED_LISTING_COLUMNS
from flatcast.session import run_folder
from flatcast.sources.tables import (
    CITY_DICTIONARY,
    LISTING_MESSAGES,
    LISTINGS_TABLE,
    REQUEST_MESSAGES,
    STREET_DICTIONARY,
    read_table,
)

# Reference SQL (DuckDB) for the queries below, compared with them in tests.
REFINED_LISTINGS_SQL = f"""WITH {R.spellings("city")}, {R.spellings("street")},
     first_sent AS (SELECT d.*, m."timestamp" AS sent FROM ({R.decoded_listings()}) d
                    JOIN (SELECT *, row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS copy FROM listing_messages) m
                      ON m.partition = d.partition AND m."offset" = d."offset" AND m.copy = 1)
SELECT partition, "offset", CAST(sent AS TIMESTAMP) AS "timestamp", id,
       COALESCE(c.spelling, {R.clean_name("d.city")}) AS city, c.region,
       COALESCE(s.spelling, {R.clean_name("d.street")}) AS street, floor, rooms, price
FROM first_sent d
LEFT JOIN city_spellings c ON c.key = {R.name_key("d.city", "city")}
LEFT JOIN street_spellings s ON s.key = {R.name_key("d.street", "street")}
WHERE city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL
  AND length(city) <= 100 AND length(street) <= 100"""
PRICE_SLIPS_SQL = f"""WITH {R.spellings("city")},
     spelled AS (SELECT f.*, COALESCE(c.spelling, {R.clean_name("f.city")}) AS place
                 FROM flat_listings f LEFT JOIN city_spellings c ON c.key = {R.name_key("f.city", "city")}),
     typical AS (SELECT place, rooms, median(price) AS m FROM spelled WHERE price > 1 GROUP BY place, rooms)
SELECT * FROM (
  SELECT city, street, floor, s.rooms, price, created_at, m AS typical_price,
         CASE WHEN price < 0 THEN 'negative' WHEN price = 1 THEN 'one'
              WHEN price * 3 BETWEEN 100 * m AND 900 * m THEN 'hundredfold'
              WHEN price * 3000 BETWEEN m AND 9 * m THEN 'thousandth' END AS reason
  FROM spelled s LEFT JOIN typical t ON t.place = s.place AND t.rooms = s.rooms) marked
WHERE reason IS NOT NULL"""
MONTHLY_PRICES_SQL = f"""WITH {R.spellings("city")},
     mart AS (SELECT COALESCE(c.spelling, {R.clean_name("f.city")}) AS city, any_value(c.region) AS region, rooms,
                     CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS listings, median(price) AS median_price
              FROM (SELECT DISTINCT city, street, floor, rooms, price, created_at FROM flat_listings
                    WHERE city IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL) f
              LEFT JOIN city_spellings c ON c.key = {R.name_key("f.city", "city")}
              GROUP BY 1, 3, 4)
SELECT n.*, CASE WHEN b.median_price > 0 THEN n.median_price / b.median_price - 1 END AS change
FROM mart n LEFT JOIN mart b ON b.city = n.city AND b.rooms = n.rooms AND b.month + INTERVAL 1 MONTH = n.month"""
COMPARABLE_LISTINGS_SQL = f"""WITH {R.spellings("city")}, {R.spellings("street")},
     offers AS (SELECT f.*, COALESCE(c.spelling, {R.clean_name("f.city")}) AS town, COALESCE(s.spelling, {R.clean_name("f.street")}) AS road
                FROM (SELECT DISTINCT city, street, floor, rooms, price, created_at FROM flat_listings WHERE {R.in_window()}) f
                LEFT JOIN city_spellings c ON c.key = {R.name_key("f.city", "city")}
                LEFT JOIN street_spellings s ON s.key = {R.name_key("f.street", "street")}),
     asked AS (SELECT d.*, COALESCE(c.spelling, {R.clean_name("d.city")}) AS town, COALESCE(s.spelling, {R.clean_name("d.street")}) AS road
               FROM ({R.decoded_requests()}) d
               LEFT JOIN city_spellings c ON c.key = {R.name_key("d.city", "city")}
               LEFT JOIN street_spellings s ON s.key = {R.name_key("d.street", "street")})
SELECT * FROM (
  SELECT a.partition, a."offset",
         CAST(row_number() OVER (PARTITION BY a.partition, a."offset"
              ORDER BY abs(o.floor - a.floor), o.created_at DESC, o.price, o.floor) AS INTEGER) AS rank, o.floor, o.price, o.created_at
  FROM asked a JOIN offers o ON o.town = a.town AND o.road = a.road AND o.rooms = a.rooms
  WHERE a.floor IS NOT NULL AND o.floor IS NOT NULL AND o.price IS NOT NULL) ranked
WHERE rank <= 5"""


def _listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LISTINGS_TABLE).select(*STORED_LISTING_COLUMNS)


def refine_messages(
    records: DataFrame, cities: DataFrame, streets: DataFrame, table_path: str, quarantine_path: str, staging_path: str
) -> None:
    """Write the cleaned listings table, and messages that cannot be stored to the quarantine with their raw bytes.

    Messages are decoded once and kept in `staging_path`, which the distinct
    names and the final rows are then read from.
    """
    usable = all_present(REQUIRED_LISTING_FIELDS) & text_fits_all(["city", "street"])
    decoded = decode_messages(records, LISTING_MESSAGE, keep=[*POSITION_COLUMNS, "timestamp", "value"])
    decoded.withColumn("usable", usable).write.parquet(staging_path)
    staged = records.sparkSession.read.parquet(staging_path)
    staged.where(~F.col("usable")).select(*POSITION_COLUMNS, "timestamp", "value").write.parquet(quarantine_path)

    kept = staged.where("usable")
    # Few messages are sent again, so only those are put in order.
    repeated = kept.groupBy("value").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("value")
    first_sent = (
        kept.join(broadcast_if_small(repeated), "value")
        .groupBy(F.col("value").alias("_value"))
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("_first"))
    )
    once = kept.join(broadcast_if_small(first_sent), F.col("value") == F.col("_value"), "left").where(
        F.col("_first").isNull() | (F.struct(*POSITION_COLUMNS) == F.col("_first"))
    )
    refined = with_street(with_city(once, cities, region="region"), streets)
    refined.select(
        *POSITION_COLUMNS, "timestamp", "id", "city", "region", "street", "floor", "rooms", "price"
    ).write.parquet(table_path)


def refine_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned listings layer: every distinct usable message once, under dictionary spellings and regions."""
    folder = run_folder(spark, "refined")
    refine_messages(
        read_table(spark, tables, LISTING_MESSAGES),
        read_table(spark, tables, CITY_DICTIONARY),
        read_table(spark, tables, STREET_DICTIONARY),
        f"{folder}/listings",
        f"{folder}/quarantine",
        f"{folder}/decoded",
    )
    return spark.read.parquet(f"{folder}/listings")


def with_price_slips(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Every listing plus `typical_price`, the median of its city and rooms, and `reason` if its price looks like a typing slip.

    Repeated rows count each time.  A listing without a city, rooms or any
    ordinary price beside it has no typical price, so only negative prices and
    a price of 1 are slips there.
    """
    placed = with_city(listings, cities, "_place")
    located = placed.where(F.col("_place").isNotNull() & F.col("rooms").isNotNull() & (F.col("price") > 1))
    typical = group_medians(located, ["_place", "rooms"], "price", "typical_price").select(
        F.col("_place").alias("_town"), F.col("rooms").alias("_rooms"), "typical_price"
    ).checkpoint()
    same = (F.col("_place") == F.col("_town")) & (F.col("rooms") == F.col("_rooms"))
    price, usual = F.col("price").cast("double"), F.col("typical_price")
    reason = (
        F.when(price < 0, "negative")
        .when(price == 1, "one")
        .when((price * 3).between(100 * usual, 900 * usual), "hundredfold")
        .when((price * 3000).between(usual, 9 * usual), "thousandth")
    )
    return placed.join(broadcast_if_small(typical), same, "left").select(*listings.columns, "typical_price", reason.alias("reason"))


def price_slip_listings(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the stored listings whose price looks like a typing slip to a table of their own, and return it."""
    target = path or run_folder(spark, "price-slips")
    marked = with_price_slips(_listings(spark, tables), read_table(spark, tables, CITY_DICTIONARY))
    marked.where(F.col("reason").isNotNull()).write.parquet(target)
    return spark.read.parquet(target)


def monthly_prices(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Listings and median price of each city, rooms and month, and the change against the calendar month before.

    Rows equal in all columns count once.  Without that month, or with a median
    of 0 or less there, the change is null.
    """
    rows = listings.where(all_present(["city", "rooms", "price"])).select(*STORED_LISTING_COLUMNS).distinct()
    placed = with_city(rows, cities, region="region").withColumn("month", F.trunc("created_at", "month"))
    # A city's region comes from its spelling, so it splits no group.
    medians = group_medians(placed, ["city", "region", "rooms", "month"], "price", "median_price")
    shared = medians.withColumnRenamed("rows", "listings").checkpoint()
    before = shared.select(
        "city", "rooms", F.add_months("month", 1).alias("month"), F.when(F.col("median_price") > 0, F.col("median_price")).alias("_before")
    )
    return shared.join(before, ["city", "rooms", "month"], "left").select(
        "city", "region", "rooms", "month", "listings", "median_price", (F.col("median_price") / F.col("_before") - 1).alias("change")
    )


def monthly_price_mart(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the price mart (one row per city, rooms and month) to a folder that does not exist yet, and return it."""
    target = path or run_folder(spark, "monthly-prices")
    mart = monthly_prices(_listings(spark, tables), read_table(spark, tables, CITY_DICTIONARY))
    mart.write.parquet(target)
    return spark.read.parquet(target)


def most_similar(requests: DataFrame, listings: DataFrame, k: int = 5) -> DataFrame:
    """The `k` listings nearest to each request: `rank`, then the listing's floor, price and date.

    Both sides have `place` (compared as a whole), `rooms` and `floor`.  Nearest
    is the smallest difference in floor, then the latest date, lowest price and
    lowest floor.  Of each place, rooms and floor only the first `k` listings can
    be among them, so these are kept as one short list for each place and rooms,
    and equal requests are answered once from it.
    """
    newest = Window.partitionBy("place", "rooms", "floor").orderBy(F.desc("created_at"), "price")
    first = listings.withColumn("_at", F.row_number().over(newest)).where(F.col("_at") <= k)
    offers = first.groupBy("place", "rooms").agg(F.collect_list(F.struct("floor", "price", "created_at")).alias("_offers"))
    asked = requests.select("place", "rooms", F.col("floor").alias("_asked")).distinct()

    def by_nearness(offer: Column) -> Column:
        gap = F.abs(offer["floor"].cast("long") - F.col("_asked"))
        return F.struct(gap.alias("gap"), (-F.unix_date(offer["created_at"])).alias("age"), offer["price"].alias("price"), offer["floor"].alias("floor"), offer["created_at"].alias("created_at"))

    nearest = F.slice(F.sort_array(F.transform("_offers", by_nearness)), 1, k)
    answers = asked.join(offers, ["place", "rooms"]).select("place", "rooms", "_asked", F.posexplode(nearest).alias("_at", "_offer"))
    answers = answers.select("place", "rooms", "_asked", (F.col("_at") + 1).alias("rank"), "_offer.floor", "_offer.price", "_offer.created_at")
    return requests.withColumnRenamed("floor", "_asked").join(answers, ["place", "rooms", "_asked"]).select(
        *POSITION_COLUMNS, "rank", "floor", "price", "created_at"
    )


def comparable_listings(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, k: int = 5) -> DataFrame:
    """For each price request, the most similar listings of the last four weeks in the same street."""
    cities, streets = read_table(spark, tables, CITY_DICTIONARY), read_table(spark, tables, STREET_DICTIONARY)

    def placed(rows: DataFrame) -> DataFrame:
        spelled = with_street(with_city(rows, cities), streets)
        return spelled.withColumn("place", F.struct("city", "street")).drop("city", "street")

    listings = _listings(spark, tables)
    recent = selection.recent_window(listings, selection.resolve_as_of(listings, as_of)).where(all_present(REQUIRED_LISTING_FIELDS))
    requests = answerable(decoded_requests(read_table(spark, tables, REQUEST_MESSAGES)))
    return most_similar(placed(requests), placed(recent.distinct()), k)
