"""Generator jobs: dictionaries, synthetic listings and requests, and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatcast.functions.codec import encode_messages
from flatcast.operators.synthesis import synthesize
from flatcast.schemas import LISTINGS_TOPIC, REQUESTS_TOPIC
from flatcast.session import run_folder
from flatcast.sources.dictionaries import dictionary_weights as weights
from flatcast.sources.dictionaries import read_dictionary
from flatcast.sources.tables import CITY_DICTIONARY, LISTINGS_TABLE, STREET_DICTIONARY, read_table, table_path
from flatcast.sources.topics import Topic


# Reference SQL (DuckDB) for the queries below, compared with them in tests.
CITY_DICTIONARY_SQL = "SELECT city FROM city_names"
STREET_DICTIONARY_SQL = "SELECT street_name FROM street_names"
DICTIONARY_WEIGHTS_SQL = """SELECT 'city' AS source, city AS value, count(*) AS "rows",
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM city_names) AS share
FROM city_names GROUP BY city
UNION ALL
SELECT 'street' AS source, street_name AS value, count(*) AS "rows",
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM street_names) AS share
FROM street_names GROUP BY street_name"""


def scan_city_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """The city column of the city dictionary, repeats and nulls kept."""
    return read_dictionary(spark, table_path(tables, CITY_DICTIONARY), "city")


def scan_street_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """The street dictionary's single column, exactly as stored."""
    return read_dictionary(spark, table_path(tables, STREET_DICTIONARY), "street_name")


def dictionary_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct dictionary values with their sampling weight, for both dictionaries."""
    city = weights(scan_city_dictionary(spark, tables), "city", "city")
    street = weights(scan_street_dictionary(spark, tables), "street_name", "street")
    return city.unionByName(street)


def _default_n(spark: SparkSession, tables: str) -> int:
    # As many synthetic rows as the listings table holds: a synthetic twin at the same scale.
    return read_table(spark, tables, LISTINGS_TABLE).count()


def _synthetic(spark: SparkSession, tables: str, n: int | None, seed: int, id_offset: int, with_price: bool) -> DataFrame:
    count = _default_n(spark, tables) if n is None else n
    cities = read_table(spark, tables, CITY_DICTIONARY)
    streets = read_table(spark, tables, STREET_DICTIONARY)
    return synthesize(spark, cities, streets, count, seed, id_offset, with_price)


def synthesize_listings(spark: SparkSession, tables: str, n: int | None = None, seed: int = 42, id_offset: int = 0) -> DataFrame:
    """n synthetic listings with dictionary locations and uniform floor, rooms and price."""
    return _synthetic(spark, tables, n, seed, id_offset, True)


def synthesize_requests(spark: SparkSession, tables: str, n: int | None = None, seed: int = 42, id_offset: int = 0) -> DataFrame:
    """n synthetic price requests: synthetic listings without the price."""
    return _synthetic(spark, tables, n, seed, id_offset, False)


def _publish(spark: SparkSession, rows: DataFrame, topic: Topic) -> DataFrame:
    topic.publish(encode_messages(rows))
    if topic.is_kafka:
        return encode_messages(rows)
    return topic.read(spark).select("key", "value")


def publish_synthetic_listings(
    spark: SparkSession, tables: str, n: int | None = None, seed: int = 42, id_offset: int = 0, topic: Topic | None = None
) -> DataFrame:
    """Generate synthetic listings and publish them as JSON messages to the listings topic."""
    target = topic or Topic(LISTINGS_TOPIC, path=run_folder(spark, "listings-topic"))
    return _publish(spark, synthesize_listings(spark, tables, n, seed, id_offset), target)


def publish_synthetic_requests(
    spark: SparkSession, tables: str, n: int | None = None, seed: int = 42, id_offset: int = 0, topic: Topic | None = None
) -> DataFrame:
    """Generate synthetic requests and publish them as JSON messages to the requests topic."""
    target = topic or Topic(REQUESTS_TOPIC, path=run_folder(spark, "requests-topic"))
    return _publish(spark, synthesize_requests(spark, tables, n, seed, id_offset), target)
