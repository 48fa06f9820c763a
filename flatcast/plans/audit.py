"""Audits of what arrives: requests against answers and training rows, messages against schemas, names against dictionaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast import reference_sql as R
from flatcast.functions.codec import decode_messages
from flatcast.functions.columns import utc_date
from flatcast.functions.profile import field_types
from flatcast.operators.joins import broadcast_if_small
from flatcast.operators.names import CITY_PREFIX, dictionary_spellings, name_forms
from flatcast.operators.similar_names import CYRILLIC, LATIN, LONGER, SILENT, nearest_names
from flatcast.plans.model import answerable
from flatcast.plans.scorer import decoded_requests, training_listings
from flatcast.schemas import LISTING_MESSAGE, POSITION_COLUMNS, REQUEST_MESSAGE, REQUIRED_REQUEST_FIELDS, STORED_ANSWER
from flatcast.session import shared_folder
from flatcast.sources.tables import (
    ANSWERS_TABLE,
    CITY_DICTIONARY,
    LISTING_MESSAGES,
    LISTINGS_TABLE,
    REQUEST_MESSAGES,
    STREET_DICTIONARY,
    read_parquet_table,
    read_table,
    table_path,
)


# Reference SQL (DuckDB) for the queries below, compared with them in tests.
STORED_ANSWERS_SQL = "SELECT id, prediction, created_at FROM stored_answers"
REPEATED_ANSWER_IDS_SQL = """SELECT id, count(*) AS "rows", count(DISTINCT prediction) AS distinct_predictions,
       min(created_at) AS first_date, max(created_at) AS last_date
FROM stored_answers GROUP BY id HAVING count(*) >= 2"""
REQUESTS_WITHOUT_ANSWER_SQL = f"""SELECT partition, "offset", id FROM ({R.decoded_requests()}) d
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_answers a WHERE a.id = CAST(d.id AS VARCHAR))"""

REQUEST_DRIFT_SQL = f"""WITH asked AS (
       SELECT CAST(date_trunc('week', CAST(m."timestamp" AS DATE)) AS DATE) AS week, d.*
       FROM ({R.decoded_requests()}) d JOIN request_messages m ON m.partition = d.partition AND m."offset" = d."offset"
       WHERE city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL),
     learned AS ({R.training_rows()}),
     weeks AS (SELECT week, count(*) AS requests FROM asked GROUP BY week),
     r AS ({" UNION ALL ".join(f"SELECT week, '{c}' AS feature, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM asked GROUP BY ALL" for c in ("city", "street", "floor", "rooms"))}),
     t AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, count(*) / (SELECT count(*) FROM learned) AS share FROM learned GROUP BY ALL" for c in ("city", "street", "floor", "rooms"))}),
     every AS (SELECT w.week, w.requests, t.feature, t.value, t.share, 0 AS asked_share FROM weeks w CROSS JOIN t
               UNION ALL SELECT week, requests, feature, value, 0, n / requests FROM r JOIN weeks USING (week))
SELECT week, feature, requests, CASE WHEN (SELECT count(*) FROM learned) > 0 THEN sum(abs(share - asked_share)) / 2 END AS distance
FROM (SELECT week, requests, feature, value, sum(share) AS share, sum(asked_share) AS asked_share FROM every GROUP BY ALL) s
GROUP BY ALL"""


def _latin_sql(name: str) -> str:
    for letter, latin in [*LONGER.items(), *((c, "") for c in SILENT)]:
        name = f"replace({name}, '{letter}', '{latin}')"
    return f"translate({name}, '{CYRILLIC}', '{LATIN}')"


def _suggestions_sql(kind: str) -> str:
    """Every name of one kind compared with all of its dictionary."""
    return f"""SELECT '{kind}' AS kind, u.name, u.listings, min(k.spelling) FILTER (WHERE k.d = u.d AND k.d <= 3) AS suggestion,
       CASE WHEN u.d <= 3 THEN CAST(u.d AS INTEGER) END AS distance
FROM (SELECT name, listings, min(levenshtein({_latin_sql("name")}, {_latin_sql("key")})) AS d
      FROM (SELECT {R.name_key(kind, kind)} AS name, count(*) AS listings FROM flat_listings GROUP BY 1) n
      LEFT JOIN {kind}_spellings ON key <> ''
      WHERE name <> '' AND name NOT IN (SELECT key FROM {kind}_spellings WHERE key IS NOT NULL) GROUP BY ALL) u
LEFT JOIN LATERAL (SELECT spelling, levenshtein({_latin_sql("u.name")}, {_latin_sql("key")}) AS d FROM {kind}_spellings WHERE key <> '') k ON TRUE
GROUP BY ALL"""


DICTIONARY_SUGGESTIONS_SQL = f"""WITH {R.spellings("city")}, {R.spellings("street")}
{_suggestions_sql("city")}
UNION ALL
{_suggestions_sql("street")}"""


def read_answers_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored answer, repeats kept; an empty table gives an empty frame."""
    return read_parquet_table(spark, table_path(tables, ANSWERS_TABLE), STORED_ANSWER)


def repeated_ids(answers: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many different prices they got and when.

    Aggregation is partial per task, so an id repeated across many requests
    (small per-batch ids) costs one partial row per task, not one hot task.
    """
    return (
        answers.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("prediction").alias("distinct_predictions"),
            F.min("created_at").alias("first_date"),
            F.max("created_at").alias("last_date"),
        )
        .where(F.col("rows") >= 2)
    )


def repeated_answer_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Answer ids stored two or more times."""
    return repeated_ids(read_table(spark, tables, ANSWERS_TABLE))


def without_answer(decoded: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests with an id whose decimal text matches no stored answer id.

    Stored ids are made distinct before the anti join, so a hot id on the
    answers side is one row; skew on the request side is split by adaptive
    execution.
    """
    answered = answers.select(F.col("id").alias("_answered")).where(F.col("_answered").isNotNull()).distinct()
    requests = decoded.where(F.col("id").isNotNull()).withColumn("_id_text", F.col("id").cast("string"))
    return requests.join(answered, requests["_id_text"] == answered["_answered"], "left_anti").select(*POSITION_COLUMNS, "id")


def requests_without_stored_answer(spark: SparkSession, tables: str) -> DataFrame:
    """Request messages for which the answers table holds no row."""
    decoded = decoded_requests(read_table(spark, tables, REQUEST_MESSAGES))
    return without_answer(decoded, read_table(spark, tables, ANSWERS_TABLE))


def _value_counts(rows: DataFrame, groups: list[str]) -> DataFrame:
    """How often each value of each request field occurs, by `groups`; all values as text."""
    fields = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in REQUIRED_REQUEST_FIELDS]
    stacked = rows.select(*groups, F.explode(F.array(*fields)).alias("f")).select(*groups, "f.*")
    return stacked.groupBy(*groups, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """How far each week's requests are from the training rows: 0 for equal shares of all values, 1 for no common value.

    `requests` has `week` and the request fields.  Half the sum of all
    differences between two distributions is 1 less the sum of the smaller
    shares, so only values that both sides have are joined.
    """
    learned = training.count()
    asked = _value_counts(requests, ["week"])
    weeks = asked.groupBy("week", "feature").agg(F.sum("n").alias("requests"))
    known = _value_counts(training, []).select("feature", "value", (F.col("n") / learned).alias("share"))
    common = (
        asked.join(broadcast_if_small(known), ["feature", "value"])
        .join(broadcast_if_small(weeks), ["week", "feature"])
        .groupBy("week", "feature")
        .agg(F.sum(F.least(F.col("share"), F.col("n") / F.col("requests"))).alias("common"))
    )
    distance = F.when(F.lit(learned > 0), 1 - F.coalesce("common", F.lit(0.0)))
    return weeks.join(common, ["week", "feature"], "left").select("week", "feature", "requests", distance.alias("distance"))


def request_drift(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Week by week, how far the requests have moved from the rows the price model learned from."""
    records = decode_messages(read_table(spark, tables, REQUEST_MESSAGES), REQUEST_MESSAGE, keep=["timestamp"])
    requests = answerable(records).withColumn("week", F.trunc(utc_date(F.col("timestamp")), "week").cast("date"))
    return drift(requests, training_listings(spark, tables, as_of))


def message_profile(records: DataFrame, known: list[str]) -> DataFrame:
    """How many messages of each topic hold each field with each value type, and since when.

    `known` are the fields that the topic's readers expect, by exact name.
    """
    found = records.select("topic", "timestamp", F.explode(field_types(F.col("value"))).alias("f"))
    counts = found.groupBy("topic", "f.field", "f.type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return counts.withColumn("known", F.col("field").isin(known))


def profile_message_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The fields that both topics really carry; unknown ones and odd types are read as nulls elsewhere."""
    listings = message_profile(read_table(spark, tables, LISTING_MESSAGES), LISTING_MESSAGE.fieldNames())
    return listings.unionByName(message_profile(read_table(spark, tables, REQUEST_MESSAGES), REQUEST_MESSAGE.fieldNames()))


def unknown_names(names: DataFrame, dictionary: DataFrame, prefix: str = "", max_distance: int = 3) -> DataFrame:
    """(name, listings, suggestion, distance) for each name that the dictionary does not know.

    Both sides have one column of names.  Case, outer white space, Unicode form and
    `prefix` do not count.  Names further than `max_distance` edits from all known
    ones get no suggestion.
    """
    shared_folder(names.sparkSession)
    held = names.toDF("name").where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    held = held.select(name_forms(F.col("name"), prefix)["key"].alias("name"), "n").groupBy("name").agg(F.sum("n").alias("listings"))
    known = dictionary_spellings(dictionary.toDF("name"), "name", prefix).where("key <> ''").select(F.col("key").alias("name"), "spelling").checkpoint()
    unknown = held.where("name <> ''").join(known, "name", "left_anti").checkpoint()
    return unknown.join(nearest_names(unknown.select("name"), known, max_distance), "name", "left")


def suggest_dictionary_names(spark: SparkSession, tables: str, max_distance: int = 3) -> DataFrame:
    """Stored city and street names that are in no dictionary, with the name that each probably means."""
    listings = read_table(spark, tables, LISTINGS_TABLE)
    cities = unknown_names(listings.select("city"), read_table(spark, tables, CITY_DICTIONARY).select("city"), CITY_PREFIX, max_distance)
    streets = unknown_names(
        listings.select("street"), read_table(spark, tables, STREET_DICTIONARY).select("street_name"), max_distance=max_distance
    )
    both = cities.withColumn("kind", F.lit("city")).unionByName(streets.withColumn("kind", F.lit("street")))
    return both.select("kind", "name", "listings", "suggestion", "distance")
