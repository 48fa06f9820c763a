"""Stream jobs run over a table folder's message tables, each to completion.

The message tables hold topic records, so each is read as a folder topic:
the stream starts at the earliest record and stops when none is left.  Sinks,
quarantines and checkpoints go to a fresh run folder under the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast import reference_sql as R
from flatcast.plans.scorer import decode_answers, saved_model
from flatcast.schemas import ANSWERS_TOPIC, LISTINGS_TOPIC, POSITION_COLUMNS, REQUESTS_TOPIC, STORED_LISTING
from flatcast.session import run_folder
from flatcast.sources.tables import LISTING_MESSAGES, REQUEST_MESSAGES, read_parquet_table, table_path
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import BatchLog, run_for_each_batch
from flatcast.streaming.loader import decoded_listing_stream, run_listing_ingest
from flatcast.streaming.positions import committed_positions, start_position_ledger
from flatcast.streaming.prices import current_city_prices, start_city_prices
from flatcast.streaming.scorer import run_request_scoring, start_direct_scoring


# Reference SQL (DuckDB) for the queries below, compared with them in tests.
LISTING_STREAM_SQL = f"""SELECT d.partition, d."offset", CAST(m."timestamp" AS TIMESTAMP) AS "timestamp", d.id, d.city, d.street, d.floor, d.rooms, d.price
FROM ({R.decoded_listings()}) d
JOIN listing_messages m ON m.partition = d.partition AND m."offset" = d."offset"
"""
INGESTED_LISTINGS_TODAY_SQL = f"""SELECT city, street, floor, rooms, price, CAST(timezone('UTC', now()) AS DATE) AS created_at FROM ({R.decoded_listings()}) d
WHERE COALESCE(length(city) <= 100, TRUE) AND COALESCE(length(street) <= 100, TRUE)"""
CITY_PRICES_SQL = f"""SELECT CAST(m."timestamp" AS DATE) AS day, d.city, count(*) AS listings, avg(d.price) AS average_price
FROM ({R.decoded_listings()}) d
JOIN listing_messages m ON m.partition = d.partition AND m."offset" = d."offset"
WHERE d.city IS NOT NULL AND d.price IS NOT NULL
GROUP BY 1, 2"""
COMMITTED_OFFSETS_SQL = 'SELECT partition, max("offset") + 1 AS next_offset, count(*) AS messages FROM listing_messages GROUP BY partition'


def listing_topic(tables: str) -> Topic:
    return Topic(LISTINGS_TOPIC, path=table_path(tables, LISTING_MESSAGES))


def request_topic(tables: str) -> Topic:
    return Topic(REQUESTS_TOPIC, path=table_path(tables, REQUEST_MESSAGES))


def listing_stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded listing messages with their positions, as the stream delivered them to a file sink."""
    folder = run_folder(spark, "listing-stream")
    stream = decoded_listing_stream(spark, listing_topic(tables)).drop("value")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{folder}/sink")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/sink").select(
        *POSITION_COLUMNS, "timestamp", "id", "city", "street", "floor", "rooms", "price"
    )


def stream_foreach_batch(spark: SparkSession, tables: str, max_per_trigger: int | None = None) -> DataFrame:
    """Run a per-batch function on the decoded listing stream; here it reports each batch's size."""
    folder = run_folder(spark, "foreach-batch")
    log = BatchLog()
    stream = decoded_listing_stream(spark, listing_topic(tables), max_per_trigger)

    def report(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("without_id")).first()
        log.add(batch_id=batch_id, rows=row["rows"], without_id=row["without_id"])

    run_for_each_batch(stream, report, f"{folder}/checkpoint")
    return spark.createDataFrame(
        [(e["batch_id"], e["rows"], e["without_id"]) for e in log.entries], "batch_id long, rows bigint, without_id bigint"
    )


def ingest_listings_stream(spark: SparkSession, tables: str, load_date: dt.date | str | None = None) -> DataFrame:
    """The whole loader: stream listing messages into a fresh listings table and return the table."""
    folder = run_folder(spark, "ingest")
    run_listing_ingest(
        spark, listing_topic(tables), f"{folder}/flat_listings", f"{folder}/quarantine", f"{folder}/checkpoint", load_date=load_date
    )
    return read_parquet_table(spark, f"{folder}/flat_listings", STORED_LISTING)


def committed_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Positions committed after consuming the whole listing topic, per partition."""
    folder = run_folder(spark, "positions")
    query = start_position_ledger(spark, listing_topic(tables), f"{folder}/ledger", f"{folder}/checkpoint")
    query.awaitTermination()
    return committed_positions(spark, f"{folder}/ledger")


def score_requests_stream(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | str | None = None,
    write_date: dt.date | str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """The whole scorer: stream requests, publish answers and store them; returns the published answers."""
    folder = run_folder(spark, "scorer")
    model = saved_model(spark, tables, as_of, model_path)
    answers = Topic(ANSWERS_TOPIC, path=f"{folder}/answers-topic")
    run_request_scoring(
        spark, request_topic(tables), model, answers, f"{folder}/stored_answers", f"{folder}/rejects", f"{folder}/checkpoint",
        write_date=write_date,
    )
    return decode_answers(answers.read(spark))


def stream_score_direct(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, model_path: str | None = None) -> DataFrame:
    """The saved model applied straight to the request stream, answering to a Parquet sink."""
    folder = run_folder(spark, "direct-scorer")
    model = saved_model(spark, tables, as_of, model_path)
    query = start_direct_scoring(spark, request_topic(tables), model, f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/sink").select(*POSITION_COLUMNS, "id", "prediction")


def live_city_prices(spark: SparkSession, tables: str, max_per_trigger: int | None = None) -> DataFrame:
    """Each city's daily number of new listings and average price, kept by a stream over the listing topic."""
    folder = run_folder(spark, "city-prices")
    query = start_city_prices(
        spark, listing_topic(tables), f"{folder}/totals", f"{folder}/checkpoint", max_per_trigger=max_per_trigger
    )
    query.awaitTermination()
    return current_city_prices(spark, f"{folder}/totals")
