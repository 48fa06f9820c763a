"""The loader job: listing messages from a topic into the listings table.

Each micro-batch is decoded once and persisted; listings whose city or street
fit the text limit are appended with the load date, the others go to the
quarantine with their raw bytes, position and reason.  Nothing is cleaned or
deduplicated: re-sent and all-null messages are stored as they decode.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatcast.functions.codec import decode_messages
from flatcast.functions.columns import batch_utc_date, date_literal, text_fits_all, utc_today
from flatcast.operators.joins import spread
from flatcast.plans.loader import TEXT_COLUMNS, listing_rejects
from flatcast.schemas import LISTING_COLUMNS, LISTING_MESSAGE, POSITION_COLUMNS
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import BATCH_DATE, BatchLog, start_for_each_batch, write_batch, writer_id


def decoded_listing_stream(spark: SparkSession, source: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The listing topic as an unbounded table of positions, raw value, time and decoded fields."""
    records = source.read_stream(spark, max_per_trigger=max_per_trigger)
    decoded = decode_messages(records, LISTING_MESSAGE, keep=[*POSITION_COLUMNS, "timestamp", "value"])
    return decoded.withColumn(BATCH_DATE, batch_utc_date())


def store_listing_batch(
    batch: DataFrame,
    batch_key: str,
    table_path: str,
    quarantine_path: str,
    load_date: dt.date | str | None = None,
    keep_positions: bool = False,
) -> dict:
    """Append one decoded batch to the listings table and its rejects to the quarantine.

    Without `load_date` the batch's own UTC date is used (stable on replay when
    the batch carries it), else today's.
    """
    if load_date is not None:
        day = date_literal(load_date)
    elif BATCH_DATE in batch.columns:
        day = F.col(BATCH_DATE)
    else:
        day = date_literal(utc_today())
    fits = text_fits_all(TEXT_COLUMNS)
    if "value" in batch.columns:
        # Raw bytes are most of a batch, and only those of rejects are written.
        batch = batch.withColumn("value", F.when(~fits, F.col("value")))
    batch = batch.drop("timestamp", "id").persist()
    try:
        counts = batch.agg(F.count_if(fits).alias("stored"), F.count_if(~fits).alias("rejected")).first()
        positions = POSITION_COLUMNS if keep_positions else []
        stored = batch.where(fits).select(*positions, *LISTING_COLUMNS, day.alias("created_at"))
        if counts["stored"]:
            write_batch(stored, table_path, batch_key, ["created_at"])
        if counts["rejected"]:
            write_batch(listing_rejects(batch), quarantine_path, batch_key)
    finally:
        batch.unpersist()
    logging.getLogger(__name__).info(
        "batch %s: %d listings written to %s, %d rejected", batch_key, counts["stored"], table_path, counts["rejected"]
    )
    return {"batch": batch_key, "rows_written": counts["stored"], "rejected": counts["rejected"]}


def start_listing_ingest(
    spark: SparkSession,
    source: Topic,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    load_date: dt.date | str | None = None,
    keep_positions: bool = False,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    log: BatchLog | None = None,
) -> StreamingQuery:
    """Start the loader stream; with no checkpoint yet it reads from the earliest message."""
    records = source.read_stream(spark, max_per_trigger=max_per_trigger).withColumn(BATCH_DATE, batch_utc_date())
    writer = writer_id(checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        # Decoding happens here, after spreading a batch read from few splits
        # (one file, or a topic with few partitions), so every core parses.
        decoded = decode_messages(spread(batch), LISTING_MESSAGE, keep=[*POSITION_COLUMNS, "timestamp", "value", BATCH_DATE])
        report = store_listing_batch(decoded, f"{writer}-{batch_id}", table_path, quarantine_path, load_date, keep_positions)
        if log is not None:
            log.add(batch_id=batch_id, **report)

    return start_for_each_batch(records, store, checkpoint, trigger)


def run_listing_ingest(spark: SparkSession, source: Topic, table_path: str, quarantine_path: str, checkpoint: str, **options) -> BatchLog:
    """Load every message available now, then stop; returns the per-batch write reports."""
    log = options.pop("log", None) or BatchLog()
    query = start_listing_ingest(spark, source, table_path, quarantine_path, checkpoint, log=log, **options)
    query.awaitTermination()
    return log
