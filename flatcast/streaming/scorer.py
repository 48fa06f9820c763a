"""The scorer job: price each request message with the saved model.

The model is loaded once when the job starts.  Each micro-batch is decoded,
the answerable requests are priced once (persisted), the answers are
published as JSON to the answers topic and appended, rounded, to the answers
table; unanswerable requests go to a reject folder with their reason.  A
price depends only on its own request, since the codes come from the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flatcast.functions.codec import decode_messages
from flatcast.functions.columns import batch_utc_date, utc_today
from flatcast.operators.joins import spread
from flatcast.plans.scorer import answer_messages, price_requests, stored_answers, unanswerable
from flatcast.schemas import POSITION_COLUMNS, REQUEST_MESSAGE
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import BATCH_DATE, BatchLog, start_for_each_batch, write_batch, writer_id


def decoded_request_stream(spark: SparkSession, source: Topic, max_per_trigger: int | None = None) -> DataFrame:
    records = source.read_stream(spark, max_per_trigger=max_per_trigger)
    return decode_messages(records, REQUEST_MESSAGE, keep=POSITION_COLUMNS).withColumn(BATCH_DATE, batch_utc_date())


def score_request_batch(
    batch: DataFrame,
    batch_key: str,
    model: PipelineModel,
    answers_topic: Topic,
    answers_table: str,
    rejects_path: str,
    write_date: dt.date | str | None = None,
    answer_log: str | None = None,
) -> dict:
    """Price one decoded batch and deliver it to the topic, the table and the reject folder.

    Without `write_date` the batch's own UTC date is used (stable on replay
    when the batch carries it), else today's.

    With `answer_log`, the answers are also kept with their request positions,
    for audits of what each run answered.
    """
    batch = batch.persist()
    scored = price_requests(model, batch, [*POSITION_COLUMNS, "id"]).persist()
    try:
        day = write_date
        if day is None:
            first = batch.select(BATCH_DATE).first() if BATCH_DATE in batch.columns else None
            day = first[0] if first is not None else utc_today()
        sent = answers_topic.publish(answer_messages(scored), batch_key=batch_key)
        if sent:
            write_batch(stored_answers(scored, day), answers_table, batch_key, ["created_at"])
            if answer_log:
                write_batch(scored, answer_log, batch_key)
        rejects = unanswerable(batch)
        rejected = rejects.count()
        if rejected:
            write_batch(rejects, rejects_path, batch_key)
    finally:
        scored.unpersist()
        batch.unpersist()
    return {"batch": batch_key, "answers": sent, "rejected": rejected}


def start_request_scoring(
    spark: SparkSession,
    source: Topic,
    model: PipelineModel,
    answers_topic: Topic,
    answers_table: str,
    rejects_path: str,
    checkpoint: str,
    write_date: dt.date | str | None = None,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    log: BatchLog | None = None,
    answer_log: str | None = None,
) -> StreamingQuery:
    """Start the scorer stream; with no checkpoint yet it reads from the earliest request."""
    records = source.read_stream(spark, max_per_trigger=max_per_trigger).withColumn(BATCH_DATE, batch_utc_date())
    writer = writer_id(checkpoint)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        # Decoding happens here, after spreading a batch read from few splits.
        batch = decode_messages(spread(batch), REQUEST_MESSAGE, keep=[*POSITION_COLUMNS, BATCH_DATE])
        report = score_request_batch(
            batch, f"{writer}-{batch_id}", model, answers_topic, answers_table, rejects_path, write_date, answer_log
        )
        if log is not None:
            log.add(batch_id=batch_id, **report)

    return start_for_each_batch(records, fan_out, checkpoint, trigger)


def run_request_scoring(spark: SparkSession, source: Topic, model: PipelineModel, answers_topic: Topic, answers_table: str, rejects_path: str, checkpoint: str, **options) -> BatchLog:
    """Answer every request available now, then stop; returns the per-batch reports."""
    log = options.pop("log", None) or BatchLog()
    query = start_request_scoring(spark, source, model, answers_topic, answers_table, rejects_path, checkpoint, log=log, **options)
    query.awaitTermination()
    return log


def start_direct_scoring(
    spark: SparkSession,
    source: Topic,
    model: PipelineModel,
    sink_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply the model straight to the request stream and append answers to a Parquet sink.

    The file sink commits each batch in its own log, so a replay never adds a
    second copy.  No callback runs on the driver per batch.
    """
    stream = decoded_request_stream(spark, source, max_per_trigger)
    answers = price_requests(model, stream, [*POSITION_COLUMNS, "id"])
    return (
        answers.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
