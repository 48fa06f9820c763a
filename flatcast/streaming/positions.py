"""A ledger of consumed topic positions.

Each micro-batch records, per topic partition, the next offset to read and
the messages it read, in its own partition of a small table.  Summed over
batches this is what the consumer has committed, in Kafka's terms: the
position a restart resumes from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatcast.sources.tables import is_missing_data
from flatcast.sources.topics import Topic
from flatcast.streaming.batches import start_for_each_batch, write_batch, writer_id

LEDGER_SCHEMA = "partition int, next_offset bigint, messages bigint"


def batch_positions(records: DataFrame) -> DataFrame:
    return records.groupBy("partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("messages")
    )


def start_position_ledger(
    spark: SparkSession, source: Topic, ledger_path: str, checkpoint: str, trigger: dict | None = None, max_per_trigger: int | None = None
) -> StreamingQuery:
    stream = source.read_stream(spark, max_per_trigger=max_per_trigger).select("partition", "offset")
    writer = writer_id(checkpoint)

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_positions(batch), ledger_path, f"{writer}-{batch_id}")

    return start_for_each_batch(stream, record, checkpoint, trigger)


def committed_positions(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Per partition: the next offset to read and the messages read so far."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as exc:
        if is_missing_data(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise
    return ledger.groupBy("partition").agg(
        F.max("next_offset").alias("next_offset"), F.sum("messages").cast("long").alias("messages")
    )
