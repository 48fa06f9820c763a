"""Message topics.

A `Topic` is read and written like Spark's Kafka source and sink: records with
key, value, topic, partition, offset, timestamp and timestampType.  With
`servers` set it is a Kafka topic (the `spark-sql-kafka-0-10` package must be
on the classpath).  Without, it is a folder (or one file) of Parquet files in
the same record schema, read recursively, which Spark's file stream source
reads as an unbounded table; new files are new messages.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.schemas import TOPIC_RECORD
from flatcast.sources.tables import is_missing_data


@dataclass(frozen=True)
class Topic:
    name: str
    path: str | None = None
    servers: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    def _kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **dict(self.options)}

    def read(self, spark: SparkSession) -> DataFrame:
        """All records currently in the topic, as a batch; none if nothing was ever sent."""
        if self.is_kafka:
            return (
                spark.read.format("kafka")
                .options(**self._kafka_options())
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load()
            )
        try:
            return spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(self.path)
        except AnalysisException as exc:
            if is_missing_data(exc):
                return spark.createDataFrame([], TOPIC_RECORD)
            raise

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "earliest",
        max_per_trigger: int | None = None,
    ) -> DataFrame:
        """The topic as an unbounded table.

        Without a checkpoint the stream starts at `starting_offsets` (earliest
        by default, so messages sent while no consumer ran are read); with
        one, it resumes after the last committed batch.  `max_per_trigger`
        caps offsets (Kafka) or files (folder) per micro-batch.
        """
        if self.is_kafka:
            reader = (
                spark.readStream.format("kafka")
                .options(**self._kafka_options())
                .option("subscribe", self.name)
                .option("startingOffsets", starting_offsets)
            )
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.load()
        reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame, batch_key: str | None = None) -> int:
        """Send each row's `key` and `value` as one message; returns and logs the rows sent.

        An empty input sends nothing.  Errors propagate to the caller.  On a
        folder topic each publish is one subfolder; giving the same
        `batch_key` again replaces that subfolder, so a replayed micro-batch
        leaves one copy.  Kafka delivery is at-least-once.
        """
        messages = messages.persist()
        try:
            sent = self._send(messages, batch_key or uuid.uuid4().hex)
        finally:
            messages.unpersist()
        logging.getLogger(__name__).info("%d messages sent to %s", sent, self.name)
        return sent

    def _send(self, messages: DataFrame, batch_key: str) -> int:
        sent = messages.count()
        if sent == 0:
            return 0
        if self.is_kafka:
            messages.select("key", "value").write.format("kafka").options(**self._kafka_options()).option(
                "topic", self.name
            ).save()
        else:
            (
                messages.select(
                    "key",
                    "value",
                    F.lit(self.name).alias("topic"),
                    F.lit(None).cast("int").alias("partition"),
                    F.lit(None).cast("long").alias("offset"),
                    F.current_timestamp().alias("timestamp"),
                    F.lit(0).alias("timestampType"),
                )
                .write.mode("overwrite")
                .parquet(f"{self.path.rstrip('/')}/batch={batch_key}")
            )
        return sent
