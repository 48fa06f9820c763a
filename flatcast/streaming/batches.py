"""Running a caller's function on each micro-batch of a stream.

Each job keeps its read positions, and its state if it has any, in its
checkpoint folder, so a restart resumes after the last committed batch; a
batch that failed midway is replayed, and the writers below make a replay
replace its own earlier output instead of adding a copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


BATCH_COLUMN = "load_batch"
# Column carrying the UTC date of a micro-batch through a stream.
BATCH_DATE = "_batch_date"


@dataclass
class BatchLog:
    """Reports of the micro-batches a job has processed in this process."""

    entries: list[dict] = field(default_factory=list)

    def add(self, **report) -> None:
        self.entries.append(report)


def writer_id(checkpoint: str) -> str:
    """A short stable name for one stream, from its checkpoint folder."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def start_for_each_batch(
    stream: DataFrame,
    function: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start `function(batch, batch_id)` on each micro-batch.

    A stream without state needs `output_mode` append; one with running totals
    takes update, and then a batch holds the totals that changed.

    `trigger` is passed to `DataStreamWriter.trigger`, for example
    `{"processingTime": "60 seconds"}` for a service or `{"availableNow": True}`
    to read what is there and stop.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(function)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_for_each_batch(stream: DataFrame, function: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop."""
    query = start_for_each_batch(stream, function, checkpoint, {"availableNow": True})
    query.awaitTermination()
    return query


def write_batch(rows: DataFrame, path: str, batch_key: str, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows into its own partition of a Parquet table.

    Dynamic partition overwrite replaces only the partitions this batch
    writes, so replaying a batch leaves one copy and other batches stay.
    """
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def rows_of_batch(spark: SparkSession, path: str, batch_key: str) -> int:
    """How many rows of one batch a table holds, counted from its own partitions alone."""
    return spark.read.parquet(path).where(F.col(BATCH_COLUMN) == batch_key).count()
