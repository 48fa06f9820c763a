"""Join helpers that broadcast only what is measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `side` for broadcast when it has at most `max_rows` rows.

    The count is taken first, so a side that grows with the data falls back to
    a shuffled join (with adaptive skew handling) instead of exhausting memory.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def spread(frame: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Redistribute a frame read from too few splits before CPU-heavy row work.

    A table stored as one small file (or one row group) is scanned by a single
    task, so everything up to the first shuffle would run on one core.  When
    the frame has fewer partitions than the session's default parallelism, each
    is spread round-robin over that many new ones, so that a task's share stays
    below that of one split however many splits there are; a large table already
    has enough splits and passes through untouched, with no extra shuffle.
    """
    target = min_partitions or frame.sparkSession.sparkContext.defaultParallelism
    splits = frame.rdd.getNumPartitions()
    if splits >= target:
        return frame
    return frame.repartition(target * max(1, splits))
