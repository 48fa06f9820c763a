"""Mix sources to target weights, to the word.

Every document gets a hash-random key.  In key order, each source is taken from
the start until its budget is spent; a budget above the source's size takes the
whole source once or twice and then begins again.  The cut needs a prefix sum
of document sizes in key order, but no sort of a whole source: sizes are summed
over 1,024 equal ranges of the key, the range with the cut is divided into
1,024 again, and only the last, tiny range is sorted.  No source, however
large, ever meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatcast.llm.text import word_count
from flatcast.operators.joins import broadcast_if_small
from flatcast.session import shared_folder

RANGE_BITS = 10
LEVELS = 2
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """`source`, `source_size` and `target` from one row per source with its size.

    Sources in order of their name, null last, weigh `weights` over and over and
    share the total size by weight.  No target exceeds `max_epochs` times its
    source; what is above goes to the others by weight.  That fills all
    sources to one level per weight: those with the least room per weight reach
    their limit first, and the level follows from sums over the rest.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy("_room", F.col("source").asc_nulls_last())
    filled_before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    all_by_room = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level_here = F.when(F.col("_room") >= F.col("_level"), F.col("_level"))
    limit = max_epochs * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(filled_before), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled_before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_room", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", left / weight_left)
        # The first source with room above the level its followers would share sets the level for all of them.
        .withColumn("_level", F.first(level_here, ignorenulls=True).over(all_by_room))
        .select(
            "source",
            "source_size",
            F.least(F.col("_limit").cast("double"), F.col("_weight") * F.col("_level")).alias("target"),
        )
    )


def _range(level: int) -> Column:
    """The part of the key that tells the ranges of one level apart."""
    return F.shiftrightunsigned("_key", 64 - RANGE_BITS * (level + 1)).bitwiseAND(2**RANGE_BITS - 1)


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(broadcast_if_small(renamed), F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mix_sizes(
    docs: DataFrame,
    weights: Sequence[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and how many times it is taken.

    The document at the cut is taken when that brings the source nearer to its
    target.  Keys depend on the id alone, so reruns agree; rows with one id keep
    one order by size.  A null text has size 0 and a null source is a source.
    """
    shared_folder(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col).cast("string"), F.lit("mix")).alias("_key"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        targets.withColumn("epochs", whole.cast("int"))
        .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
        .checkpoint()
    )
    rows = _same_source(sized, plan)
    open_rows, settled = rows, []
    for level in range(LEVELS):
        open_rows = open_rows.withColumn("_range", _range(level))
        before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        cuts = (
            open_rows.groupBy("source", "_range")
            .agg(F.sum("size").alias("_sum"), F.first("left").alias("_left"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
            .where((F.col("_before") <= F.col("_left")) & (F.col("_before") + F.col("_sum") > F.col("_left")))
            .select("source", F.col("_range").alias("_cut"), (F.col("_left") - F.col("_before")).alias("_rest"))
            .checkpoint()
        )
        marked = _same_source(open_rows, cuts, "left")
        is_open = F.coalesce(F.col("_range") == F.col("_cut"), F.lit(False))
        # Without a cut the whole source fits.
        again = F.coalesce(F.col("_range") < F.col("_cut"), F.lit(True)) & (F.col("left") > 0)
        settled.append(marked.where(~is_open).withColumn("again", again).drop("_range", "_cut", "_rest"))
        open_rows = marked.where(is_open).withColumn("left", F.col("_rest")).drop("_range", "_cut", "_rest")
    before = Window.partitionBy("source").orderBy("_key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    settled.append(open_rows.withColumn("again", reached <= F.col("left")))
    mixed = settled[0]
    for part in settled[1:]:
        mixed = mixed.unionByName(part)
    return mixed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("epochs") + F.col("again").cast("int")).alias("times"),
    )


def mix_documents(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    Documents without an id cannot be matched to their share and are left out.
    """
    mixed = mix_sizes(docs, weights, id_col, **columns).where("times > 0")
    times = mixed.groupBy(F.col(id_col).alias("_id")).agg(F.max("times").alias("_times"))
    matched = docs.join(broadcast_if_small(times), F.col(id_col) == F.col("_id"))
    return matched.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)
