"""Find documents with equal texts by naming their blocks, without trusting a hash.

Texts are cut into fixed-size blocks.  The distinct blocks are sorted and
numbered, so a block's number is its name: equal numbers mean equal text.  Then
adjacent pairs of names are named the same way, again and again, until one name
stands for the whole text.  Two texts with as many blocks are equal exactly when
that last name is.

Most texts occur once.  A SHA-256 tells them apart beforehand, so only texts
whose digest occurs twice or more are cut up and moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.llm.text import without_ids
from flatcast.operators.joins import broadcast_if_small
from flatcast.session import shared_folder

BLOCK_CHARS = 16_384


def _named(rows: DataFrame, parts: list[str]) -> DataFrame:
    """`rows` with `parts` replaced by `name`, a number that only equal parts share."""
    names = (
        rows.groupBy(*parts)
        .agg(F.lit(1).alias("_one"))
        # Ranges of a hash, as Spark gathers samples of the sort key on the driver and blocks are long.
        .repartitionByRange(F.xxhash64(*parts))
        .sortWithinPartitions(*parts)
        .select(*parts, F.monotonically_increasing_id().alias("name"))
        # Written once: a number must not change when a task is repeated.
        .checkpoint()
    )
    return rows.join(names, parts).drop(*parts)


def name_texts(texts: DataFrame) -> DataFrame:
    """`id`, `digest`, `blocks` and `name` from `id`, `digest` and `text`.

    Rows with equal `blocks` and `name` have equal texts.  The loop runs once
    for each doubling of the longest text's blocks.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    blocks = texts.withColumn("_pieces", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(pieces))
    rows = blocks.select(
        "id", "digest", F.size("_pieces").alias("blocks"), F.posexplode("_pieces").alias("at", "block")
    )
    rows = _named(rows, ["block"]).checkpoint()
    done, width = rows.where("blocks = 1").drop("at"), 1
    longest = rows.agg(F.max("blocks")).first()[0] or 1
    while width < longest:
        width *= 2
        pairs = (
            rows.where(F.col("blocks") > width // 2)
            .groupBy("id", "digest", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        rows = _named(pairs, ["left", "right"]).checkpoint()
        done = done.unionByName(rows.where((F.col("blocks") <= width) & (F.col("blocks") > width // 2)).drop("at"))
    return done


def text_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays of its equal texts, how many they are, and the text's SHA-256.

    A null text counts as empty.  The largest id stays.  Rows without an id are
    counted; they stay only if no equal text has an id.  Rows with equal ids and
    texts share one outcome.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = texts.select("id", "digest").checkpoint()
    repeated = digests.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    names = name_texts(texts.join(broadcast_if_small(repeated), "digest")).distinct()
    names = names.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "blocks", "name")
    rows = digests.join(
        names, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"
    ).checkpoint()
    groups = (
        rows.where("name is not null")
        .groupBy("blocks", "name")
        .agg(F.max("id").alias("_keep"), F.count("*").alias("_size"))
    )
    keep = F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("_keep"))
    return rows.join(broadcast_if_small(groups), ["blocks", "name"], "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each text, the one with the largest id."""
    return without_ids(docs, text_copies(docs, id_col, text_col).where("not kept"), id_col)
