"""Find near copies among documents: MinHash signatures joined by Hamming distance.

A document is its set of word shingles, and its signature is 50 MinHash values
of 16 bits.  Two signatures differ in about as many places as their sets differ
in share, so near copies are pairs within a Hamming distance.  Such pairs are
found through several indexes at once: a signature is cut into 10 chunks of 5
values, and of two signatures that differ in at most 19 places, some chunk
differs in at most one (the pigeonhole principle).  Every chunk is therefore
entered with each of its values left out in turn, and all pairs within
distance 19 meet under an equal key.  A pair whose sets share 80 % misses every
key, for being beyond that distance, less than once in 100,000 times.

Equal word sequences are reduced to one before, and documents that share a key
are linked to the key's smallest member, so a group of n copies costs n links
and not n squared.  Members far from the smallest, which may only quote the same
passage, are compared with the others of their key.  These links gather families, whose members are then
compared by their whole shingle sets, in blocks of bounded size; only links that
join two components leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.llm.components import connected_components
from flatcast.llm.text import without_ids
from flatcast.operators.joins import broadcast_if_small
from flatcast.session import shared_folder

CHUNKS, CHUNK_VALUES = 10, 5
VALUES = CHUNKS * CHUNK_VALUES
# Links between families need signatures that agree in half their places, far below any near copy.
FAMILY_DISTANCE = VALUES // 2
# Documents and bytes of text that one block of a family holds, about.
BLOCK_DOCUMENTS, BLOCK_BYTES = 500, 2_000_000
# Members of one key that meet in one task, about.
KEY_MEMBERS = 2_000

_RANDOM = np.random.default_rng(20)
_MULTIPLIERS = _RANDOM.integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORDS_AT_ONCE = 50_000


def _powers(base: int, count: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _WordHasher:
    """Hashes many words in a few array operations, as polynomials modulo 2^64 of their bytes."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self._up, self._down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        parts = [self._some(words[k : k + _WORDS_AT_ONCE]) for k in range(0, len(words), _WORDS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    def _some(self, words: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b" ".join(words), np.uint8)
        if len(data) > len(self._up):
            self._grow(2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        return _mixed((sums[ends] - sums[starts]) * self._down[starts])


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(29)


def _words(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only), cut at ASCII white space."""
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, width: int) -> set[bytes]:
    """The distinct runs of `width` words; the whole text if it has fewer; empty without words."""
    words = _words(text)
    return {b" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _signature(hashes: np.ndarray) -> bytes:
    """The lowest of each of the permuted hashes, 16 bits of it."""
    lowest = np.full(VALUES, 2**64 - 1, np.uint64)
    for k in range(0, len(hashes), 512):
        np.minimum(lowest, (hashes[k : k + 512, None] * _MULTIPLIERS).min(axis=0), out=lowest)
    return (_mixed(lowest) >> np.uint64(48)).astype("<u2").tobytes()


def signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """`id`, `n_shingles`, `digest` of the word sequence and `signature`; the last two null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _WordHasher()
        for batch in batches:
            counts, digests, signed = [], [], []
            for text in batch.column(1):
                words = _words(text.as_py())
                if not words:
                    counts.append(0)
                    digests.append(None)
                    signed.append(None)
                    continue
                hashes, size = hasher(words), min(width, len(words))
                joined = np.zeros(len(words) - size + 1, np.uint64)
                for k in range(size):
                    joined = _mixed(joined + hashes[k : len(hashes) - size + 1 + k])
                joined = np.unique(joined)
                counts.append(len(joined))
                digests.append(blake2b(b" ".join(words), digest_size=16).digest())
                signed.append(_signature(joined))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary())]
            yield pa.record_batch(columns, ["id", "n_shingles", "digest", "signature"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sign, "id long, n_shingles long, digest binary, signature binary")


def _keys(signature: Column) -> Column:
    """One key for each chunk and each of its values left out."""
    value = lambda at: F.substring(signature, 2 * at + 1, 2)
    keys = []
    for first in range(0, VALUES, CHUNK_VALUES):
        places = range(first, first + CHUNK_VALUES)
        keys += [F.xxhash64(F.lit(out), *[value(p) for p in places if p != out]) for out in places]
    return F.array(*keys)


def _distance(left: Column, right: Column) -> Column:
    """In how many places two signatures differ."""
    differ = [(F.substring(left, 2 * k + 1, 2) != F.substring(right, 2 * k + 1, 2)).cast("int") for k in range(VALUES)]
    return sum(differ[1:], differ[0])


def _links_of_others(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the rows that ask to all rows of their group with a near signature, directly or through others."""
    rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "signature", "asks")), strict=True)]
    ids = [row[0] for row in rows]
    # One row for each place of the signature.
    places = np.frombuffer(b"".join(row[1] for row in rows), "<u2").reshape(-1, VALUES).T.copy()
    group, found = np.arange(len(rows)), []
    for k in np.flatnonzero([row[2] for row in rows]):
        near = np.flatnonzero((places != places[:, k : k + 1]).sum(axis=0) <= FAMILY_DISTANCE)
        met, at = np.unique(group[near], return_index=True)
        if len(met) > 1:
            found += [(ids[k], ids[other]) for other in near[at] if group[other] != group[k]]
            group[np.isin(group, met)] = met[0]
    yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def candidate_links(signed: DataFrame) -> DataFrame:
    """Links `a`, `b` that connect all documents with a common key and near signatures; `signed` has `id` and `signature`.

    A key's smallest member is linked to those near it, which settles most keys.  Where it has others, such as documents
    that only quote the same passage, these are compared with all members of the key but the smallest.
    """
    entries = signed.select("id", F.explode(_keys(F.col("signature"))).alias("key"))
    firsts = entries.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("_last")).where("a < _last").drop("_last")
    met = entries.join(firsts, "key").where("a < id").groupBy("a", F.col("id").alias("b")).agg(F.collect_set("key").alias("keys"))
    left = signed.select(F.col("id").alias("a"), F.col("signature").alias("_left"))
    right = signed.select(F.col("id").alias("b"), "signature")
    near = _distance(F.col("_left"), F.col("signature")) <= FAMILY_DISTANCE
    met = met.join(left, "a").join(right, "b").select("a", "b", "keys", "signature", near.alias("near")).checkpoint()

    members = met.select(F.explode("keys").alias("key"), F.col("b").alias("id"), "signature", (~F.col("near")).alias("asks"))
    blocks = lambda count: F.ceil(count / KEY_MEMBERS)
    sizes = (
        members.groupBy("key")
        .agg(F.count_if("asks").alias("_asking"), F.count("*").alias("_all"))
        .where("_asking > 0 and _all > 1")
        .select("key", blocks(F.col("_asking")).alias("_asking"), blocks(F.col("_all")).alias("_all"))
        .checkpoint()
    )
    open_rows = members.join(broadcast_if_small(sizes), "key")
    # Every block of those that ask meets every block of all.
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = open_rows.where("asks").select("key", block("_asking").alias("_a"), each("_all").alias("_b"), "id", "signature", "asks")
    asked = open_rows.select("key", each("_asking").alias("_a"), block("_all").alias("_b"), "id", "signature", F.lit(False).alias("asks"))
    others = asking.unionByName(asked).groupBy("key", "_a", "_b").applyInArrow(_links_of_others, "a long, b long")
    return met.where("near").select("a", "b").unionByName(others.where("a <> b"))


def _joining_links(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links between documents of one block pair whose sets are similar, none of them superfluous."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
    rows = [(node, block, shingle_set(text, width)) for node, block, text in rows]
    parent = list(range(len(rows)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    rows.sort(key=lambda row: (len(row[2]), row[0]))
    one_block = len({block for _, block, _ in rows}) == 1
    for i, (node, block, shingles) in enumerate(rows):
        for j in range(i - 1, -1, -1):
            other, other_block, smaller = rows[j]
            if 100 * len(smaller) < percent * len(shingles):
                break
            if (block == other_block and not one_block) or root(i) == root(j):
                continue
            both = len(shingles & smaller)
            if 100 * both >= percent * (len(shingles) + len(smaller) - both):
                parent[root(i)] = root(j)
                yield other, node


def confirmed_links(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all documents of a family whose sets are similar, directly or through others.

    `texts` has `id` and `text`; `families` has `node` and `component`.  A large family is dealt into blocks by a hash, and every two
    blocks meet in one group.
    """
    members = texts.join(broadcast_if_small(families), F.col("id") == F.col("node")).drop("node")
    size = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    blocks = members.groupBy("component").agg(F.ceil(size).alias("_blocks"))
    placed = members.join(broadcast_if_small(blocks), "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("_blocks"))
    )
    # Every block meets itself and each other block once.
    meetings = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    groups = meetings.select(
        "component", F.least("block", "_other").alias("_a"), F.greatest("block", "_other").alias("_b"), "id", "block", "text"
    )

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(_joining_links((b.select(["id", "block", "text"]) for b in batches), width, percent))
        yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return groups.groupBy("component", "_a", "_b").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: the size of its shingle set and the smallest id reachable over near copies.

    Documents are linked when their sets of `width`-word shingles share at
    least `percent` % of their union; letter case A-Z and white space do not
    count.  Texts without words are linked with nothing.  Rows that share an id
    are one document; rows without an id stay alone and are kept.
    """
    shared_folder(docs.sparkSession)
    signed = signatures(docs, width, id_col, text_col).checkpoint()
    # One representative for each word sequence.
    firsts = (
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
        .where("first is not null")
        .checkpoint()
    )
    families = connected_components(candidate_links(firsts.select(F.col("first").alias("id"), "signature"))).checkpoint()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    links = confirmed_links(texts, families, width, percent)
    joined = connected_components(links).withColumnRenamed("node", "first")
    groups = firsts.join(broadcast_if_small(joined), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    found = signed.join(groups, "digest", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies, the one with the smallest id."""
    return without_ids(docs, near_duplicates(docs, id_col=id_col, text_col=text_col).where("not kept"), id_col)
