"""Rank all documents for each of many short items, by one scan of the texts.

No index of the documents is kept.  The terms of all items go into one
Aho-Corasick automaton, which every task gets.  It finds all of them in a text in
one pass; a space on either side of each term makes it match whole terms only.
A task writes how often each term occurs in each of its documents.  With the
totals of all documents known, those counts are turned into scores, each term
adding to the items that hold it, and every task passes on its best documents.

Items are worked through in blocks of limited size, so the automaton stays small
however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatcast.session import run_folder

# Bytes of item text whose terms share an automaton.
BLOCK_BYTES = 1_000_000
# Bytes of documents scanned at once, and scores of (document, item) held at once.
STRETCH_BYTES = 2_000_000
HELD_SCORES = 2_000_000

# A term is a run of digits, letters and anything outside ASCII; only A to Z are lower-cased.
_SIGNS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order, each byte of UTF-8 spelled as one character."""
    return (text or "").encode().translate(_SIGNS).decode("latin-1").split(" ") if text else []


class TermScanner:
    """Counts given terms in texts."""

    def __init__(self, terms: list[str]):
        import ahocorasick

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._terms = len(terms)
        for number, term in enumerate(terms):
            self._automaton.add_word(f" {term} ", number)
        self._automaton.make_automaton()

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each text has, and (text, term, occurrences) of those that are looked for."""
        row = b"".join([b" ", *(part for text in texts for part in (text, b" "))]).translate(_SIGNS)
        ends = np.cumsum([len(text) + 1 for text in texts])
        filled = np.frombuffer(row, np.uint8) != 32
        begins = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
        sizes = np.diff(np.searchsorted(begins, ends), prepend=0)
        found = np.fromiter(self._automaton.iter(row.decode("latin-1")), np.dtype((np.int64, 2))).reshape(-1, 2)
        # A match ends at the space after its term, which may be the last one of its text.
        keys, times = np.unique(np.searchsorted(ends, found[:, 0]) * self._terms + found[:, 1], return_counts=True)
        return sizes, keys // self._terms, keys % self._terms, times


def _count_terms(docs: DataFrame, scanner: TermScanner) -> DataFrame:
    """`doc`, its number of terms `size`, and `terms` and `times`: which of the scanner's it has, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(scanner)
    schema = pa.schema([("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(batch):
                done = bounds[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(bounds, done + STRETCH_BYTES, "right")))
                part = batch.slice(start, stop - start)
                sizes, owner, terms, times = shared.value.count([t.as_buffer().to_pybytes() for t in part["text"]])
                offsets = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, k)) for v, k in ((terms, pa.int32()), (times, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(sizes, pa.int64()), *lists], schema=pa.schema([batch.schema.field("doc"), *schema])
                )
                start = stop

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc {kind}, size long, terms array<int>, times array<long>")


def _best_rows(rows: pa.Table, top: int) -> pa.Table:
    """The `top` rows of each item by score, equal scores by document."""
    rows = rows.take(pc.sort_indices(rows, [("item", "ascending"), ("score", "descending"), ("doc", "ascending")]))
    items = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < top))


def _score(counts: DataFrame, items_of_term: list[np.ndarray], weights: np.ndarray, n_items: int, totals: tuple[int, int], top: int) -> DataFrame:
    """The best documents of every task for each item, as (item, doc, score)."""
    n_docs, n_terms = totals
    fan = np.array([len(i) for i in items_of_term])
    starts, items = np.cumsum(fan) - fan, np.concatenate(items_of_term)
    shared = counts.sparkSession.sparkContext.broadcast((fan, starts, items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fan, starts, items, weights = shared.value
        best: pa.Table | None = None
        bar = np.ones(n_items, np.int64)  # what a document must reach to be among the best so far
        for whole in batches:
            for start in range(0, len(whole), max(1, HELD_SCORES // n_items)):
                batch = whole.slice(start, max(1, HELD_SCORES // n_items))
                owner = pc.list_parent_indices(batch["terms"]).to_numpy()
                term, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
                length = 50 + 50 * batch["size"].to_numpy() * n_docs // n_terms
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
                # Each term adds its value to all items that hold it.
                held = fan[term]
                place = np.arange(held.sum()) + np.repeat(starts[term] - np.cumsum(held) + held, held)
                scores = np.zeros(len(batch) * n_items, np.int64)
                np.add.at(scores, np.repeat(owner, held) * n_items + items[place], np.repeat(value, held))
                doc, item = np.nonzero(scores.reshape(len(batch), n_items) >= bar)
                if not len(doc):
                    continue
                found = pa.table(
                    {"item": pa.array(item, pa.int32()), "doc": batch["doc"].take(pa.array(doc)), "score": scores[doc * n_items + item]}
                )
                best = _best_rows(pa.concat_tables([best, found]) if best else found, top)
                item, number = np.unique(best["item"].to_numpy(), return_counts=True)
                full = number == top
                bar[item[full]] = best["score"].to_numpy()[np.cumsum(number)[full] - 1]
        if best:
            yield from best.combine_chunks().to_batches()

    return counts.mapInArrow(score, f"item int, doc {counts.schema['doc'].dataType.simpleString()}, score long")


def _search_block(docs: DataFrame, texts: dict, top: int) -> DataFrame:
    """The best documents for items given as {id: set of terms}."""
    spark = docs.sparkSession
    terms = sorted(set().union(*texts.values()))
    number = {term: k for k, term in enumerate(terms)}
    items_of_term: list[list[int]] = [[] for _ in terms]
    for k, held in enumerate(texts.values()):
        for term in held:
            items_of_term[number[term]].append(k)
    # Written, as the totals must be known before the first document can be scored.
    folder = run_folder(spark, "term-counts")
    _count_terms(docs, TermScanner(terms)).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_docs, n_terms = int(totals[0]), max(1, int(totals[1]))
    weights = np.zeros(len(terms), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    best = _score(counts, [np.array(i, np.int64) for i in items_of_term], weights, len(texts), (n_docs, n_terms), top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))))
    ids = F.array(*[F.lit(i) for i in texts])
    return ranked.where(F.col("rank") <= top).select(F.get(ids, F.col("item")).alias("item_id"), "rank", "doc", "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each item: item_id, rank, doc_id and score.

    A rare term weighs more than a frequent one, and further occurrences in a
    document add less and less, the longer it is.  Equal scores rank by id.

    Null and empty texts have no terms, so such documents are never found and
    such items find nothing.  Repeated documents are ranked one by one, those
    without an id last among equal scores.  Items of one id are one item with all
    their terms; those without an id are left out.  Other columns play no part.
    """
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).dropna()
    docs = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        texts: dict = {}
        for row in items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(row["id"], set()).update(t for t in terms_of(row["text"]) if t)
        texts = {i: held for i, held in texts.items() if held}
        if texts:
            found.append(_search_block(docs, texts, top))
    if not found:
        nothing = docs.limit(0).select("doc", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("score"))
        found = [nothing.join(items.limit(0).select(F.col("id").alias("item_id")), F.lit(False)).select("item_id", "rank", "doc", "score")]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("doc", id_col)
