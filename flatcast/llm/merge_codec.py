"""Encode and decode texts with a byte-level vocabulary of ranks, by queries inside each task.

A rank file gives every token's bytes and its rank, which is also its id.  A text
is split into words by a pattern, and within a word the neighbouring tokens whose
joint bytes rank lowest are merged, leftmost first, until none can be.

Tasks do this with DuckDB on the distinct new words of a stretch of text.  Their
bytes are rows of (word, position, token).  A recursive query joins neighbours
with the table of merges, contracts each word's lowest pair, and goes on with the
words that changed.  Decoding joins ids with the tokens' bytes and aggregates them
in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.llm.token_counts import Encoder

# Letters, digits and other signs each with a space before them, English endings, and white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of distinct words, and of the longer parts made of them, remembered between stretches.
WORD_CACHE_CHARS = 5_000_000
PART_CACHE_CHARS = 2_000_000
# Rows of a batch worked on at once, and tokens decoded by one query.
SLICE_ROWS = 1_000
DECODED_TOKENS = 1_000_000

# One round contracts every place where a word's lowest pair occurs, but for the
# second of two that overlap.  That equals one place at a time, unless the new token
# can merge again at a lower rank (`alone`); then only the leftmost place is taken.
# Windows without an order go by the order of rows, which DuckDB keeps in one thread.
MERGE_SQL = """
WITH RECURSIVE rounds(word, pos, token, round) AS (
    SELECT word, pos, token, 0 FROM symbols
    UNION ALL (
        WITH neighbours AS (
            SELECT *, CASE WHEN lead(word) OVER () = word THEN lead(token) OVER () END AS next_token FROM rounds
        ), pairs AS (
            SELECT n.*, m.merged, m.alone
            FROM neighbours n LEFT JOIN merges m ON m.first = n.token AND m.second = n.next_token
        ), lowest AS (
            SELECT word, min(merged * 4294967296 + pos) AS least FROM pairs WHERE merged IS NOT NULL GROUP BY word
        ), marked AS (
            SELECT word, pos, token, round, least >> 32 AS merged,
                   coalesce(merged = least >> 32 AND (NOT alone OR pos = least & 4294967295), false) AS joins
            FROM pairs JOIN lowest USING (word)
            ORDER BY pos
        ), placed AS (
            SELECT *, row_number() OVER () AS place FROM marked
        ), bounded AS (
            SELECT *, max(CASE WHEN NOT joins THEN place ELSE 0 END) OVER (ROWS UNBOUNDED PRECEDING) AS apart FROM placed
        ), turns AS (
            SELECT *, place - coalesce(lag(apart) OVER (), 0) AS turn FROM bounded
        )
        SELECT word, pos, CASE WHEN joins THEN merged ELSE token END::INTEGER, round + 1 FROM turns WHERE turn % 2 = 1
    )
)
SELECT pos, token
FROM rounds JOIN (SELECT word, max(round) AS round FROM rounds GROUP BY word) USING (word, round)
ORDER BY pos
"""
DECODE_SQL = """
SELECT text, string_agg(piece, '') AS piece
FROM (SELECT text, piece FROM ids JOIN pieces USING (token) ORDER BY pos)
GROUP BY text
"""


class MergeCodec(Encoder):
    """Finds and remembers the parts of texts as `Encoder` does, and encodes new ones by `MERGE_SQL`."""

    def __init__(self, path: str):
        import duckdb
        import regex

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = regex.compile(WORD_PATTERN).findall
        self._in_parts = True
        self._encode = self._encode_texts
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]
        self._byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Two bytes that no token holds side by side are never merged.
        self._touch = np.zeros((256, 256), bool)
        for token in ranks:
            letters = np.frombuffer(token, np.uint8)
            self._touch[letters[:-1], letters[1:]] = True
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._store("merges", _merge_table(ranks))
        # Bytes are spelled as the characters of the same number, as DuckDB joins only text.
        pieces = pa.array([token.decode("latin-1") for token in ranks])
        self._store("pieces", pa.table({"token": pa.array(ranks.values(), pa.int32()), "piece": pieces}))
        self._words: dict[str, bytes] = {}
        self._word_chars = 0
        self._forget()

    def _store(self, name: str, rows: pa.Table) -> None:
        self._db.register("given", rows)
        self._db.execute(f"CREATE TABLE {name} AS FROM given")
        self._db.unregister("given")

    def _look_up(self, parts: list[str]) -> np.ndarray:
        if self._chars > PART_CACHE_CHARS:
            self._forget()
        return super()._look_up(parts)

    def _encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        if self._word_chars > WORD_CACHE_CHARS:
            self._words.clear()
            self._word_chars = 0
        split = [self._split(text) for text in texts]
        new = list(set().union(*split).difference(self._words))
        if new:
            self._words.update(zip(new, self._merge(new), strict=True))
            self._word_chars += sum(map(len, new))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32) for words in split]

    def _merge(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, as 32-bit integers in the machine's order."""
        encoded = [word.encode() for word in words]
        letters = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(word) for word in encoded])
        begins = np.zeros(len(letters), bool)
        begins[ends[:-1]] = True
        begins[1:] |= ~self._touch[letters[:-1], letters[1:]]
        places = np.arange(len(letters), dtype=np.int32)
        symbols = pa.table({"word": np.cumsum(begins, dtype=np.int32), "pos": places, "token": self._byte_tokens[letters]})
        self._db.register("symbols", symbols)
        found = self._db.sql(MERGE_SQL).to_arrow_table()
        self._db.unregister("symbols")
        ids, cuts = found["token"].to_numpy().tobytes(), np.searchsorted(found["pos"].to_numpy(), ends) * 4
        start = 0
        for stop in cuts.tolist():
            yield ids[start:stop]
            start = stop

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The bytes of each text; text k has the ids from ends[k] to ends[k + 1]."""
        first = 0
        while first < len(ends) - 1:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODED_TOKENS, "right")) - 1)
            sizes = np.diff(ends[first : last + 1])
            texts = np.repeat(np.arange(last - first, dtype=np.int32), sizes)
            places = np.arange(len(texts), dtype=np.int32)
            self._db.register("ids", pa.table({"text": texts, "pos": places, "token": ids[ends[first] : ends[last]]}))
            found = dict(self._db.sql(DECODE_SQL).fetchall())
            self._db.unregister("ids")
            yield from (found.get(k, "").encode("latin-1") for k in range(last - first))
            first = last


def _merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every two tokens whose joint bytes are a token again."""
    rows = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    first, second, merged = np.array(rows, np.int64).reshape(-1, 3).T
    falling = np.concatenate([first[merged < first], second[merged < second]])
    return pa.table({"first": first, "second": second, "merged": merged, "alone": np.isin(merged, falling)})


@lru_cache(maxsize=1)
def merge_codec(path: str) -> MergeCodec:
    return MergeCodec(path)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rows in batches:
        for start in range(0, max(1, len(rows)), SLICE_ROWS):
            yield rows.slice(start, SLICE_ROWS)


def _ids(codec: MergeCodec, texts: pa.Array) -> pa.Array:
    ids, sizes = codec.ids(texts)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids.view(np.int32)))


def _bytes(codec: MergeCodec, ids: pa.Array) -> pa.Array:
    return pa.array(codec.decode(ids.values.to_numpy(), ids.offsets.to_numpy()), pa.binary())


def merged_ids(text: Column, ranks: str) -> Column:
    """The token ids of a text, special strings as ordinary text; none for a null or empty text.

    `ranks` is the path of a `.tiktoken` file that every worker can read.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            yield _ids(merge_codec(ranks), texts)

    return encode(F.coalesce(text, F.lit("")))


def bytes_of_ids(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; ids cut out of a text may not be whole characters."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in _slices(batches):
            yield _bytes(merge_codec(ranks), rows)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its token `ids`, and `decoded`, the bytes that they stand for.

    A null text counts as empty and has no ids.  Repeated rows and rows without
    an id each get their row, and other columns play no part.  However long a
    text is, it is worked through in stretches; only a run of one kind of
    character (digits, say) without any break takes time with the square of its length.
    """

    # Both ways in one function, as each function of a task has a Python worker with its own codec.
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = merge_codec(ranks)
        for texts in _slices(batches):
            ids = _ids(codec, texts)
            yield pa.StructArray.from_arrays([ids, _bytes(codec, ids)], ["ids", "decoded"])

    return docs.select(F.col(id_col), both(F.coalesce(F.col(text_col), F.lit(""))).alias("_found")).select(id_col, "_found.*")
