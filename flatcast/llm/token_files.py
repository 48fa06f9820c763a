"""Store token ids in compressed files that can be searched without unpacking them.

Each shard is a wavelet matrix: plane by plane, from the highest bit of an id to
the lowest, one bit per token, with the tokens whose bit was 0 moved before the
others after each plane.  Counts of ones at every 512th bit make rank and select
quick, and with those the matrix answers which token stands at a place, how often
an id occurs in a stretch, and where.

A shard is a row of a Parquet folder, so Spark writes it anywhere, repeats it if
an executor is lost, and compresses it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatcast.llm.token_counts import text_encoder
from flatcast.operators.joins import broadcast_if_small

# Tokens after which a shard ends with the current document.
SHARD_TOKENS = 1 << 20
RANK_STEP = 512
_BLOCK_BYTES = RANK_STEP // 8
_FOUND_AT_ONCE = 4096
# Documents that are encoded together.
SLICE_ROWS = 4096

SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, planes binary, ranks binary, depth int"


def _places(ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a plane has zeros and where ones.  Moving ids by place takes about half the time of moving them by a mask."""
    return np.flatnonzero(~ones), np.flatnonzero(ones)


class WaveletMatrix:
    """An array of token ids as bit planes.

    `planes` holds one row of packed bits for each bit of an id, filled up to whole
    blocks of `RANK_STEP` bits, and `ranks` how many ones lie before each block.
    """

    def __init__(self, planes: np.ndarray, ranks: np.ndarray, length: int):
        self.planes, self.ranks, self.length = planes, ranks, length

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rows = ids.astype(np.uint16) if depth <= 16 else ids
        blocks = -(-len(ids) // RANK_STEP)
        planes = np.zeros((depth, blocks * _BLOCK_BYTES), np.uint8)
        for level in range(depth):
            ones = rows & rows.dtype.type(1 << (depth - 1 - level)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            rows = np.concatenate([rows[places] for places in _places(ones)])
        ranks = np.zeros((depth, blocks + 1), "<u4")
        np.cumsum(np.bitwise_count(planes).reshape(depth, blocks, _BLOCK_BYTES).sum(axis=2), axis=1, out=ranks[:, 1:])
        return cls(planes, ranks, len(ids))

    def to_bytes(self) -> tuple[bytes, bytes]:
        """The planes and the ranks."""
        return self.planes.tobytes(), self.ranks.tobytes()

    @classmethod
    def from_bytes(cls, planes: bytes, ranks: bytes, length: int, depth: int) -> WaveletMatrix:
        return cls(np.frombuffer(planes, np.uint8).reshape(depth, -1), np.frombuffer(ranks, "<u4").reshape(depth, -1), length)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first `end` bits of a plane."""
        block, rest = divmod(end, RANK_STEP)
        some = self.planes[level, block * _BLOCK_BYTES : (block + 1) * _BLOCK_BYTES]
        return int(self.ranks[level, block]) + int(np.unpackbits(some, bitorder="little")[:rest].sum())

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            bit = int(self.planes[level][at // 8]) >> at % 8 & 1
            value = value * 2 + bit
            at = self._zeros(level) + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id within a stretch lie after the last plane."""
        depth = len(self.planes)
        if token < 0 or token >> depth:
            return 0, 0
        for level in range(depth):
            before, until = self._ones(level, start), self._ones(level, end)
            if token >> (depth - 1 - level) & 1:
                start, end = self._zeros(level) + before, self._zeros(level) + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id from `start` up to `end`, or as far as there are ids."""
        end = self.length if end is None else min(end, self.length)
        first, last = self._range(token, min(start, end), end)
        return last - first

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The places of the nth (from 0) bits of a kind in a plane: the block by its rank, then the bit within it."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * RANK_STEP - before
        block = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[level].reshape(-1, _BLOCK_BYTES)[block], axis=1, bitorder="little")
        met = np.cumsum(bits == bit, axis=1, dtype=np.int16)
        return block * RANK_STEP + np.argmax(met > (nth - before[block])[:, None], axis=1)

    def find(self, token: int) -> Iterator[np.ndarray]:
        """The places of an id in order, some thousands at a time."""
        first, last = self._range(token, 0, self.length)
        for start in range(first, last, _FOUND_AT_ONCE):
            at = np.arange(start, min(last, start + _FOUND_AT_ONCE))
            for level in reversed(range(len(self.planes))):
                bit = token >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, bit, at - self._zeros(level) if bit else at)
            yield at

    def decode(self) -> np.ndarray:
        """All ids, by undoing the planes from the last to the first."""
        depth = len(self.planes)
        rows = np.zeros(self.length, np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            zeros, ones = _places(self._bits(level))
            upper = np.empty_like(rows)
            upper[zeros] = rows[: len(zeros)]
            upper[ones] = rows[len(zeros) :] | rows.dtype.type(1 << (depth - 1 - level))
            rows = upper
        return rows.astype("<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append `end_id`, and write the ids in ascending document order to a new `folder`.

    A null text is empty and leaves only the end id.  Documents without an id
    come first; rows with one id keep no set order among them.  A document is
    never divided, so a very long one makes a larger shard.
    """
    end = np.array([end_id], np.uint32)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        rows: list[np.ndarray] = []

        def finished() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(rows))
            planes, ranks = matrix.to_bytes()
            columns = [[part], [shard], [size], [ids], [[len(r) for r in rows]], [planes], [ranks], [len(matrix.planes)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int32()]
            names = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                some = batch.slice(at, SLICE_ROWS)
                tokens, lengths = encoder.ids(some.column(1))
                for doc, found in zip(some.column(0).to_pylist(), np.split(tokens, np.cumsum(lengths)[:-1]), strict=True):
                    ids.append(doc)
                    rows.append(np.concatenate([found, end]))
                    size += len(rows[-1])
                    if size >= SHARD_TOKENS:
                        yield finished()
                        shard, size, ids, rows = shard + 1, 0, [], []
        if rows:
            yield finished()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(folder)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix.from_bytes(row["planes"], row["ranks"], row["n_tokens"], row["depth"])


def _offsets(files: DataFrame) -> DataFrame:
    """`part`, `shard` and `_offset`, the number of ids in all shards before."""
    # Shards before this one in its part, and parts before this one, in two short sums.
    sizes = files.select("part", "shard", "n_tokens")
    ahead = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return sizes.join(parts, "part").select(
        "part", "shard", (F.col("_before") + F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0))).alias("_offset")
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `ids_crc32` from the shards; `start` counts all ids before the document.

    The checksum covers the ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _matrix(row).decode()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], starts, row["lengths"], sums]
                place = [pa.array(np.full(len(sums), row[c], np.int32)) for c in ("part", "shard")]
                yield pa.record_batch([*place, *(pa.array(c, pa.int64()) for c in columns)], ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = files.mapInArrow(documents, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(broadcast_if_small(_offsets(files)), ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def count_in_files(files: DataFrame, tokens: Sequence[int]) -> DataFrame:
    """`token` and `n`, how often each of a few ids occurs in all documents; 0 for an id that never does."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = _matrix(row)
                yield pa.record_batch([pa.array(wanted, pa.int64()), pa.array([matrix.count(t) for t in wanted], pa.int64())], ["token", "n"])

    wanted = sorted(set(tokens))
    asked = files.sparkSession.createDataFrame([(t,) for t in wanted], "token long")
    found = _searchable(files).mapInArrow(counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return asked.join(found, "token", "left").select("token", F.coalesce("n", F.lit(0)).alias("n"))


def find_in_files(files: DataFrame, tokens: Sequence[int]) -> DataFrame:
    """`token` and `place` for every occurrence of a few ids; places count from 0 over all documents in file order."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = _matrix(row)
                for token in wanted:
                    for at in matrix.find(token):
                        columns = [np.full(len(at), row["part"], np.int32), np.full(len(at), row["shard"], np.int32), np.full(len(at), token), at]
                        yield pa.record_batch([pa.array(c) for c in columns], ["part", "shard", "token", "at"])

    wanted = sorted(set(tokens))
    found = _searchable(files).mapInArrow(places, "part int, shard int, token long, at long")
    return found.join(broadcast_if_small(_offsets(files)), ["part", "shard"]).select("token", (F.col("at") + F.col("_offset")).alias("place"))


def read_places(files: DataFrame, places: Sequence[int]) -> DataFrame:
    """`place` and `token`, the id at each of a few places; those beyond the last id give no row.

    Only shards that hold such a place are handed to Python.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, start = _matrix(row), row["_offset"]
                held = wanted[bisect_left(wanted, start) : bisect_left(wanted, start + row["n_tokens"])]
                found = [matrix.access(place - start) for place in held]
                yield pa.record_batch([pa.array(held, pa.int64()), pa.array(found, pa.int64())], ["place", "token"])

    wanted = sorted(set(places))
    holds = lambda place: (place >= F.col("_offset")) & (place < F.col("_offset") + F.col("n_tokens"))
    shards = _searchable(files).join(broadcast_if_small(_offsets(files)), ["part", "shard"])
    return shards.where(F.exists(F.array(*map(F.lit, wanted)), holds)).mapInArrow(tokens, "place long, token long")


def _searchable(files: DataFrame) -> DataFrame:
    """The columns that a search needs; documents and their lengths are not read."""
    return files.select("part", "shard", "n_tokens", "planes", "ranks", "depth")
