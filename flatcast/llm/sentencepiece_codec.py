"""Encode and decode texts with a SentencePiece model, sharing work between words.

A text is a row of marked words: each begins with the mark for the space before
it, and no piece reaches from one word into the next.  The distinct new words of
a batch are sorted, which lays them out as a trie read depth-first, and a forward
pass runs along it.  The best way to reach a place in a word depends only on
the characters before it, so a word keeps all places it shares with the one
before and works out only the rest.

For a unigram model the best way to a place is the one with the highest sum of
scores (Viterbi).  For a byte-pair model it is the one that merging would give:
every two neighbouring pieces must be what merging makes of their joint text,
and exactly one way satisfies that at each place.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Characters of text whose new words are sorted together, and of words remembered between batches.
BATCH_CHARS = 1_000_000
CACHE_CHARS = 2_000_000
# Rows of a batch worked on at once.
SLICE_ROWS = 1_000
# Below the rarest piece, as the library scores a character that no piece covers.
UNKNOWN_PENALTY = 10.0
_NO_PIECE: dict[str, bool] = {}


class PieceCodec:
    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self._model.serialized_model_proto())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._by_merging = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self._prefix = proto.normalizer_spec.add_dummy_prefix
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._bytes: dict[int, int] = {}
        self._texts: list[bytes] = []
        for number, piece in enumerate(proto.pieces):
            text = b""
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self._ids[piece.piece], self._scores[piece.piece] = number, piece.score
                text = piece.piece.replace(MARK, " ").encode()
            elif piece.type == kinds.BYTE:
                self._bytes[int(piece.piece[3:5], 16)] = number
                text = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == kinds.UNKNOWN:
                self._unknown, text = number, proto.trainer_spec.unk_surface.encode()
            self._texts.append(text)
        # Every ending of a piece; for whole pieces, which pieces may stand before them.
        self._neighbours: dict[str, dict[str, bool]] = dict.fromkeys(
            (p[k:] for p in self._ids for k in range(len(p))), _NO_PIECE
        )
        self._neighbours.update((p, {}) for p in self._ids)
        self._names = {p: p for p in self._ids}  # one string for each piece, however often it is a key
        self._unknown_score = min(self._scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._words = _word_pattern(self._ids)
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's piece ids, as 32-bit integers in the machine's order."""
        batch: list[list[str]] = []
        size = 0
        for text in texts:
            batch.append(self._words.findall(self._model.normalize(text)))
            size += len(text)
            if size >= BATCH_CHARS:
                yield from self._encode_batch(batch)
                batch, size = [], 0
        yield from self._encode_batch(batch)

    def _encode_batch(self, texts: list[list[str]]) -> Iterator[bytes]:
        if self._size > CACHE_CHARS:
            self._known.clear()
            self._size = 0
        new = sorted(set().union(*texts).difference(self._known))
        self._size += sum(map(len, new))
        self._known.update(zip(new, self._encode_words(new), strict=True))
        for words in texts:
            yield b"".join(map(self._known.__getitem__, words))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of sorted words, in one walk along their trie."""
        last: list[str] = [""]  # the piece that ends at each place on the best way there
        score = [0.0]
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            if self._by_merging:
                self._follow_merges(word, last)
            else:
                del score[shared + 1 :]
                self._follow_scores(word, last, score)
            before = word
            yield self._path(word, last)

    def _follow_scores(self, word: str, last: list[str], score: list[float]) -> None:
        """Extend `last` to the end of the word by the highest sums of scores."""
        for end in range(len(last), len(word) + 1):
            best, best_score = word[end - 1], score[end - 1] + self._unknown_score
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                if piece not in self._neighbours:
                    break
                if piece in self._ids and (total := score[start] + self._scores[piece]) > best_score:
                    best, best_score = piece, total
            last.append(best)
            score.append(best_score)

    def _follow_merges(self, word: str, last: list[str]) -> None:
        """Extend `last` to the end of the word by the pieces that merging leaves apart."""
        neighbours = self._neighbours.get
        for end in range(len(last), len(word) + 1):
            start = end - 1
            while start >= 0:
                piece = word[start:end]
                apart = neighbours(piece)
                if apart is None:
                    start = -1
                elif apart is not _NO_PIECE:
                    left = last[start]
                    fits = apart.get(left)
                    if fits is None:
                        fits = not left or self._merge(left + piece) == [left, piece]
                        apart[self._names.get(left, left)] = fits
                    if fits:
                        break
                start -= 1
            last.append(piece if start >= 0 else word[end - 1])

    def _merge(self, text: str) -> list[str]:
        parts, scores = list(text), self._scores
        while len(parts) > 1:
            found = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            top = max(found)
            if top == -np.inf:
                break
            at = found.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _path(self, word: str, last: list[str]) -> bytes:
        ids: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            number = self._ids.get(piece)
            if number is not None:
                ids.append(number)
            elif self._bytes:
                ids.extend(self._bytes[b] for b in reversed(piece.encode()))
            elif not ids or ids[-1] != self._unknown:
                ids.append(self._unknown)  # neighbouring unknown characters are one piece
            end -= len(piece)
        return array("i", reversed(ids)).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


def _word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a marked text only between characters that no piece holds side by side.

    That is before a mark, around line ends, and between a letter or digit and
    the punctuation that no piece has there.
    """
    pairs = {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}
    if any(b == MARK != a or "\n" in (a, b) for a, b in pairs):
        return re.compile("(?s).+")
    stops = re.escape("".join(sorted(set(string.punctuation) - {b for a, b in pairs if a.isalnum()})))
    if not stops:
        return re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n+")
    inside = f"[^{MARK}\n{stops}]*"
    return re.compile(f"{MARK}*[^{MARK}\n]{inside}(?:(?<![^\\W_])[{stops}]{inside})*|{MARK}+|\n+")


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _ids(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    data = list(codec.encode(t.as_py() for t in texts))
    ends = np.cumsum([0, *(len(d) // 4 for d in data)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(data), np.int32)))


def _texts(codec: PieceCodec, ids: pa.Array) -> pa.Array:
    numbers, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array((codec.decode(numbers[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)), pa.string())


def piece_ids(text: Column, model: str) -> Column:
    """The piece ids of a text, without begin or end; none for a null or empty text.

    `model` is the path of a `.model` file that every worker can read.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _ids(piece_codec(model), texts)

    return encode(F.coalesce(text, F.lit("")))


def text_of_pieces(ids: Column, model: str) -> Column:
    """The text that piece ids stand for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield _texts(piece_codec(model), rows)

    return decode(ids)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its piece ids, their number, and whether they decode to the same text.

    A null text counts as empty.  Texts that the model normalises (other
    spaces, compatibility characters) decode to their normal form.
    """

    # Both ways in one function, as each function of a task has a Python worker with its own codec.
    @F.arrow_udf("struct<ids: array<int>, decodes_back: boolean>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                texts = batch.slice(start, SLICE_ROWS)
                ids = _ids(codec, texts)
                yield pa.StructArray.from_arrays([ids, pc.equal(_texts(codec, ids), texts)], ["ids", "decodes_back"])

    encoded = docs.select(F.col(id_col), both(F.coalesce(F.col(text_col), F.lit(""))).alias("_found"))
    return encoded.select(
        id_col, "_found.ids", F.size("_found.ids").cast("long").alias("n_pieces"), "_found.decodes_back"
    )
