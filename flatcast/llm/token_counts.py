"""Encode texts with a public tokenizer file, each distinct piece of text only once.

A byte-level tokenizer never joins a character to white space that follows it,
so a text can be cut before every run of white space and its parts encoded on
their own, with the same tokens.  Columns are worked through in stretches of
about equal bytes that end at such cuts, however long a text is.  Because parts
(mostly single words) repeat, a task encodes each distinct part once and looks
the rest up.  Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text whose parts are looked up together.
STRETCH_BYTES = 8_000_000
# Characters of distinct parts kept between stretches.
CACHE_CHARS = 9_000_000
# Parts that are encoded in one row.
ROW_PARTS = 20_000

# Last two bytes of white space outside ASCII; where a text might have it, it is not cut.
_WIDE_SPACE_ENDS = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_WIDE_SPACE_BEFORE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where white space follows a character that surely is none."""
    space = (data == 32) | (data - np.uint8(9) < 5)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, before = data[at - 1], data[np.maximum(at - 2, 0)]
    # Some libraries take the separators 1C to 1F for white space.
    return at[~(_WIDE_SPACE_ENDS[last] & _WIDE_SPACE_BEFORE[before]) & (last >> 2 != 7)]


class Encoder:
    """Turns columns of texts without nulls into token ids."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self._in_parts = False
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self._in_parts = _cuts_at_spaces(json.loads(model.to_str()))
            # A byte-level vocabulary spells each byte as one character.
            self._widths = np.zeros(model.get_vocab_size(), np.int64)
            for token, number in model.get_vocab().items():
                self._widths[number] = len(token)
            for number, token in model.get_added_tokens_decoder().items():
                self._widths[number] = len(token.content.encode())
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for owner, part in self._parts(texts):
            total += np.bincount(owner, self._sizes[part], len(texts)).astype(np.int64)
        return total

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        total, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)]
        for owner, part in self._parts(texts):
            sizes = self._sizes[part]
            total += np.bincount(owner, sizes, len(texts)).astype(np.int64)
            ends = np.cumsum(sizes)
            found.append(self._ids[np.arange(ends[-1]) + np.repeat(self._starts[part] - ends + sizes, sizes)])
        return np.concatenate(found), total

    def _parts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stretch, which text each part belongs to and which known part it is."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        if not len(texts) or data is None:
            return
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        letters = np.frombuffer(data, np.uint8)
        start, size = offsets[0], STRETCH_BYTES
        while start < offsets[-1]:
            stop = min(start + size, offsets[-1])
            ends = np.zeros(stop - start + 1, bool)
            ends[offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, stop, "right")] - start] = True
            if self._in_parts:
                ends[_cuts(letters[start:stop])] = True
            bounds = np.concatenate([[0], np.flatnonzero(ends)]) + start
            if len(bounds) == 1:
                size *= 2
                continue
            parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data).dictionary_encode()
            known = self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
            yield np.searchsorted(offsets, bounds[:-1], "right") - 1, known[parts.indices.to_numpy()]
            start, size = bounds[-1], STRETCH_BYTES

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._chars = 0
        self._ids, self._sizes, self._starts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _look_up(self, parts: list[str]) -> np.ndarray:
        """The numbers of distinct parts, after encoding those that are new."""
        if self._chars > CACHE_CHARS:
            self._forget()
        new = [p for p in parts if p not in self._known]
        # Parts that begin with white space and end without can stand in one row.
        joined = [p for p in new if self._in_parts and p[0].isspace() and not p[-1].isspace()]
        single = [p for p in new if not (self._in_parts and p[0].isspace() and not p[-1].isspace())]
        ids, sizes = [self._ids], [self._sizes]
        for start in range(0, len(joined), ROW_PARTS):
            row_ids, row_sizes = self._encode_row(joined[start : start + ROW_PARTS])
            ids.append(row_ids)
            sizes.append(row_sizes)
        for found in self._encode(single) if single else []:
            ids.append(np.array(found, np.uint32))
            sizes.append(np.array([len(found)]))
        self._known.update(zip(joined + single, range(len(self._known), len(self._known) + len(new)), strict=True))
        self._chars += sum(map(len, new))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)
        self._starts = np.cumsum(self._sizes) - self._sizes
        return np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))

    def _encode_row(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts in a row, and how many each has.

        One long row costs the library far less than many short ones; the
        bytes that each token covers tell the parts apart.
        """
        ids = np.array(self._encode(["".join(parts)])[0], np.uint32)
        ends = np.cumsum([len(p.encode()) for p in parts])
        return ids, np.diff(np.searchsorted(np.cumsum(self._widths[ids]), ends) + 1, prepend=0)


def _cuts_at_spaces(config: dict[str, Any]) -> bool:
    """Whether parts cut before white space get the tokens they have within their text."""
    splitter = config.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
    strict = all(not t["lstrip"] and not t["rstrip"] and not re.search(r"\s", t["content"]) for t in config["added_tokens"])
    return bool(plain and strict and not config.get("normalizer"))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Encoder:
    return Encoder(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text, without added begin or end; 0 for a null or empty text.

    `tokenizer` is the path of a `.json` or `.model` file that every worker can read.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(tokenizer)
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    return count(F.coalesce(text, F.lit("")))


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: bytes, tokens, and whether the tokens exceed `limit`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
