"""Identify languages with error-correcting output codes.

Every language has a codeword of bits, and for each bit a binary classifier
tells the languages that have it from those that have not.  A classifier weighs
the byte pairs and triples of a text by how much likelier they are on one side.
A text gets the language whose codeword its margins contradict least, each bit
counting by its loss, so a few wrong bits are outvoted.  When two codewords are
about as near, the answer is marked ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small

# Documents per language whose texts the classifiers learn from, about; chosen by a hash of the text.
SAMPLE_PER_LANGUAGE = 5_000
FEATURE_BITS = 16
# Bytes whose features are held at once.
BLOCK_BYTES = 1 << 20
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages get every way of dividing them in two; more get
    random divisions, with enough bits to keep codewords far apart.
    """
    if languages <= 5:
        halves = [w for w in itertools.product((1, -1), repeat=languages) if w[:1] == (1,) and -1 in w]
        return np.array(halves, np.float64).reshape(len(halves), languages).T
    bits = 15 * int(np.ceil(np.log2(languages)))
    code = np.random.default_rng(7).choice([1.0, -1.0], (languages, bits))
    return code[:, np.abs(code.sum(axis=0)) < languages]


def _features(text: str) -> Iterator[np.ndarray]:
    """Hashed byte pairs and triples of a text in lower case (A-Z), block by block."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8)
    for start in range(0, len(data) - 2, BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + 2].astype(np.uint32)
        pairs = block[:-2] << 8 | block[1:-1]
        yield np.concatenate([pairs * np.uint32(2654435761), (pairs << 8 | block[2:]) * np.uint32(2246822519)]) >> (
            32 - FEATURE_BITS
        )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def count_features(texts: DataFrame) -> DataFrame:
    """`lang`, `feature` and `count` from `lang` and `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = totals.setdefault(lang, np.zeros(1 << FEATURE_BITS, np.int64))
                for found in _features(text):
                    total += np.bincount(found, minlength=len(total))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "feature", "count"])

    rows = texts.select("lang", "text").mapInArrow(count, "lang string, feature long, count long")
    return rows.groupBy("lang", "feature").agg(F.sum("count").alias("count"))


class CodeClassifier:
    """`weights` has a row per feature and a column per bit."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """`counts` has a row per language; each language weighs the same, however common it is."""
        self.languages, self.code = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        sides = [
            np.log(shares[column > 0].mean(axis=0)) - np.log(shares[column < 0].mean(axis=0)) for column in self.code.T
        ]
        self.weights = np.array(sides, np.float32).reshape(-1, counts.shape[1])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, how sure it is from 0 to 1, and whether another is about as near."""
        if not text or not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0, False
        total, size = np.zeros(len(self.weights)), 0
        for found in _features(text):
            counts = np.bincount(found, minlength=1 << FEATURE_BITS) if len(found) > 1 << FEATURE_BITS else None
            total += self.weights @ counts if counts is not None else [w[found].sum() for w in self.weights]
            size += len(found)
        margins = total / np.sqrt(max(size, 1))
        losses = np.logaddexp(0, -self.code * margins).sum(axis=1)
        nearness = np.exp(losses.min() - losses)
        best = int(np.argmin(losses))
        score = float(1 / nearness.sum())
        return self.languages[best], score, score < 0.6


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> CodeClassifier:
    """Classifiers from rows of `lang` and `text`, on a sample of about `per_language` texts of each language."""
    sizes = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("_share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.join(broadcast_if_small(sizes), "lang").where(chance < F.col("_share"))
    rows = count_features(sample).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    counts[pd.Categorical(rows["lang"], languages).codes, rows["feature"].astype(int)] = rows["count"]
    return CodeClassifier(languages, counts)


def identify_languages(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document: its language, a score from 0 to 1, and whether it is ambiguous.

    The classifiers learn from the rows where `learn` holds and text and
    language are known; `held_out` marks those where it does not hold.  Texts
    that are null or have no letter are `und` with score 0, as are all texts
    when there is nothing to learn from.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    classifier = fit_languages(known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    found = docs.select(F.col(id_col), (~F.coalesce(learn, F.lit(False))).alias("held_out"), predict(text_col).alias("_found"))
    return found.select(id_col, "held_out", "_found.*")
