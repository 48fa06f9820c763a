"""Filter documents by quality rules, the cheapest and most decisive first.

Each rule is a condition on the text that rejects it.  A document is rejected
by the first rule that holds, and later rules are then never evaluated, so the
order decides the cost and not the outcome.  The order is found on a sample:
every rule is timed on it and ranked by the share it rejects per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.llm.text import WORD, word_count, words

SYMBOL = "[#*$%&|<>]"
WINDOW = 5
# Texts on which rules are timed. They decide only the order, never a verdict.
SAMPLE_TEXTS = 500

Rule = Callable[[Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(text_words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more.

    Nearly all texts have no repeated window and stop after one hash pass; the
    rest sort their windows to find the equal ones.
    """

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(firsts, lambda h, at: F.xxhash64(h, *[F.get(hashes, at + k) for k in range(1, WINDOW)]))

    def starts(ordered: Column) -> Column:
        """Where windows with an equal neighbour in hash order begin."""
        hash_at = lambda at: F.get(ordered, at)["hash"]
        twice = F.filter(
            ordered, lambda w, at: w["hash"].eqNullSafe(hash_at(at - 1)) | w["hash"].eqNullSafe(hash_at(at + 1))
        )
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(found: Column) -> Column:
        spans = F.transform(found, lambda s, i: F.least(F.lit(WINDOW), F.get(found, i + 1) - s))
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _let(ordered, lambda o: _let(starts(o), covered))
        )

    return _let(F.transform(text_words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count)).cast("long")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def _mostly_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(lines, lambda kept: 10 * (F.size(kept) - F.size(F.array_distinct(kept))) > 3 * F.size(kept))


BASE_RULES: dict[str, Rule] = {
    "few words": lambda text: word_count(text) < 10,
    "repetition": lambda text: _let(words(text), lambda w: 100 * repeated_words(w) > 20 * F.size(w)),
}
STYLE_RULES: dict[str, Rule] = {
    "symbols": lambda text: 10 * symbol_count(text) > word_count(text),
    "capitals": lambda text: 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.regexp_count(text, F.lit(r"\p{L}")),
    "duplicate lines": _mostly_duplicate_lines,
}


def rule_order(docs: DataFrame, rules: Mapping[str, Rule], text_col: str = "text") -> list[str]:
    """Rule names by the share of a sample they reject per second, highest first."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).take(SAMPLE_TEXTS)
    if len(rules) < 2 or not texts:
        return list(rules)
    sample = spark.createDataFrame(texts, "text string")

    def timed(condition: Column) -> tuple[float, int]:
        tries = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            tries.append(time.perf_counter() - began)
        return min(tries), rejected

    overhead, _ = timed(F.col("text").isNull())
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = timed(rule(F.col("text")))
        gain[name] = rejected / max(seconds - overhead, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def failed_rule(docs: DataFrame, rules: Mapping[str, Rule], text_col: str = "text") -> Column:
    """The name of the first rule that rejects a text, or null; for use on `docs`.

    A null text counts as empty.  Which of several failing rules is named
    depends on the order found; whether one is named does not.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    checks = [F.when(rules[name](text), F.lit(name)) for name in rule_order(docs, rules, text_col)]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def passing_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return docs.where(failed_rule(docs, BASE_RULES | STYLE_RULES, text_col).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: what the base rules measure, and whether all rules keep it.

    A null or empty text has no words and fails.  Repeated rows get equal rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = (
        docs.withColumn("_words", words(text))
        .withColumn("_failed", failed_rule(docs, STYLE_RULES, text_col))
        .select(
            F.col(id_col),
            F.size("_words").cast("long").alias("n_words"),
            F.aggregate("_words", F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(F.col("_words")).alias("n_repeat_words"),
            "_failed",
        )
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).select(
        *measured.columns[:-1], "base_failed", (~F.col("base_failed") & F.col("_failed").isNull()).alias("kept")
    )
