"""The nearest known name for each unknown one, without comparing all pairs.

A known name is cut into one part more than the edits that are allowed.  Each edit
can spoil one part, so some part of it stands unchanged in every name within that
distance, shifted by no more places than there are edits.  Names are joined on such
parts, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small

# Latin letters for Cyrillic ones: those with a single letter, in order, then the others.  ъ and ь are left out.
CYRILLIC, LATIN, SILENT = "абвгдезийклмнопрстуфыэ", "abvgdeziyklmnoprstufye", "ъь"
LONGER = {"ё": "yo", "ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ю": "yu", "я": "ya"}


def romanised(name: Column) -> Column:
    """A lower-case name in Latin letters; characters other than Russian letters stay."""
    name = F.translate(name, CYRILLIC + SILENT, LATIN)
    for letter, latin in LONGER.items():
        name = F.replace(name, F.lit(letter), F.lit(latin))
    return name


def _bounds(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Where a part of a name of some length starts, from 0, and how long it is."""
    start, end = F.floor(part * length / parts), F.floor((part + 1) * length / parts)
    return start.cast("int"), (end - start).cast("int")


def _known_parts(names: DataFrame, edits: int) -> DataFrame:
    """(text, size, part, piece) for each part of each distinct text."""
    parts = names.select("text", F.length("text").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part"))
    start, length = _bounds(F.col("size"), F.col("part"), edits + 1)
    return parts.withColumn("piece", F.substring("text", start + 1, length))


def _possible_parts(names: DataFrame, edits: int) -> DataFrame:
    """(asked, size, part, piece) for each piece of a text that could be a part of a name within reach."""
    length = F.length("asked")
    sizes = names.withColumn("size", F.explode(F.sequence(F.greatest(F.lit(0), length - edits), length + edits)))
    parts = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(edits))))
    start, piece = _bounds(F.col("size"), F.col("part"), edits + 1)
    first, last = F.greatest(F.lit(0), start - edits), F.least(length - piece, start + edits)
    places = parts.withColumn("_piece", piece).withColumn("_at", F.explode(F.when(first <= last, F.sequence(first, last))))
    return places.select("asked", "size", "part", F.substring("asked", F.col("_at") + 1, F.col("_piece")).alias("piece")).distinct()


def nearest_names(unknown: DataFrame, known: DataFrame, edits: int = 3) -> DataFrame:
    """(name, suggestion, distance) for each distinct `name` of `unknown` with a known name at most `edits` edits away.

    `known` has `name`, compared in Latin letters like the unknown ones, and
    `spelling`, which is suggested.  Of equally near names the first spelling by
    code point wins.  Null names are near to nothing.
    """
    asked = unknown.where("name is not null").select("name", romanised(F.col("name")).alias("asked")).distinct()
    spelled = known.where("name is not null").groupBy(romanised(F.col("name")).alias("text")).agg(F.min("spelling").alias("spelling"))
    parts = broadcast_if_small(_known_parts(spelled, edits))
    pairs = _possible_parts(asked.select("asked").distinct(), edits).join(parts, ["size", "part", "piece"]).select("asked", "text").distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked", "text", edits)).where("distance >= 0")
    best = near.join(broadcast_if_small(spelled), "text").groupBy("asked").agg(F.min(F.struct("distance", "spelling")).alias("best"))
    return asked.join(best, "asked").select("name", F.col("best.spelling").alias("suggestion"), "best.distance")
