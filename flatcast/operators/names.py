"""One spelling for each city and street, taken from the name dictionaries.

Names arrive in different case, padded, in other Unicode forms and, for cities,
with a leading "г. ".  Names that agree apart from these are the same place.  It is
spelled as most dictionary rows spell it, or as it came (cleaned) if the
dictionaries do not know it.

Only distinct names are worked on, in an Arrow function, as Spark has no Unicode
normalisation of its own.  Rows get the result by a join on the name.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.operators.joins import broadcast_if_small
from flatcast.session import shared_folder

CITY_PREFIX = "г. "
# Names of up to 100 characters that are shipped whole to every task.
BROADCAST_NAMES = 500_000


def name_forms(name: Column, prefix: str = "") -> Column:
    """`clean`, the name in composed form without outer white space, and `key`, equal for names that match.

    Both are null for a null name.  `prefix`, in any case, is left out of the key.
    """

    @F.arrow_udf("struct<clean: string, key: string>")
    def forms(names: pa.Array) -> pa.Array:
        clean = [None if n is None else unicodedata.normalize("NFC", n).strip() for n in names.to_pylist()]
        keys = [None if c is None else c.lower().removeprefix(prefix) for c in clean]
        return pa.StructArray.from_arrays([pa.array(clean, pa.string()), pa.array(keys, pa.string())], ["clean", "key"])

    return forms(name)


def _most_frequent(rows: DataFrame, value: str) -> DataFrame:
    """For each `key`, the non-null `value` of most rows; equal counts by code point."""
    counts = rows.where(F.col(value).isNotNull()).groupBy("key", value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("key").agg(F.min(F.struct(-F.col("n"), F.col(value))).alias("best")).select("key", f"best.{value}")


def dictionary_spellings(dictionary: DataFrame, name: str, prefix: str = "", region: str | None = None) -> DataFrame:
    """(key, spelling, region) for every name a dictionary knows; repeated rows weigh more."""
    rows = dictionary.select(
        name_forms(F.col(name), prefix).alias("forms"), (F.col(region) if region else F.lit(None).cast("string")).alias("region")
    ).select("forms.*", "region")
    spelled = _most_frequent(rows, "clean").withColumnRenamed("clean", "spelling")
    return spelled.join(_most_frequent(rows, "region"), "key", "left")


def name_spellings(names: DataFrame, dictionary: DataFrame, name: str, prefix: str = "", region: str | None = None) -> DataFrame:
    """(name, spelling, region) for each distinct non-null name in the only column of `names`."""
    shared_folder(names.sparkSession)
    distinct = names.toDF("name").where(F.col("name").isNotNull()).distinct()
    known = dictionary_spellings(dictionary, name, prefix, region)
    found = distinct.select("name", name_forms(F.col("name"), prefix).alias("forms")).join(
        broadcast_if_small(known, BROADCAST_NAMES), F.col("forms.key") == F.col("key"), "left"
    )
    # Kept in the shared folder, as the size is checked before the names are joined.
    return found.select("name", F.coalesce("spelling", "forms.clean").alias("spelling"), "region").checkpoint()


def with_city(rows: DataFrame, cities: DataFrame, output: str = "city", region: str | None = None) -> DataFrame:
    """`rows` with the spelling of their `city` as `output` and, if named, its `region`.

    `cities` is the city dictionary, with columns `city` and `region`.
    """
    names = name_spellings(rows.select("city"), cities, "city", CITY_PREFIX, "region")
    return _joined(rows, "city", names, output, region)


def with_street(rows: DataFrame, streets: DataFrame, output: str = "street") -> DataFrame:
    """`rows` with the spelling of their `street` as `output`; `streets` has a column `street_name`."""
    return _joined(rows, "street", name_spellings(rows.select("street"), streets, "street_name"), output, None)


def _joined(rows: DataFrame, column: str, names: DataFrame, output: str, region: str | None) -> DataFrame:
    lookup = names.select(
        F.col("name").alias("_name"), F.col("spelling").alias("_spelling"), *([F.col("region").alias(region)] if region else [])
    )
    joined = rows.join(broadcast_if_small(lookup, BROADCAST_NAMES), F.col(column) == F.col("_name"), "left").drop("_name")
    return joined.withColumn(output, F.col("_spelling")).drop("_spelling")
