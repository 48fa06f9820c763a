"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.session import shared_folder


def _smallest(links: DataFrame) -> DataFrame:
    """Each `a` with the smallest node among itself and its `b`s."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every node of `links` (`a`, `b`).

    Two moves alternate until nothing changes.  First every node hands its
    larger neighbours to its smallest one, then its smaller ones.  Trees flatten
    into stars in a number of rounds that grows with the logarithm of the graph.
    A node with very many links is only ever aggregated or joined, never
    gathered.  Links with a null end are ignored.
    """
    shared_folder(links.sparkSession)
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = larger.join(_smallest(larger), "a")
        links = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
