"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.session import materialize


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its least node.

    Two steps alternate until nothing changes: every node ties its larger neighbours, then
    its smaller ones, to the least node it knows. Each step is one grouped minimum and one
    join, so a node with very many links is no burden, and chains shrink by half each time.
    """
    links = materialize(_tied(links.select(F.col(first).alias("a"), F.col(second).alias("b"))))
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        links = materialize(_to_least(_tied(_to_larger(links))))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()


def _tied(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return _tied(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least))
