"""Connected components of a graph given as links, without gathering a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.session import stage


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(stage(least, "least"), "a")
    return joined.select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct("a", F.col("least").alias("b")))).alias("link")).select("link.*")


def components(links: DataFrame) -> DataFrame:
    """Per node ``a`` of the links (a, b): ``b``, the smallest node it can reach.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones. Paths shrink
    at least by half every few rounds, and no step needs a node's neighbours
    together. Nodes that are their component's smallest have no row.
    """
    def settled(df: DataFrame) -> DataFrame:
        return stage(df.filter("a > b").distinct(), "links")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before, now = None, mark(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours go to the node's smallest neighbour (or to the node).
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(
            stage(least, "least"), "a").select(F.col("larger").alias("a"), F.col("least").alias("b"))
        links = settled(_toward_smallest(settled(larger)))
        before, now = now, mark(links)
    return links
