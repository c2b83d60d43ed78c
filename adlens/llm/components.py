"""Connected components of a link table, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import remove, save


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b), component being the smallest node reachable.

    Each round first hangs the larger neighbours of a node, then the smaller
    ones, on the smallest node known nearby, until nothing but stars is left;
    the number of rounds grows with the logarithm of the longest chain. Nodes
    may be of any type that has an order. Links to null and from a node to
    itself say nothing and are left out. A node with very many links is
    aggregated before the shuffle and split by adaptive joins after it.
    """
    spark = links.sparkSession
    kept = links.where(F.col("a") != F.col("b"))
    edges, path = save(kept.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        edges_next, path_next = save(_hang_smaller(_hang_larger(edges)), "links")
        remove(spark, path)
        edges, path, before = edges_next, path_next, now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    """Two equal digests in a row mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()
