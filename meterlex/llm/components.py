"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlex.config import cut_lineage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point every node u, and its neighbours v, at the smallest node among them.

    The minimum is combined before the shuffle and joined back, so a node with very many
    neighbours is never gathered in one task.
    """
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes that still point at two others, or are pointed at while pointing on."""
    torn = edges.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").select("u")
    return torn.union(edges.select(F.col("v").alias("u")).join(edges, "u", "left_semi"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``edges`` (u, v) that are not their component's smallest.

    Every turn hands a node's larger neighbours, then its smaller ones, to the smallest node
    it knows, until all nodes point straight at their root. Long chains halve at each turn.
    Null ends and loops are ignored.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = cut_lineage(edges.where("u != v").distinct(), "edges")
    while not _unfinished(edges).isEmpty():
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u")
        larger = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = cut_lineage(_to_smallest(larger), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
