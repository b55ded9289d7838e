"""Connected components of a large graph, without collecting any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) except the roots
    themselves; ``root`` is the smallest node of the component.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller ones. The number
    of edges never grows, and the number of passes grows with the logarithm of
    the component's size."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, before = stored(edges, "component-edges"), None
    while (now := _summary(edges)) != before:
        before = now
        edges = stored(_tie_smaller(_tie_larger(edges)), "component-edges")
    return edges


def _summary(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).union(edges.select("root", "node"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), F.col("low").alias("root")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(lowest.select("node", "low")).distinct()
