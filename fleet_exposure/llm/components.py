"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b), two long columns.

    The component is the smallest node that can be reached. Each round links
    the neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star around
    its smallest node; the rounds grow with the logarithm of its size. Nodes
    linked only to themselves are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    u, v = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = edges.where("a <> b").select(u, v).distinct().checkpoint()
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(least).distinct().checkpoint()
        before, now = now, _state(edges)
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
