"""Connected components of a distributed edge list by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_once


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, forward) -> DataFrame:
    """For every node u of ``links`` (u, v): edges from the ``forward`` neighbours, and u, to its smallest neighbour.

    The smallest neighbours are written first, so that the join back reads two
    plain tables and adaptive execution can split a node with very many edges.
    """
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    smallest = write_once(smallest, "components/smallest")
    moved = links.where(forward).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return write_once(moved.unionByName(own).where("a != b").distinct(), "components/edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Loops, repeated edges and edges in both directions do no harm; nodes without
    an edge to another node are left out. Each round joins every node to its
    smallest neighbour until only stars remain; no component is gathered anywhere.
    """
    edges = write_once(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components/edges")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _to_smallest(both, F.col("v") > F.col("u"))
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = _to_smallest(down, F.lit(True))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
