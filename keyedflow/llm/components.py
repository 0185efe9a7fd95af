"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Per ``u``, the smallest node among itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_smallest(both), "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("low").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _smallest(edges)
    moved = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with edges (``u``, ``v``), two long columns.

    Returns (``node``, ``component``): every node that has an edge to another
    node and is not the smallest of its component, with that smallest node.
    Edges with a null end and self-loops are ignored.

    Star contraction: each round replaces the edges by at most as many edges
    that point to smaller nodes, until only stars are left, which takes about
    log(n) rounds.  A node's neighbours are only ever reduced to a minimum and
    joined, so a node with very many edges is never gathered in one place.
    """
    current = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before = _state(current)
    while before[0]:
        current = stored(_small_star(_large_star(current)), "components")
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
