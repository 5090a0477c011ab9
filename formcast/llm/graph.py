"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.work import WorkFolder


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the least of u and its neighbours.

    The minimum is a partial aggregate and comes back by a join, so a node with
    very many neighbours is never gathered in one task.
    """
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, work: WorkFolder) -> DataFrame:
    """Node and component (its least node) for every node that has an edge.

    ``edges`` has two columns of type long, in any order and with repeats.
    Rounds of large-star and small-star operations (Kiveris et al., 2014) turn
    each component into a star around its least node; the number of rounds
    grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges, before = work.save(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least_neighbour(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = work.save(small.where("u != v").distinct())
