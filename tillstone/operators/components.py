"""Compute connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, the number of iterations is roughly logarithmic in the longest path, and every
step is an aggregate and a join, so no task ever holds all the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillstone.operators.joins import lookup
from tillstone.sources.scratch import materialize, release


def component_roots(df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs for a two-column edge list.

    The root is the smallest node in its component. Roots and isolated nodes have no output row.
    """
    src, dst = df.columns
    oriented = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not _is_all_stars(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges), sample_from=edges))
        release(previous)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(
        edges, _min_neighbours(edges, "high"), "high", sample_from=sample_from
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    not_converged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
