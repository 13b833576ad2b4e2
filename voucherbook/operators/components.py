"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long chain needs
only a logarithmic number of iterations, and no step ever increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbor, if it has a smaller one."""
    min_neighbors = materialize(
        _find_min_neighbors(edges).withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbors, ["low"], spread_by=["high"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(
        edges, materialize(_find_min_neighbors(edges)), ["high"], spread_by=["low"]
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf with a single edge to its center."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("smaller_neighbours"), F.count("*").alias("neighbours")
    )
    return degrees.filter("smaller_neighbours > 0 AND neighbours > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum id connected to it.

    The minimum node of each component is omitted from the result.
    """
    src, dst = pairs.columns
    canonical_edges = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(
        canonical_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
