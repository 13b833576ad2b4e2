"""Prefix filtering that splits a large group of similar sets without separating any matching pair.

Pages generated from one template have similar signatures even if no pair meets the similarity threshold.
With all shingles ordered by document frequency, the rarest shingle that two sets share comes first in their
intersection, so for a matching pair it lies in the prefix of both. A page whose prefix contains only unique
shingles has no candidate matches.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.llm.linking import components_to_groups, components_of
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize


def rare_shingle_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``group`` to every ``node`` that may have a match, based on its distinct ``shingles``.

    Any two sets with a Jaccard similarity of at least ``threshold`` get the same group. There are no
    pairwise comparisons, so the cost is linear in the number of shingles.
    """

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            F.col("rank") * min_overlap.denominator
            >= F.col("size") * min_overlap.numerator
        )

    size = F.size("shingles").cast("bigint").alias("size")
    entries = sets.select("*", size).select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shingle_counts = materialize(entries.groupBy("shingle").count().filter("count > 1"))
    shared = lookup(
        entries,
        shingle_counts,
        ["shingle"],
        spread_by=["node"],
        how="inner",
        counts="count",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = shared.withColumn(
        "rank", F.dense_rank().over(frequency_window).cast("bigint")
    )

    # The intersection covers a larger fraction of the smaller set, so that set can index a shorter prefix.
    indexed_node = F.when(
        is_in_prefix(2 * threshold / (1 + threshold)), F.col("node")
    ).alias("offered_by")
    prefixes = materialize(
        ranked.filter(is_in_prefix(threshold)).select("node", "shingle", indexed_node)
    )
    hubs = prefixes.groupBy("shingle").agg(
        F.min("offered_by").alias("hub"), F.count("*").alias("count")
    )
    edges = lookup(
        prefixes, materialize(hubs), ["shingle"], spread_by=["node"], counts="count"
    )
    return components_to_groups(
        components_of(edges.filter("node != hub").select("node", "hub").distinct())
    )
