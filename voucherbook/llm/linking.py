"""Connected components of a similarity relation within candidate groups, without enumerating pairs.

Each task flood-fills one block of members and emits only their connectivity. Members that are already
connected are not compared again, so a group of near-duplicates takes linear time.

A group too large for one block is split, and a few *pivots* are replicated to all its blocks to link them.
That connects most of a group of duplicates. Members still outside the group's largest component are then
compared with every other member, block by block, so no link is missed. If those members fill many blocks,
this would take quadratic time, so the caller may supply a relation-specific linker for such *large groups*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.batches import (
    rebatch_arrays,
    map_partitions,
    get_shuffle_partitions,
)
from voucherbook.operators.components import connected_components
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize

# Takes a member's index in a block and candidate indices, and returns a mask of the candidates linked to it.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds a LinkPredicate from the payloads of a block's members.
LinkPredicateFactory = Callable[[pa.Array], LinkPredicate]
# Maps the ``group`` and ``node`` rows of large groups to links from a ``node`` to a ``component``.
LargeGroupLinker = Callable[[DataFrame], DataFrame]

_BLOCK_BYTES = 2 << 20
_NUM_PIVOTS = 8
# A group counts as large if the members outside its main component fill more blocks than this.
_CROWD_BLOCKS = 8
_LINKS_PER_TASK = 1 << 20


def _flood_fill(
    labels: np.ndarray, is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Pair each label with the smallest label reachable from it. Members sharing a label count as linked."""
    unvisited = np.argsort(labels)
    while len(unvisited) > 1:
        min_label = labels[unvisited[0]]
        num_seeds = np.searchsorted(labels[unvisited], min_label, side="right")
        frontier = unvisited[:num_seeds].tolist()
        unvisited = unvisited[num_seeds:]
        while frontier and len(unvisited):
            neighbours = unvisited[is_linked(frontier.pop(), unvisited)]
            if len(neighbours):
                new_labels = np.unique(labels[neighbours])
                yield from ((label, min_label) for label in new_labels)
                is_reached = np.isin(labels[unvisited], new_labels)
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]


def _find_links_in_blocks(
    block_assignments: DataFrame, predicate_factory: LinkPredicateFactory
) -> DataFrame:
    """Flood-fill every ``group`` and ``block`` that contains more than one distinct ``label``."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            blocks = (block.values for block in batch["members"])
            links_per_block = (
                _flood_fill(
                    block.field("label").to_numpy(),
                    predicate_factory(block.field("payload")),
                )
                for block in blocks
            )
            yield np.array(
                [pair for links in links_per_block for pair in links], np.int64
            ).reshape(-1, 2).T

    blocks = (
        block_assignments.repartition(
            get_shuffle_partitions(block_assignments), "group", "block"
        )
        .groupBy("group", "block")
        .agg(
            F.collect_list(F.struct("label", "payload")).alias("members"),
            (F.min("label") < F.max("label")).alias("open"),
        )
    )
    return map_partitions(
        blocks.filter("open").select("members"), find_links, "node long, component long"
    )


def _contract_edges(pairs: np.ndarray) -> Sequence:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(nodes))
    roots = endpoints.reshape(-1, 2)
    while len(roots := roots[roots[:, 0] != roots[:, 1]]):
        np.minimum.at(parents, roots.max(axis=1), roots.min(axis=1))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        roots = parents[roots]
    non_roots = np.flatnonzero(nodes[parents] != nodes)
    return nodes[non_roots], nodes[parents[non_roots]]


def components_of(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list, omitting each component's smallest node.

    Edges are contracted in partitions of bounded size. If there are several, their results are then merged.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return map(
            _contract_edges,
            rebatch_arrays(
                (np.column_stack(batch.columns) for batch in batches), _LINKS_PER_TASK
            ),
        )

    links = materialize(links)
    num_partitions = links.count() // _LINKS_PER_TASK + 1
    star_edges = map_partitions(
        links.coalesce(num_partitions), contract_partition, "node long, component long"
    )
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else materialize(star_edges)
    )


def components_to_groups(components: DataFrame) -> DataFrame:
    """Return every ``node``, including each component's smallest, with its component as ``group``."""
    endpoints = F.explode(F.array("node", "component")).alias("node")
    return materialize(
        components.select(endpoints, F.col("component").alias("group")).distinct()
    )


def _blocks_needed(count: Column, size: Column, block_members: int) -> Column:
    return F.least(
        count, F.greatest(F.ceil(count / block_members), F.ceil(size / _BLOCK_BYTES))
    )


def _hash_bucket(num_buckets: Column | str) -> Column:
    """Hash ``group`` and ``node`` to a deterministic bucket number below ``num_buckets``."""
    return F.pmod(F.xxhash64("group", "node"), num_buckets)


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = members.join(components, "node", "left")
    return labelled.withColumn("label", F.coalesce("component", "node")).drop(
        "component"
    )


def _plan_block_layout(labelled: DataFrame, block_members: int) -> DataFrame:
    """Count the blocks ``inside`` and ``outside`` the main component of each group that is not yet connected."""
    component_sizes = labelled.groupBy("group", "label").agg(
        F.count("*").alias("count"), F.sum("bytes").alias("bytes")
    )
    group_totals = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "bytes", "label")).alias("main"),
        F.sum("count").alias("count"),
        F.sum("bytes").alias("bytes"),
    )
    main_count = F.col("main.count")
    main_bytes = F.col("main.bytes")
    return group_totals.filter(F.col("count") > main_count).select(
        "group",
        F.col("main.label").alias("main_label"),
        _blocks_needed(
            F.col("count") - main_count, F.col("bytes") - main_bytes, block_members
        ).alias("outside"),
        _blocks_needed(main_count, main_bytes, block_members).alias("inside"),
    )


def _meetings(labelled: DataFrame, layout: DataFrame, payloads: DataFrame) -> DataFrame:
    """Assign members to block pairs so that those outside the main component are compared with the whole group."""
    # Blocks outside the main component are numbered first, followed by those inside it.
    is_inside = F.col("label") == F.col("main_label")
    outside_blocks = F.col("outside")
    own_block = F.when(is_inside, outside_blocks + _hash_bucket("inside")).otherwise(
        _hash_bucket(outside_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_inside, outside_blocks).otherwise(outside_blocks + F.col("inside"))
        - 1,
    )
    block_pair = F.struct(
        F.least(own_block, "partner"), F.greatest(own_block, "partner")
    )
    with_layout = lookup(labelled, layout, ["group"], spread_by=["node"], how="inner")
    with_payloads = with_layout.join(payloads.select("node", "payload"), "node")
    return with_payloads.withColumn("partner", F.explode(partner_blocks)).withColumn(
        "block", block_pair
    )


def link_within_groups(
    memberships: DataFrame,
    payloads: DataFrame,
    predicate_factory: LinkPredicateFactory,
    block_members: int,
    large_group_linker: LargeGroupLinker | None,
) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable through links between members of a group.

    ``memberships`` has a ``group`` and a ``node``, which may be in several groups. ``payloads`` has the
    ``node``, the ``payload`` passed to ``predicate_factory`` and its size in ``bytes``. Both are read more
    than once. The smallest node of each component is omitted. ``block_members`` bounds the work per task
    without dropping links. Without a ``large_group_linker``, large groups are compared like any other.
    """
    members = memberships.join(payloads.select("node", "bytes"), "node")
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("count"), F.sum("bytes").alias("bytes")
    )
    num_blocks = _blocks_needed(F.col("count"), F.col("bytes"), block_members)
    split_groups = materialize(
        group_sizes.select("group", "count", num_blocks.alias("blocks")).filter(
            "blocks > 1"
        )
    )

    is_pivot = _hash_bucket("count") < F.least(
        F.lit(_NUM_PIVOTS), F.ceil(F.col("count") / F.col("blocks"))
    )
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_hash_bucket("blocks"))
    )
    block_assignments = lookup(
        memberships, split_groups, ["group"], spread_by=["node"], counts="count"
    )
    block_assignments = block_assignments.join(payloads, "node").withColumns(
        {"label": F.col("node"), "block": F.explode(block_ids)}
    )
    components = components_of(
        _find_links_in_blocks(block_assignments, predicate_factory)
    )
    if split_groups.isEmpty():
        return components

    split_members = lookup(
        members,
        split_groups,
        ["group"],
        spread_by=["node"],
        how="inner",
        counts="count",
    )
    labelled = materialize(
        _with_component_labels(split_members.select(members.columns), components)
    )
    layout = materialize(_plan_block_layout(labelled, block_members))
    is_large = F.lit(large_group_linker is not None) & (
        F.col("outside") > _CROWD_BLOCKS
    )
    num_large_groups, num_other_groups = layout.agg(
        F.count_if(is_large), F.count_if(~is_large)
    ).first()
    links = components
    if num_other_groups:
        links = links.unionByName(
            _find_links_in_blocks(
                _meetings(labelled, layout.filter(~is_large), payloads),
                predicate_factory,
            )
        )
    if num_large_groups:
        large_group_members = lookup(
            labelled,
            layout.filter(is_large),
            ["group"],
            spread_by=["node"],
            how="inner",
        )
        links = links.unionByName(
            large_group_linker(materialize(large_group_members.select("group", "node")))
        )
    return components_of(links) if num_other_groups or num_large_groups else components
