"""Split documents into shards of nearly equal byte size using Karmarkar-Karp differencing.

The algorithm needs all its items in one task, so it is applied hierarchically. Each block of groups is
partitioned into a few bundles, which become the items of the next level. The last level fits in a single
task and is partitioned into the shards. An oversized group remains its own bundle at every level.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.documents import (
    content_hash,
    doc_id,
    deduplicate_by_key,
    null_safe_key,
    text_or_empty,
    text_version_hash,
)
from voucherbook.operators.lookup import lookup
from voucherbook.operators.ordered import POSITION, with_row_number
from voucherbook.sources.scratch import materialize


def largest_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Assign each item to a part so that the part sums are nearly equal. Parts are numbered largest first.

    Every item starts as its own partition. The two partitions with the largest spread are repeatedly
    merged, pairing the largest part of one with the smallest of the other. A partition stores its
    non-empty parts as (sum, root item) pairs, and ``merges`` records each (child, root) merge.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # The largest parts of each partition pair with the other's empty parts, if any, and stay unmerged.
        unmerged_first = num_parts - len(second)
        unmerged_second = num_parts - len(first)
        combined = first[:unmerged_first] + second[:unmerged_second]
        for (size, root), (other_size, child) in zip(
            first[unmerged_first:], reversed(second[unmerged_second:])
        ):
            combined.append((size + other_size, root))
            merges.append((child, root))
        combined.sort(reverse=True)
        min_sum = combined[-1][0] if len(combined) == num_parts else 0
        heapq.heappush(heap, (min_sum - combined[0][0], tiebreaker, combined))

    assignments = np.zeros(len(sizes), np.int64)
    for part, (_, root) in enumerate(heap[0][2] if heap else []):
        assignments[root] = part
    for child, root in reversed(merges):
        assignments[child] = assignments[root]
    return assignments


def _partition_blocks(items: DataFrame, block: Column, num_parts: int) -> DataFrame:
    """Assign each ``item`` a ``part`` within its block. Part numbers for block ``b`` start at ``b * num_parts``."""

    def partition_block(members: pa.Table) -> pa.Table:
        members = members.sort_by("item")
        part = members["block"].to_numpy() * num_parts + largest_differencing(
            members["size"].to_pylist(), num_parts
        )
        return pa.table(
            {"item": members["item"], "size": members["size"], "part": part}
        )

    blocks = items.withColumn("block", block).groupBy("block")
    return blocks.applyInArrow(partition_block, "item binary, size long, part long")


def _balance_shards(items: DataFrame, shards: int, block_items: int) -> DataFrame:
    """Assign each ``item`` to a ``shard``, balancing the total ``size`` per shard."""
    num_items = items.count()
    if num_items <= block_items:
        return _partition_blocks(items, F.lit(0), shards).select(
            "item", F.col("part").cast("int").alias("shard")
        )

    # Using many blocks keeps bundles small relative to a shard. Some items skip bundling to fine-tune the balance.
    target_items = block_items // 4
    num_blocks = max(num_items // block_items + 1, target_items // shards)
    is_unbundled = (
        F.pmod(F.xxhash64("item", F.lit("loose")), F.lit(num_items)) < target_items
    )
    bundled = _partition_blocks(
        items.filter(~is_unbundled),
        F.pmod(F.xxhash64("item"), F.lit(num_blocks)),
        shards,
    )
    bundle_id = F.concat_ws("/", F.lit(num_items), "part").cast("binary")
    members = materialize(
        bundled.select("item", "size", bundle_id.alias("bundle")).union(
            items.filter(is_unbundled).select("item", "size", "item")
        )
    )
    bundles = materialize(
        members.groupBy(F.col("bundle").alias("item")).agg(F.sum("size").alias("size"))
    )
    bundle_shards = materialize(
        _balance_shards(bundles, shards, block_items)
    ).withColumnRenamed("item", "bundle")
    return members.join(bundle_shards, "bundle").select("item", "shard")


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    carry: Sequence[Column | str] = (),
    block_items: int = 1 << 15,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard`` and ``slot``, plus the passthrough columns in ``carry``.

    The size is the text's length in UTF-8 bytes plus one for a separator. Rows with the same ``group``
    (the text by default) go to the same shard, and a group larger than the target shard size gets its
    own. Slots are numbered from 0 within each shard, ordered by id. The result is deterministic, and each
    task partitions at most about ``block_items`` items.

    A null text is treated as empty, and null groups form a single group. Duplicate rows each get a slot,
    and rows with a null id sort first. Other columns are ignored, and empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = (
        text_or_empty()
        if group is None
        else F.coalesce(group.cast("string"), F.lit(""))
    )
    row = F.struct(doc_id(), *carry).alias("row")
    size = (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    rows = materialize(docs.select(row, size, content_hash(group_key).alias("item")))

    groups = materialize(rows.groupBy("item").agg(F.sum("size").alias("size")))
    group_shards = materialize(
        _balance_shards(groups, shards, max(block_items, 32 * shards))
    )
    sharded = lookup(rows, group_shards, ["item"], spread_by=["row.doc_id"])
    numbered = with_row_number(sharded, ["shard", "row.doc_id", "item"])
    shard_offsets = materialize(
        numbered.groupBy("shard").agg(F.min(POSITION).alias("start"))
    )
    with_offsets = lookup(numbered, shard_offsets, ["shard"], spread_by=[POSITION])
    return with_offsets.select(
        "row.*", "size", "shard", (F.col(POSITION) - F.col("start")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the rows with their ``slot`` to ``path/shard=N``, as assigned by :func:`assign_shards`.

    ``path`` must not exist. Multiple tasks write each shard; reading its files in name order gives slot order.
    """
    version = text_version_hash().alias("version")
    assignments = assign_shards(docs, shards, carry=[version]).withColumn(
        "key", null_safe_key("doc_id", "version")
    )
    rows = docs.drop("shard", "slot").select(
        null_safe_key(doc_id(), version), F.struct("*").alias("row")
    )
    sharded = (
        deduplicate_by_key(rows)
        .join(assignments, "key")
        .select("row.*", "shard", "slot")
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
