"""Tests for shard balancing, group co-location and contiguous slot numbering."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import sample_dir
from voucherbook.llm import queries
from voucherbook.llm.sharding import assign_shards, largest_differencing, write_shards


def get_shard_sizes(rows):
    """Return the sorted shard sizes in bytes, asserting that each shard's slots are contiguous from 0."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


@pytest.mark.parametrize(
    ("sizes", "parts", "sums"),
    [
        ([8, 7, 6, 5, 4], 2, [16, 14]),
        ([8, 7, 6, 5, 4], 3, [11, 11, 8]),
        ([3, 9], 4, [9, 3]),
        ([1, 2], 1, [3]),
    ],
)
def test_largest_differencing_matches_known_examples(sizes, parts, sums):
    assert np.bincount(largest_differencing(sizes, parts), sizes).tolist() == sums


def test_largest_differencing_balances_better_than_greedy():
    sizes = random.Random(0).sample(range(10**6, 10**7), 400)
    greedy_sums = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_sums[greedy_sums.index(min(greedy_sums))] += size
    assert (
        np.ptp(np.bincount(largest_differencing(sizes, 8), sizes))
        < np.ptp(greedy_sums) / 10
    )


def test_query_balances_sample_data(spark):
    rows = queries.balanced_shards(spark, sample_dir("sf0.01")).collect()
    texts = load_sample_texts("sf0.01")
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 8


def test_multilevel_assignment_balances_skew_and_is_deterministic(spark, configure):
    configure(LARGE_SCALE_CONF)
    rng = random.Random(1)
    hot_text = "a hot text that is quite long"
    rows = [
        (n, hot_text if n % 3 == 0 else f"{n}" + "x" * rng.randrange(300))
        for n in range(6000)
    ]
    first, second = (
        sorted(assign_shards(documents(spark, rows, n), 8, block_items=512).collect())
        for n in (2, 5)
    )
    assert first == second
    assert len({row.shard for row in first if row.doc_id % 3 == 0}) == 1
    shard_sizes = get_shard_sizes(first)
    assert len(first) == len(rows) and shard_sizes[-1] / shard_sizes[0] < 1.03


def test_handles_edge_case_rows_and_oversized_group(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "word"),
        (9, "twice"),
        (9, "twice"),
        (10, "é" * 10**6),
    ]
    result = assign_shards(
        with_conflicting_columns(documents(spark, rows)), 3, carry=["text"]
    ).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.size) for row in result) == expected_sizes
    assert len({(row.text or "", row.shard) for row in result}) == len(
        {text or "" for _, text in rows}
    )
    assert get_shard_sizes(result)[-1] == 2 * 10**6 + 1


def test_handles_custom_group_key_and_empty_input(spark):
    docs = documents(
        spark, [(n, "x" * n, "en", [None, "a", "b"][n % 3]) for n in range(30)]
    )
    assignments = (
        assign_shards(docs, 3, group=F.col("source"), carry=["source"])
        .select("source", "shard")
        .distinct()
    )
    assert sorted(row.shard for row in assignments.collect()) == [0, 1, 2]
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*[(n, "x" * (n % 17)) for n in range(60)], (None, None), (5, "x" * 5)]
    write_shards(
        with_conflicting_columns(documents(spark, rows)), f"{tmp_path}/shards", 2
    )
    shards = [
        pq.read_table(sorted(folder.glob("*.parquet"))).to_pylist()
        for folder in tmp_path.glob("shards/shard=*")
    ]
    assert len(shards) == 2 and all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert Counter(
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ) == Counter(rows)
