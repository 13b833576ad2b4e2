"""Tests for source mixing: per-source targets, recursive shard allocation and document sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir
from voucherbook.llm import queries
from voucherbook.llm.mixing import (
    Corpus,
    compute_capped_targets,
    sample_hypergeometric,
    permute,
    compute_shard_allocation,
)

ROWS = [
    *[(n, generate_prose(n, 1 + n % 40), "en", "big") for n in range(100, 300)],
    *[(n, text, "en", None) for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (None, generate_prose(1, 30), "en", "odd"),
        (9, generate_prose(2, 20), "en", "odd"),
        (9, generate_prose(2, 20), "en", "odd"),
    ],
    *[
        (10, generate_prose(3, 20_000), "en", "long"),
        (11, None, "en", "wordless"),
        (12, "left out", "en", "unweighed"),
    ],
]
WEIGHTS = {"big": 2, None: 3, "odd": 1, "long": 3, "wordless": 1}


def expected_standard_targets(sizes):
    """Compute exact targets by water-filling, visiting sources in the order they reach their cap."""
    weights = dict(zip(sorted(sizes), cycle((1, 2, 3))))
    targets = {}
    remaining_words = Fraction(sizes.total())
    remaining_weight = sum(weights.values())
    for source in sorted(
        sizes, key=lambda source: Fraction(sizes[source], weights[source])
    ):
        targets[source] = min(
            3 * sizes[source], remaining_words * weights[source] / remaining_weight
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def assert_meets_standard_targets(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_standard_targets(sizes)
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5


@pytest.mark.parametrize(
    ("total", "targets"),
    [
        (1000, [30, 300, 670]),
        (50, [20, 10, 20]),
        (9000, [30, 300, 2670]),
        (0, [0, 0, 0]),
    ],
)
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark, total, targets):
    sources_df = spark.sql(
        """VALUES ('a', 10, 2), ('b', 100, 1), ('c', 890, 2), (NULL, 0, 5),
                  ('d', 9, NULL), ('e', 9, -1), ('f', 9, double('NaN')) AS sources(source, source_size, weight)"""
    )
    actual = dict(
        compute_capped_targets(sources_df, total, 3)
        .select("source", "target")
        .collect()
    )
    assert actual == dict(zip("abc", targets)) | dict.fromkeys([None, *"def"], 0)


def test_samples_follow_multivariate_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 3, 0, 2])
    histogram = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(10_000)
    )
    for sample, frequency in histogram.items():
        assert frequency / 10_000 == pytest.approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(10, 4), abs=0.012
        )
    assert (
        sample_hypergeometric(rng, np.array([7 * 10**10, 10**9]), 3 * 10**10).sum()
        == 3 * 10**10
    )


def test_shard_allocations_are_balanced_and_sum_to_quotas():
    quotas = np.array([1000, 0, 37, 1, 501])
    allocated = np.zeros(5, np.int64)
    for shard in range(13):
        offsets, allocation = compute_shard_allocation(quotas, 13, shard, seed=4)
        assert (offsets == allocated).all() and allocation.sum() in (118, 119)
        allocated += allocation
    assert (allocated == quotas).all()


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_permute_is_a_bijection(size):
    assert sorted(permute(np.arange(size), size, seed=1)) == list(range(size))


def test_query_meets_targets_to_the_nearest_word(spark):
    rows = queries.source_mix(spark, sample_dir("sf0.01")).collect()
    texts = load_sample_texts("sf0.01")
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (n, len(split_words(t))) for n, t in texts.items()
    )
    assert_meets_standard_targets(rows)


def test_high_cardinality_sources_meet_targets_in_separate_blocks(spark):
    rows = [
        (n, "word " * (1 + n % 7) ** 3, "en", f"host{n % 3000}") for n in range(4000)
    ]
    mix = queries.standard_mix(documents(spark, rows))
    assert_meets_standard_targets(mix.documents.collect())
    assignments = {
        (row.shard, row.position, row.source) for row in mix.segments.collect()
    }
    assert (
        len(assignments) == len({assignment[:2] for assignment in assignments}) == 3000
    )
    assert (
        np.ptp(list(Counter(assignment[0] for assignment in assignments).values())) <= 1
    )


def test_edge_case_rows_fill_blocks_deterministically(spark, configure):
    configure(LARGE_SCALE_CONF)
    mix, repartitioned_mix = (
        Corpus(with_conflicting_columns(documents(spark, ROWS, n))).mix(
            WEIGHTS, block_words=50, shard_blocks=40
        )
        for n in (2, 5)
    )
    segments = mix.segments.collect()
    rows = mix.documents.collect()
    assert Counter(segments) == Counter(repartitioned_mix.segments.collect())
    assert len(rows) == len(ROWS)
    assert all(
        row.taken == 3 * row.size
        for row in rows
        if row.source in (None, "odd", "wordless")
    )
    assert (
        sum(row.taken for row in rows)
        == sum(row.size for row in rows)
        == sum(row.n_words for row in segments)
    )

    block_sizes = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == block_sizes[segment.shard, segment.position]
        block_sizes[segment.shard, segment.position] += segment.n_words
    assert sum(num_words != 50 for num_words in block_sizes.values()) <= 4
    assert np.ptp(list(Counter(shard for shard, _ in block_sizes).values())) <= 1
    assert {row.shard for row in segments if row.source == "big"} == {
        shard for shard, _ in block_sizes
    }


def test_whole_documents_emits_one_row_per_sampled_copy(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    mix = Corpus(docs).mix(WEIGHTS)
    expected = Counter()
    for row in mix.documents.filter("size > 0").collect():
        expected[row.doc_id] += math.ceil(row.taken / row.size)
    sampled_df = mix.whole_documents(docs)
    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == +expected


def test_sources_sort_by_code_point_and_empty_input_gives_empty_mix(spark):
    sources = ["", "B", "a", "￿", "🙂", None]
    corpus = Corpus(
        documents(spark, [(1, "x", "en", source) for source in reversed(sources)])
    )
    assert dict(corpus.sources.select("number", "source").collect()) == dict(
        enumerate(sources)
    )
    assert queries.standard_mix(documents(spark, [])).documents.collect() == []
