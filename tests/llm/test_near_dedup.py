"""Tests for near-duplicate detection against a brute-force reference, and for Hamming index recall."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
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
from voucherbook.llm import linking, queries
from voucherbook.llm.hamming import HammingIndex
from voucherbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    flag_near_duplicates,
)
from voucherbook.llm.rare_shingles import rare_shingle_groups


def shingles(text, size):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(texts, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (small_id, small), (large_id, large) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            small
            and 5 * len(small) >= 4 * len(large)
            and 5 * len(small & large) >= 4 * len(small | large)
        ):
            min_label, max_label = sorted((component[small_id], component[large_id]))
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    )


def mutate_text(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark):
    result = sorted(
        map(tuple, queries.near_dedup(spark, sample_dir("sf0.01")).collect())
    )
    assert result == brute_force(load_sample_texts("sf0.01"), 2)


def test_splitting_large_groups_into_blocks_preserves_components(
    spark, configure, monkeypatch
):
    configure(LARGE_SCALE_CONF)
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 50)
    rng = random.Random(0)
    original = generate_prose(0, 120)
    boilerplate = generate_prose(1, 60)
    variants = [mutate_text(original, rng.randrange(8), rng) for _ in range(150)]
    chain = [generate_prose(2, 120)]
    for _ in range(12):
        chain.append(mutate_text(chain[-1], 5, rng))
    non_duplicates = [f"{boilerplate} {generate_prose(n, 25)}" for n in range(10, 70)]
    all_texts = [*variants, *chain, *non_duplicates]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(all_texts)), all_texts))

    result = flag_near_duplicates(
        documents(spark, texts.items()),
        SimilarityConfig(shingle_words=2),
        block_members=16,
    )
    assert sorted(map(tuple, result.collect())) == brute_force(texts, 2)


def test_templated_pages_avoid_all_pairs_comparison_without_losing_matches(
    spark, monkeypatch
):
    assignment_counts = []
    original_fn = linking._meetings

    def counting_spy(*args):
        assignments_df = original_fn(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(linking, "_meetings", counting_spy)
    monkeypatch.setattr(linking, "_CROWD_BLOCKS", 2)
    pages = [
        f"{generate_prose(0, 170)} {generate_prose(n, 30)}" for n in range(10, 410)
    ]
    pages += [
        f"{generate_prose(1, 140)} {generate_prose(n, 60)}" for n in range(410, 810)
    ]
    texts = dict(enumerate([*pages, *[f"{page} once more" for page in pages[::40]]]))

    result = flag_near_duplicates(
        documents(spark, texts.items()),
        SimilarityConfig(shingle_words=2),
        block_members=8,
    )
    assert sorted(map(tuple, result.collect())) == brute_force(texts, 2)
    assert sum(assignment_counts) < 5 * len(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_rare_shingles_group_similar_sets_and_exclude_templated_pages(spark, threshold):
    rng, shingle_sets = random.Random(1), []
    for pool_start in range(0, 60_000, 100):
        pool = range(pool_start, pool_start + rng.randint(1, 24))
        shingle_sets += [
            set(rng.sample(pool, max(len(pool) - rng.randrange(4), 1)))
            for _ in range(2)
        ]
    pages = [
        {*range(-20, 0), *range(start, start + 15)}
        for start in range(100_000, 103_000, 15)
    ]
    table = pa.table(
        {
            "node": range(len(shingle_sets + pages)),
            "shingles": list(map(list, shingle_sets + pages)),
        }
    )

    group_by_node = dict(
        rare_shingle_groups(spark.createDataFrame(table), threshold).collect()
    )
    for node, left, right in zip(
        range(0, len(shingle_sets), 2), shingle_sets[0::2], shingle_sets[1::2]
    ):
        assert (
            len(left & right) < threshold * len(left | right)
            or group_by_node[node] == group_by_node[node + 1]
        )
    assert max(group_by_node) < len(shingle_sets)


def test_edge_case_texts_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = generate_prose(3, 150_000)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "é É İ ß x y",
        "a b c d",
        "A  B\nC D",
        "a b c",
        "a b b c",
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                " ".join(words),
                at_threshold,
                below_threshold,
                long_text,
                long_text[9000:],
            ]
        )
    )
    result = flag_near_duplicates(
        with_conflicting_columns(documents(spark, texts.items()))
    )
    assert sorted(map(tuple, result.collect())) == brute_force(texts, 5)


def test_drop_removes_duplicates_and_preserves_columns_and_null_ids(spark):
    text = generate_prose(4, 200)
    docs = with_conflicting_columns(
        documents(
            spark, [(1, text), (1, text), (2, text + " more"), (None, text), (3, None)]
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in deduped_df.orderBy("doc_id").collect()] == [
        (None, text),
        (1, text),
        (3, None),
    ]


def test_empty_input(spark):
    assert flag_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("length", "radius"), [(8, 0), (9, 1), (10, 4), (12, 5), (12, 11)]
)
def test_signatures_within_hamming_radius_share_a_key(length, radius):
    error_patterns = (np.arange(2**length)[:, None] >> np.arange(length) & 1).astype(
        np.uint8
    )
    keys = HammingIndex(length, radius).keys(error_patterns + 17)
    shares_a_key = (keys == keys[0]).any(axis=1)
    assert shares_a_key[error_patterns.sum(axis=1) <= radius].all()
    assert not shares_a_key.all()


def test_signature_distances_are_binomial_and_within_radius():
    config = SimilarityConfig(shingle_words=1)
    paired_texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(1500)
        for start in (0, 10)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(paired_texts)))
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    mismatch_prob = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(config.hashes * mismatch_prob, rel=0.02)
    assert distances.var() == pytest.approx(
        config.hashes * mismatch_prob * (1 - mismatch_prob), rel=0.15
    )
    assert (distances > config.index.radius).sum() <= 1
