"""Tests for substring deduplication against a brute-force reference, and for its count-min sketch."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, get_executed_plan, sample_dir
from voucherbook.llm import queries
from voucherbook.llm.count_min import MAX_COUNT, CountMinSketch
from voucherbook.llm.repeats import find_duplicate_entries
from voucherbook.llm.substring_dedup import remove_repeated_passages
from voucherbook.sql_text import load_sql


def brute_force(rows, window):
    def sliding_windows(words):
        return [
            (start, tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    min_doc_id = {}
    for doc_id, text in rows:
        for _, passage in (
            sliding_windows(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_id[passage] = min(min_doc_id.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, passage in sliding_windows(words)
            if doc_id is not None and min_doc_id[passage] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            word for n, word in enumerate(words) if n not in removed
        )


def assert_matches_brute_force(docs, rows, window):
    result = remove_repeated_passages(docs, window).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result
    )
    assert actual == Counter(brute_force(rows, window))


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    result = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(result, load_sql("substring_dedup"), data_dir)


@pytest.mark.parametrize("window", [1, 2, 7])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    words = ["a", "A", "b", "é", "a-word-of-more-than-sixteen-bytes"]
    rows = [
        (
            doc_id,
            "".join(
                word + rng.choice([" ", "\n", " \t"])
                for word in rng.choices(words, k=rng.randrange(60))
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_handles_edge_case_rows_and_high_frequency_passage(spark, configure):
    configure(LARGE_SCALE_CONF)
    passage = generate_prose(0, 50)
    long_text = generate_prose(1, 100_000)
    infixes = [passage, generate_prose(0, 49), "nothing"]
    rows = [
        (n, f"{generate_prose(n, 30)} {infixes[n % 3]} {generate_prose(n + 999, 9)}")
        for n in range(10, 200)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (8, passage),
        (8, passage),
        (300, passage),
        (300, generate_prose(2, 70)),
    ]
    rows += [(301, long_text), (302, "new " + long_text[1000:])]
    rows += [(303, "ha " * 500), (304, "ha " * 50), (305, "ha " * 49)]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, 50
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "x b c d y"), (2, " a\tb c\nd e\n\nb c d"), (3, None)]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        "x b c d y",
        " a\te\n\n",
        None,
    ]
    assert result[2].removed == [(1, 4), (5, 8)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, configure):
    configure(LARGE_SCALE_CONF)
    assert "ReusedExchange" in get_executed_plan(
        queries.substring_dedup(spark, sample_dir("sf0.001"))
    )


def test_sketch_never_underestimates_and_rarely_overestimates(spark):
    keys = (
        spark.range(20_000)
        .union(spark.range(500))
        .union(spark.range(100))
        .union(spark.range(10))
        .repartition(5)
    )
    sketch = CountMinSketch.of(keys, "id", 20_000)
    estimates_df = sketch.with_estimate(
        keys.groupBy("id").count(), "id", spread_by=["id"]
    )
    error = F.col("estimate") - F.least("count", F.lit(MAX_COUNT))
    underestimates, overestimates = estimates_df.agg(
        F.count_if(error < 0), F.count_if(error > 0)
    ).first()
    assert sketch.tiles > 1
    assert underestimates == 0
    assert overestimates < 400


def test_distinguishes_keys_with_same_high_bits(spark):
    record_dtype = np.dtype([("high", "i8"), ("low", "i8"), ("doc_id", "i8")])
    df = spark.createDataFrame(
        [(7, n % 3, n) for n in range(9)], "high long, low long, doc_id long"
    ).coalesce(2)
    duplicates_df = find_duplicate_entries(
        df,
        lambda batch: np.rec.fromarrays(batch.columns, record_dtype),
        record_dtype,
        ["high", "low"],
        9,
        with_first=False,
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == [3, 4, 5, 6, 7, 8]
