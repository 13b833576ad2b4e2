"""Tests for incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_tiktoken,
    generate_prose,
    load_sample_texts,
    generate_boundary_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sample_dir
from voucherbook.llm import queries
from voucherbook.llm.edits import merge_overlapping_edits
from voucherbook.llm.pii import find_pii_spans
from voucherbook.llm.token_counts import TokenTree, apply_edits, count_tokens


def reference_token_count(text):
    return len(plain_tiktoken().encode_ordinary(text or ""))


def apply_reference_edits(text, edits):
    for start, end, replacement in reversed(merge_overlapping_edits(edits, len(text))):
        text = text[:start] + replacement + text[end:]
    return text


def test_edits_are_sorted_clipped_and_merged():
    edits = [
        (8, 99, "end"),
        (-3, 1, "start"),
        (2, 5, "first"),
        (4, 6, "overlapping"),
        (6, 6, "inserted"),
        (7, 3, ""),
    ]
    expected = [
        (0, 1, "start"),
        (2, 6, "first"),
        (6, 6, "inserted"),
        (7, 7, ""),
        (8, 10, "end"),
    ]
    assert merge_overlapping_edits(edits, 10) == expected


@pytest.mark.parametrize("leaf_chars", [1, 5, 64])
def test_token_tree_counts_stay_exact_after_repeated_edits(vocabulary, leaf_chars):
    rng = random.Random(leaf_chars)
    for _ in range(150):
        text = generate_boundary_text(rng, rng.randrange(60))
        tree = TokenTree.of_text(text, vocabulary, leaf_chars)
        for _ in range(12):
            assert (tree.chars[1], tree.tokens[1]) == (
                len(text),
                reference_token_count(text),
            )
            starts = [rng.randint(0, len(text)) for _ in range(rng.randrange(5))]
            spans = [
                (start, start + rng.choice([0, 1, 3, 50, 999])) for start in starts
            ]
            edits = [
                (*span, generate_boundary_text(rng, rng.choice([0, 1, 20])))
                for span in spans
            ]
            expected = apply_reference_edits(text, edits)
            text, _ = tree.edit(text, edits, vocabulary, leaf_chars)
            assert text == expected


def test_chained_edits_handle_edge_cases_and_reencode_incrementally(
    spark, vocabulary, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "it's"),
        (9, "twice"),
        (9, "twice"),
        (10, generate_prose(0, 100_000)),
    ]
    count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    ).write.parquet(f"{tmp_path}/counted")
    counts_df = spark.read.parquet(f"{tmp_path}/counted").withColumn(
        "original", F.col("text")
    )
    assert all(
        row.n_tokens == reference_token_count(row.text) for row in counts_df.collect()
    )

    def build_edits(*exprs):
        return F.expr(f"array({', '.join(exprs)})").cast(
            "array<struct<start: int, end: int, replacement: string>>"
        )

    edited_df = apply_edits(
        counts_df,
        build_edits("(2, 3, ' new ')", "(null, 1, 'x')", "(9000, 9005, null)", "null"),
        vocabulary,
    )
    result = apply_edits(edited_df, build_edits("(0, 0, 'The')"), vocabulary).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.text == "The" + apply_reference_edits(
            row.original or "", [(2, 3, " new "), (9000, 9005, "")]
        )
        assert (row.n_tokens, row.key) == (reference_token_count(row.text), "extra")
        assert row.reencoded_chars < 1000
    unchanged_rows = apply_edits(counts_df, build_edits("null"), vocabulary).collect()
    assert all(
        (row.text, row.reencoded_chars) == (row.original, 0) for row in unchanged_rows
    )


def test_query_counts_before_and_after_redaction_without_a_shuffle(spark):
    result = queries.token_counts(spark, sample_dir("sf0.01"))
    texts = load_sample_texts("sf0.01")
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.n_edits for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        redacted = apply_reference_edits(
            text,
            [
                (span.start, span.end, f"<{span.kind.upper()}>")
                for span in find_pii_spans(text)
            ],
        )
        assert (row.n_tokens, row.n_tokens_redacted) == (
            reference_token_count(text),
            reference_token_count(redacted),
        )
    assert "Exchange" not in get_executed_plan(result)


def test_handles_empty_input(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
