"""Tests for quality metrics against a Python reference, and for filtering on labelled and injected bad texts."""

from __future__ import annotations

import math
import random
from collections import Counter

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
from tests.support import get_executed_plan, sample_dir
from voucherbook.llm import queries
from voucherbook.llm.documents import read_documents
from voucherbook.llm.quality_rules import (
    QualityThresholds,
    drop_low_quality,
    evaluate_documents,
    build_language_references,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_ROWS = [
    (n, generate_prose(n, 20 + 9 * (n % 40), lang), lang)
    for n, lang in enumerate(["en", "de"] * 40)
]


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_query_matches_reference_metrics_and_labels_without_python_udfs(spark):
    data_dir = sample_dir("sf0.01")
    texts = load_sample_texts("sf0.01")
    result = queries.quality_rules(spark, data_dir)
    rows = {row.doc_id: row for row in result.collect()}
    assert {
        n: [row[name] for name in BASE_METRIC_COLUMNS] for n, row in rows.items()
    } == {n: expected_base_metrics(texts[n]) for n in texts}

    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    eligible_labels = [label for label in labels if not rows[label.doc_id].base_failed]
    confusion_matrix = Counter(
        (label.quality, rows[label.doc_id].kept) for label in eligible_labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
    assert not any(row.kept and row.base_failed for row in rows.values())
    plan = get_executed_plan(drop_low_quality(read_documents(spark, data_dir)))
    assert not any(node in plan for node in ("Python", "Arrow", "hashpartitioning"))


def test_edge_case_rows_and_random_repetitive_texts(spark, configure):
    configure(LARGE_SCALE_CONF)
    rng = random.Random(0)
    long_text = generate_prose(1, 150_000)
    fragments = ["a ", "a ", "b\n", "ab ", "\r\n", "<|> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "ha " * 50_000,
        f"{long_text}\n{long_text[:5000]}",
    ]
    rows = [
        *[
            (n, text, ["en", None, "rare"][n % 2 + (n == 1)])
            for n, text in enumerate(texts)
        ],
        *[(None, "x")] * 2,
    ]
    result = evaluate_documents(
        with_conflicting_columns(documents(spark, rows)), carry=["text", "lang"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [row[name] for name in BASE_METRIC_COLUMNS] == expected_base_metrics(
            row.text
        )
        assert row.lang == "en" or (row.char_distance, row.kept) == (
            None,
            not row.base_failed,
        )


def test_drops_low_quality_texts_and_keeps_clean_prose(spark):
    # Deliberately corrupted texts, each mapped to its expected rejection reason.
    words = generate_prose(999, 300).split()
    expected_reasons = {
        "!! ".join(words).upper(): "unusual_characters",
        " | ".join(words): "unusual_characters",
        " ".join(str(n * 7919) for n in range(300)): "unusual_characters",
        " ".join(word for word in words if len(word) > 5): "unusual_words",
        generate_prose(998, 300, "de"): "unusual_words",
        "buy now " * 50: "repetitive",
        "Too short.": "too_short",
        " ".join(words[:22]).upper(): None,
    }
    docs = with_conflicting_columns(
        documents(spark, [*CLEAN_ROWS, *enumerate(expected_reasons, 100)])
    )
    evaluated_df = evaluate_documents(docs, carry=["doc_id", "text"]).filter(
        "doc_id >= 100"
    )
    assert dict(evaluated_df.select("text", "reason").collect()) == expected_reasons
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(len(CLEAN_ROWS)),
        107,
    ]


def test_duplicated_spam_does_not_skew_language_reference(spark):
    # One deliberately corrupted text, duplicated until it outnumbers the clean rows.
    spam = " | ".join(generate_prose(997, 200).upper().split())
    filtered_df = drop_low_quality(
        documents(spark, [*CLEAN_ROWS, *[(n, spam) for n in range(100, 300)]])
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(CLEAN_ROWS))
    )


def test_distances_match_jensen_shannon_for_given_reference(spark):
    def jensen_shannon_distance(counts, reference):
        pairs = [
            (count / sum(counts), reference_prob)
            for count, reference_prob in zip(counts, reference, strict=True)
        ]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    references_df = build_language_references(
        documents(spark, CLEAN_ROWS), QualityThresholds(common_words=10)
    )
    english_ref = references_df.filter("lang = 'en'").first()
    text = "The end of the 2 é-ras!\n"
    assert sorted(english_ref.common_words) == sorted(
        "the of and to a in is that it for".split()
    )
    assert (
        sum(english_ref.word_shares)
        == pytest.approx(1)
        == sum(english_ref.class_shares)
    )
    row = evaluate_documents(documents(spark, [(1, text)]), references_df).first()
    assert row.char_distance == pytest.approx(
        jensen_shannon_distance([14, 6, 1, 1, 1, 1], english_ref.class_shares)
    )
    counts = [split_words(text).count(word) for word in english_ref.common_words]
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([*counts, 4], english_ref.word_shares)
    )


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
