"""Tests for the quality classifier's held-out accuracy and its URL host and path features."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sample_dir
from voucherbook.llm import queries
from voucherbook.llm.documents import read_documents
from voucherbook.llm.quality_classifier import score_quality, url_host, url_section

LABELS_SCHEMA = "doc_id long, quality int"
EDGE_CASE_LABELS = [
    (3, 1),
    (3, 0),
    (4, None),
    (None, 1),
    (5, 7),
    (9, 1),
    (10, 0),
    (0, 1),
]


def test_predicts_held_out_labels_with_capped_training_set(spark):
    data_dir = sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    docs = read_documents(spark, data_dir)
    train_labels_df = labels_df.filter("doc_id % 2 = 0")
    scores_df = score_quality(
        docs, train_labels_df, F.col("source"), F.col("lang"), max_training_rows=150
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
    assert (
        queries.quality_scores(spark, data_dir)
        .filter("quality_score BETWEEN 0 AND 1")
        .count()
        == docs.count()
    )


def test_url_features_rank_identical_texts_and_sparse_sites_shrink_to_prior(spark):
    positive_rates = {
        f"good{n}.example/{section}": 0.9
        for n in range(8)
        for section in ("news", "blog")
    }
    positive_rates |= {
        f"bad{n}.example/{section}": 0.1
        for n in range(8)
        for section in ("news", "blog")
    }
    positive_rates |= {f"good{n}.example/spam": 0.05 for n in range(2)}
    rng = random.Random(0)
    train_sites = [*positive_rates] * 40 + ["tiny.example/news"]
    labels = [
        (n, int(rng.random() < positive_rates.get(site, 0)))
        for n, site in enumerate(train_sites)
    ]
    test_sites = [
        "good0.example/news",
        "good0.example/spam",
        "good5.example/new",
        "bad0.example/new",
    ]
    test_sites += ["tiny.example/news", "unknown.example/news"]
    urls = [f"https://WWW.{site}/page.html" for site in train_sites + test_sites]
    docs = documents(
        spark, [(n, "Same text.", "en", url) for n, url in enumerate(urls)]
    )

    scores_df = score_quality(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        url_host("source"),
        url_section("source"),
    )
    good, spam, new_in_good, new_in_bad, sparse, unknown = [
        row.quality_score for row in sorted(scores_df.collect())[-6:]
    ]
    assert good > 0.75 and new_in_good > 0.75
    assert spam < 0.25 and new_in_bad < 0.25
    assert new_in_bad < sparse < unknown
    assert unknown == pytest.approx(
        sum(label for _, label in labels) / len(labels), abs=0.01
    )


@pytest.mark.parametrize("labels", [[], [(3, 1)], EDGE_CASE_LABELS])
def test_edge_case_rows_and_labels(spark, configure, labels):
    configure(LARGE_SCALE_CONF)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice", None, None),
        (9, "twice", None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (10, generate_prose(0, 100_000))])
    )
    result = score_quality(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        F.col("source"),
        F.col("lang"),
    ).collect()
    assert len(result) == len(rows) + 1
    for row in result:
        assert (
            row.quality_score == 0
            if row.doc_id in (0, 1, 2)
            else 0 < row.quality_score < 1
        )
        assert row.kept == (row.quality_score >= 0.5)


def test_empty_input(spark):
    scores_df = score_quality(
        documents(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        F.col("source"),
        F.col("lang"),
    )
    assert scores_df.collect() == []
