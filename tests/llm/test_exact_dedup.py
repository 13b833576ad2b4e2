"""Tests for exact deduplication, with and without hash collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    sample_dir,
    measure_shuffle_bytes,
)
from voucherbook.llm import queries
from voucherbook.llm.documents import content_hash, select_documents, text_version_hash
from voucherbook.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    lower_ascii,
)
from voucherbook.sources.scratch import materialize
from voucherbook.sql_text import load_sql

LONG_TEXT = generate_prose(0, 50_000)
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "Word", "drow", LONG_TEXT, LONG_TEXT, LONG_TEXT[:-1] + "?"]
    ),
    *[(n, "hot") for n in range(100, 140)],
    *[(50, "twice"), (50, "twice"), (50, "other"), (None, "word"), (None, "nameless")],
]


def brute_force(select_keep_id):
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = select_keep_id(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        yield doc_id, text, keep_id, len(group_ids), doc_id == keep_id


def test_query_matches_reference_sql(spark, tmp_path):
    documents(
        spark, enumerate([*EDGE_CASE_TEXTS, "WORD", "é É İ ß X Y", "É é İ ß X Y"])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (sample_dir("sf0.01"), str(tmp_path)):
        assert_matches_sql(
            queries.exact_dedup(spark, data_dir), load_sql("exact_dedup"), data_dir
        )


@pytest.mark.parametrize(
    ("keep", "keeper", "hash_of"),
    [("smallest", min, content_hash), ("largest", max, F.length)],
    ids=["sound", "colliding"],
)
def test_edge_case_rows_with_and_without_hash_collisions(
    spark, configure, keep, keeper, hash_of
):
    configure(LARGE_SCALE_CONF)
    flagged_df = flag_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), keep, hash_of
    )
    actual = (
        flagged_df.filter("hash = 'extra'")
        .select("doc_id", "text", "keep_id", "group_size", "kept")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(brute_force(keeper))


def test_drop_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        {row[:2] for row in brute_force(min) if row[-1]}
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_select_documents_shuffles_texts_once(spark, configure):
    configure(LARGE_SCALE_CONF)
    docs = documents(spark, ROWS)
    keys_df = materialize(docs.select("doc_id", text_version_hash().alias("version")))
    assert (
        get_executed_plan(select_documents(docs, keys_df)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_lower_ascii_preserves_other_bytes_without_python_udfs(spark):
    # Synthetic texts; the last two are deliberately invalid UTF-8.
    contents = [
        *[(text or "").encode() for text in [*EDGE_CASE_TEXTS, "AÉZ@[İIΣ🙂Q\nЖK"]],
        b"A\xffB",
        b"A\xc3\x89\xc3Z",
    ]
    docs = spark.createDataFrame(list(enumerate(contents)), "doc_id int, text binary")
    lowercased_df = lower_ascii(docs).select("doc_id", F.col("text").cast("binary"))
    assert dict(lowercased_df.collect()) == {
        doc_id: content.lower() for doc_id, content in enumerate(contents)
    }
    assert "EvalPython" not in get_executed_plan(lowercased_df)


def test_unique_texts_are_not_shuffled(spark, configure):
    configure(LARGE_SCALE_CONF)
    rows = [(n, generate_prose(n % 98, 1000)) for n in range(100)]
    docs = materialize(documents(spark, rows))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: flag_exact_duplicates(docs).select("doc_id", "keep_id").collect()
    )
    assert 0 < shuffle_bytes < sum(len(text) for _, text in rows) / 8


@pytest.mark.parametrize(
    "hash_of", [content_hash, F.length], ids=["sound", "colliding"]
)
def test_omitting_text_column_preserves_duplicate_groups(spark, hash_of):
    flagged_df = flag_exact_duplicates(
        documents(spark, ROWS), hash_of=hash_of, with_text=False
    )
    assert flagged_df.columns == [
        "doc_id",
        "lang",
        "source",
        "keep_id",
        "group_size",
        "kept",
    ]
    expected = Counter(
        (doc_id, *group_fields) for doc_id, _, *group_fields in brute_force(min)
    )
    assert Counter(map(tuple, flagged_df.drop("lang", "source").collect())) == expected
