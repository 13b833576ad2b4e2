"""Tests for each pipeline stage, using injected bad records and edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_tiktoken,
    generate_prose,
    with_conflicting_columns,
)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    clean_rows = [(n, generate_prose(n, 100), "en", "abc"[n % 3]) for n in range(60)]
    # Inject low-quality texts, an exact duplicate and a near duplicate.
    bad_rows = [(100, generate_prose(100, 100).upper()), (101, "short"), (102, None)]
    bad_rows += [(103, clean_rows[2][1]), (104, clean_rows[5][1] + " end")]
    documents(spark, clean_rows + bad_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = run(spark, str(tmp_path)).collect()
    assert Counter(clean_rows[row.doc_id][3] for row in rows) == {
        "a": 10,
        "b": 20,
        "c": 30,
    }
    assert {row.doc_id for row in rows} >= {n for n in range(60) if n % 3}
    for row in rows:
        assert row.token_ids == plain_tiktoken().encode_ordinary(
            clean_rows[row.doc_id][1]
        )
        assert row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 9, 9, 10]),
        ("exact_dedup", [0, 2, 3, 4, 5, 6, 9, 10]),
        ("near_dedup", [0, 1, 2, 3, 4, 5, 6, None, 9, 10]),
        ("mix_sources", [3, 4, 5, 6, None, 9, 9] * 3 + [10]),
        ("bpe_encode", [0, 1, 2, 3, 4, 5, 6, None, 9, 9, 10]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, ids):
    text = generate_prose(0, 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (9, text),
        (9, text),
        (10, generate_prose(1, 20_000), None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = dict(STAGES)[name](spark, docs, "")
    assert name == STAGES[-1][0] or result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
