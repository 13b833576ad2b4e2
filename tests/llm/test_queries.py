"""Contract tests for all text queries: a stable schema and one output row per input row on edge-case data."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from voucherbook.llm.__main__ import QUERIES, main

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None, None, None),
    *[(9, generate_prose(0, 60), None, None)] * 2,
    (9, generate_prose(1, 6000)),
]
LEADING_COLUMNS = {
    "substring_dedup": "n_words bigint, n_removed bigint, kept_sha256 string",
    "exact_dedup": "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "bpe_round_trip": "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "token_counts": "n_tokens bigint, n_edits bigint, n_tokens_redacted bigint",
    "personal_data": "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "balanced_shards": "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "source_mix": "size bigint, source_size bigint, target double, taken bigint",
    "quality_scores": "text_score double, host_quality double, path_quality double, quality_score double, kept boolean",
    "near_dedup": "n_shingles bigint, component_id bigint, kept boolean",
    "quality_rules": (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean"
    ),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run all queries concurrently through the CLI entry point and return their futures by query name."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, ROWS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(9, 1), (3, 0)], "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )

    def run_query(name: str):
        main([name, "--data", str(corpus_dir), "--output", f"{corpus_dir}/{name}"])
        return spark.read.parquet(f"{corpus_dir}/{name}")

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in QUERIES}


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_schema_and_one_row_per_input_row(outputs, name):
    result = outputs[name].result()
    assert ", ".join(map(" ".join, result.dtypes)).startswith(
        f"doc_id bigint, {LEADING_COLUMNS[name]}"
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        row[0] for row in ROWS
    )
