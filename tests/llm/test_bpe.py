"""Tests that chunked BPE encoding matches tiktoken on whole texts and round-trips through decoding."""

from __future__ import annotations

import random
import struct
from collections import Counter
from hashlib import sha256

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
from voucherbook.llm.bpe import decode, encode


def assert_round_trip(docs, rows, vocabulary, **encode_kwargs):
    result = decode(encode(docs, vocabulary, **encode_kwargs), vocabulary).collect()
    expected = [
        (n, tuple(plain_tiktoken().encode_ordinary(text or "")), (text or "").encode())
        for n, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in result
    ) == Counter(expected)


def test_query_digests_match_tiktoken(spark):
    def expected_row(doc_id, text):
        ids = plain_tiktoken().encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, sample_dir("sf0.01"))
    assert "to_bytes(to_ids(" in get_executed_plan(result)
    assert sorted(result.collect()) == sorted(
        expected_row(*item) for item in load_sample_texts("sf0.01").items()
    )


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(8, 8), (13, 9), (64, 16)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    rows = [(n, generate_boundary_text(rng, rng.randrange(120))) for n in range(400)]
    assert_round_trip(
        documents(spark, rows),
        rows,
        vocabulary,
        chunk_chars=chunk_chars,
        overlap=overlap,
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    long_text = generate_prose(0, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, long_text[5:]),
        (None, long_text),
    ]
    rows += [(21, "漢" * 100_000), (22, "again"), (22, "again")]
    assert_round_trip(
        with_conflicting_columns(documents(spark, rows)), rows, vocabulary
    )


def test_whitespace_run_exceeding_tiktoken_limit(spark, vocabulary):
    text = "a" + " " * 2_000_000 + "b"
    row = decode(encode(documents(spark, [(1, text)]), vocabulary), vocabulary).first()
    assert row.decoded == text.encode()
    assert [row.token_ids[0], row.token_ids[-1]] == plain_tiktoken().encode_ordinary(
        "a b"
    )


def test_invalid_utf8_partial_characters_and_empty_input(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        decode(encode(invalid_df, vocabulary), vocabulary).first().decoded
        == "a�b".encode()
    )

    lead_byte_token = plain_tiktoken().encode_single_token(b"\xe6")
    tokens_df = spark.createDataFrame(
        [([lead_byte_token],), ([],), (None,)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(tokens_df, vocabulary).collect()] == [
        b"\xe6",
        b"",
        None,
    ]
    assert encode(documents(spark, []), vocabulary).collect() == []
