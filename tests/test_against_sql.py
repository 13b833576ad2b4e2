"""Tests for each query against its expected schema and DuckDB reference SQL, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from voucherbook.catalog import all_queries
from voucherbook.models.deal_choice import FEATURES
from voucherbook.sql_text import SQL_FILES, load_sql

QUERIES = all_queries()
RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)


def run(spark, name: str, data_dir: str):
    result = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == RESULT_TYPES[name]
    return result


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons in a thread pool, since a single query on small tables leaves most cores idle."""

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            run(spark, name, data_dirs[tables]), load_sql(name), data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_FILES])
def test_query_without_reference_sql_handles_empty_input(spark, data_dirs, name):
    # The choice model returns one row per feature even when the input is empty.
    expected = (
        [(feature, 0, None) for feature in FEATURES]
        if name == "deal_choice_model"
        else []
    )
    assert run(spark, name, data_dirs["empty"]).collect() == expected
