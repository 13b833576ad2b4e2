"""Tests for distributed operators against built-in window functions and pure Python equivalents."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from voucherbook.operators.components import connected_components
from voucherbook.operators.medians import exact_medians
from voucherbook.operators.ordered import (
    POSITION,
    RunningAggregate,
    running_last,
    with_row_number,
    with_dense_rank,
    with_rank,
    with_running_aggregates,
)


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def scores(spark):
    """Return scores with skewed group sizes, a null group key, and one value shared by about half of the rows."""
    rng = random.Random(1)
    teams = ["hot"] * 150 + [None] * 40 + ["pair"] * 2 + [f"solo{n}" for n in range(8)]
    rows = [
        (n, team, rng.choice([7, rng.randint(-20, 20)])) for n, team in enumerate(teams)
    ]
    return spark.createDataFrame(rows, "id int, team string, score int")


def test_row_numbers_are_consecutive_in_sort_order(scores):
    rows = sorted(
        with_row_number(scores, [F.desc("score"), "id"]).collect(),
        key=lambda row: (-row.score, row.id),
    )
    assert [row[POSITION] for row in rows] == list(range(1, 201))


@pytest.mark.parametrize("tasks", [1, 5, 21, 60])
def test_blockwise_rank_and_aggregates_match_window_functions(scores, configure, tasks):
    configure({"spark.sql.shuffle.partitions": str(tasks)})
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("score")),
        "trailing": RunningAggregate(F.sum, F.col("score"), lag=9),
        "previous_odd": running_last(F.col("id"), where=F.col("id") % 2 == 1, lag=1),
    }
    numbered_df = with_row_number(scores, ["team", F.desc("score"), "id"])
    ranked_df = with_rank(numbered_df, ["team"], F.col("score"), "rank", aggregates)

    team_window = Window.partitionBy("team").orderBy(F.desc("score"), "id")
    expected = scores.select(
        "id",
        F.rank().over(Window.partitionBy("team").orderBy(F.desc("score"))),
        F.sum("score").over(team_window),
        F.sum("score").over(team_window.rowsBetween(Window.unboundedPreceding, -9)),
        F.last(F.when(F.col("id") % 2 == 1, F.col("id")), True).over(
            team_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    actual = ranked_df.select("id", "rank", "total", "trailing", "previous_odd.value")
    assert_same_rows(actual.collect(), expected.collect())


def test_running_count_handles_gaps_in_row_numbers(scores):
    filtered_df = with_row_number(scores, ["team", "id"]).filter("score > 10")
    counts_df = with_running_aggregates(
        filtered_df, ["team"], {"n": RunningAggregate(F.sum, F.lit(1))}
    )
    expected = filtered_df.select(
        "id", F.row_number().over(Window.partitionBy("team").orderBy("id"))
    )
    assert_same_rows(counts_df.select("id", "n").collect(), expected.collect())


def test_skewed_group_is_distributed_evenly_across_partitions(scores):
    counts_df = with_running_aggregates(
        with_row_number(scores, ["team", "id"]),
        ["team"],
        {"n": RunningAggregate(F.sum, F.lit(1))},
    )
    partition_sizes = [
        row["count"]
        for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) <= 26


def test_dense_rank_has_no_gaps(scores):
    rows = with_dense_rank(
        scores, ["score"], [F.desc("score")], "rank", ties=["id"]
    ).collect()
    distinct_scores = sorted({row.score for row in rows}, reverse=True)
    assert len(rows) == 200
    assert rows == sorted(rows, key=lambda row: (-row.score, row.id))
    assert all(row["rank"] == distinct_scores.index(row.score) + 1 for row in rows)


def test_medians_are_exact(spark):
    rng = random.Random(2)
    values_by_period = [
        ["5"],
        ["-3", "1000000"],
        ["0"] * 50 + ["1"] * 50,
        ["1.000001", "1.000002", None, None, None],
        [
            "99999999999999.000001",
            "99999999999999.000002",
            "99999999999999.000004",
            "-99999999999999",
        ],
        *[
            [f"{rng.gauss(0, 10 ** rng.randint(-4, 6)):.6f}" for _ in range(size)]
            for size in (3, 40, 201)
        ],
    ]
    rows = [
        (period, text and Decimal(text))
        for period, values in enumerate(values_by_period)
        for text in values
    ]
    df = spark.createDataFrame(rows, "period int, x decimal(20,6)")

    def expected_median(*periods: int) -> Decimal:
        return statistics.median(
            x for period, x in rows if x is not None and period in periods
        )

    assert dict(exact_medians(df, ["x"], "period").collect()) == {
        n: expected_median(n) for n in range(len(values_by_period))
    }
    assert exact_medians(df, ["x"]).first().x_median == expected_median(
        *range(len(values_by_period))
    )
    assert exact_medians(df.filter("x IS NULL"), ["x"]).first().x_median is None


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:399]
    isolated_node = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star] * 2,
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated_node, isolated_node),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect(),
        expected,
    )
