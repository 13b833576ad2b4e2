"""Tests for money, ratio and timestamp functions against Python's ``decimal`` and ``datetime`` arithmetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from voucherbook.functions.dates import hour_start, seconds_between
from voucherbook.functions.money import money_sum, money_sum_or_zero
from voucherbook.functions.ratios import (
    count_rate,
    money_rate,
    ratio_or_null,
    ratio_or_zero,
)


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_ratios_round_half_up_at_and_near_midpoints(spark):
    rng, pairs = random.Random(7), []
    for _ in range(500):
        multiplier = rng.randrange(1, 10 ** rng.randint(1, 9))
        midpoint = rng.choice([1, -1]) * (2 * rng.randrange(10**6) + 1) * multiplier
        pairs += [
            (
                Decimal(midpoint + offset).scaleb(-2),
                Decimal(2 * 10**6 * multiplier).scaleb(-2),
            )
            for offset in (-1, 0, 1)
        ]
    ratios = [
        ratio_fn("a", "b") for ratio_fn in (ratio_or_null, money_rate, count_rate)
    ]
    rows = (
        spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
        .select("a", "b", *ratios)
        .collect()
    )
    with localcontext(prec=50):
        for a, b, *results in rows:
            assert results == [
                round_half_up(a / b, 6),
                round_half_up(round_half_up(a / b, 6), 4),
                round_half_up(a / b, 4),
            ]


def test_zero_and_null_denominators(spark):
    df = spark.sql("VALUES (1, 0), (NULL, 0), (1, NULL), (NULL, 1) AS t(a, b)")
    results = df.select(ratio_or_zero("a", "b"), ratio_or_null("a", "b")).collect()
    assert results == [(0, None), (0, None), (None, None), (None, None)]


def test_money_sums_are_exact_beyond_double_precision(spark):
    df = spark.range(3_000_001).selectExpr(
        "99999999.99 AS amount", "NULL::decimal(10,2) AS nothing"
    )
    sums = df.agg(
        money_sum("amount"), money_sum("nothing"), money_sum_or_zero("nothing")
    ).first()
    assert sums == (3_000_001 * Decimal("99999999.99"), None, 0)


def test_timestamp_functions_ignore_daylight_saving(spark):
    start_times = (
        datetime(2025, 3, 9),
        datetime(2025, 11, 2),
        datetime(1969, 12, 31, 22),
    )
    step = timedelta(minutes=37, microseconds=700_000)
    pairs = [(start, start + i * step) for start in start_times for i in range(8)]
    df = spark.createDataFrame(pairs, "start timestamp_ntz, end timestamp_ntz")
    assert df.select(hour_start("end"), seconds_between("start", "end")).collect() == [
        (
            end.replace(minute=0, second=0, microsecond=0),
            (end - start) // timedelta(seconds=1),
        )
        for start, end in pairs
    ]
