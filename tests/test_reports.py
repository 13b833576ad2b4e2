"""Tests for the standard reports, using hand-calculated cases and cross-report invariants."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import sample_dir, table, collect_as_strings
from voucherbook.reports import (
    contribution,
    conversion,
    daily,
    queries,
    settlement,
    tiers,
)

REPORT_SORT_KEYS = {
    "shop_daily_gmv_quality": lambda row: (row.shop_id, row.dt),
    "channel_writeoff_rate": lambda row: (row.dt, row.channel),
    "channel_aov": lambda row: (row.dt, row.channel),
    "refund_rate_structure": lambda row: (row.dt, row.channel, row.refund_stage),
    "channel_shop_gmv_contribution": lambda row: (
        row.dt,
        row.channel,
        row.channel_rank,
        row.shop_id,
    ),
    "shop_fulfillment_quadrant": lambda row: (
        row.priority_rank,
        -(row.writeoff_rate_30d or 0),
    ),
    "q2_root_cause": lambda row: -row.pay_gmv_30d,
    "channel_funnel": lambda row: -row.pay_gmv_30d,
    "sku_pricing_activity_effect": lambda row: -row.pay_gmv_30d,
    "agreement_settlement": lambda row: -row.pay_gmv_30d,
    "chain_vs_single": lambda row: -row.pay_gmv_30d,
    "settlement_quality": lambda row: -row.settlement_amount_30d,
}


def shops(spark, count: int = 1):
    return table(spark, "shop", *[{}] * count)


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_report_is_sorted_across_partitions(spark, odd_dir, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sort_keys = [
        REPORT_SORT_KEYS[name](row)
        for row in getattr(queries, name)(spark, odd_dir).collect()
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


def test_moving_average_is_row_based_and_unweighted(spark):
    orders = table(
        spark,
        "voucher_order",
        {"pay_time": "2025-01-01 12:00", "user_pay": 10, "writeoff_gmv": 10},
        {"pay_time": "2025-01-20 12:00", "user_pay": 90, "writeoff_gmv": 0},
        {"pay_time": "2025-01-21 12:00", "user_pay": 0, "writeoff_gmv": 5},
    )
    report = daily.shop_daily_gmv_quality(orders, shops(spark), ma_rows=2)
    assert collect_as_strings(
        report, "pay_gmv_ma2", "writeoff_rate", "writeoff_rate_ma2"
    ) == [
        ("10.000000", "1.000000", "1.0000000000"),
        ("50.000000", "0.000000", "0.5000000000"),
        ("45.000000", "0.000000", "0.0000000000"),
    ]


def test_null_writeoff_status_is_grouped_separately(spark):
    orders = table(
        spark,
        "voucher_order",
        *[{"writeoff_status": status} for status in (0, None, 1)],
    )
    stages = collect_as_strings(daily.refund_rate_structure(orders), "refund_stage")
    assert stages == ["after_writeoff", "before_writeoff", "before_writeoff"]


def test_lagged_cumulative_share_differs_from_top_n_share(spark):
    orders = table(
        spark, "voucher_order", *[{"shop_id": n, "user_pay": n} for n in range(1, 13)]
    )
    report = contribution.channel_shop_gmv_contribution(orders, shops(spark, 12))
    assert collect_as_strings(report, "top10_channel_gmv_share") == [None] * 9 + [
        "0.153846",
        "0.294872",
        "0.423077",
    ]
    assert collect_as_strings(
        contribution.channel_top_n_share(orders), "top_n_share"
    ) == ["0.961538"]
    assert collect_as_strings(
        contribution.channel_top_n_share(orders, n=1), "top_n_share"
    ) == ["0.153846"]


def test_window_includes_start_and_end_dates(spark):
    gmv_by_date = {"2025-01-30": 1, "2025-01-31": 10, "2025-03-01": 100}
    ledger = table(
        spark,
        "shop_metric",
        *[{"stat_date": day, "pay_gmv": amount} for day, amount in gmv_by_date.items()],
    )
    assert collect_as_strings(settlement.shop_window_totals(ledger), "pay_gmv_30d") == [
        "110.00"
    ]
    assert collect_as_strings(
        settlement.shop_window_totals(ledger, end=F.lit(date(2025, 2, 28))),
        "pay_gmv_30d",
    ) == ["11.00"]


def test_rates_are_rounded_twice_and_null_without_sales(spark):
    ledger = table(
        spark,
        "shop_metric",
        {"pay_gmv": "31637.24", "payment_fee": "150.27"},
        {"shop_id": 2, "pay_gmv": 0},
    )
    assert collect_as_strings(
        settlement.settlement_quality(ledger, shops(spark, 2)), "fee_rate"
    ) == ["0.0048", None]


def test_attainment_skips_shops_without_a_target(spark):
    shop = table(
        spark,
        "shop",
        *[
            {"has_agreement": 1, "agreement_target": target}
            for target in (200, 0, None)
        ],
    )
    ledger = table(
        spark, "shop_metric", *[{"shop_id": n, "pay_gmv": 100} for n in (1, 2, 3)]
    )
    report = settlement.agreement_settlement(ledger, shop)
    assert collect_as_strings(report, "shop_cnt", "avg_target_attainment") == [
        ("3", "0.5000")
    ]


def test_quadrant_classifies_median_as_high_and_null_rate_as_low(spark):
    gmv_pairs = [(100, 90), (100, 50), (50, 35), (10, 1), (0, 0)]
    metrics = [
        {"shop_id": n, "pay_gmv": paid, "writeoff_gmv": redeemed}
        for n, (paid, redeemed) in enumerate(gmv_pairs, 1)
    ]
    report = tiers.shop_fulfillment_quadrant(
        table(spark, "shop_metric", *metrics), shops(spark, 5), labels="ABCD"
    )
    rows = report.collect()
    assert [(row.shop_id, row.quadrant, row.priority_rank) for row in rows] == [
        (1, "A", 1),
        (3, "A", 2),
        (2, "B", 3),
        (4, "D", 4),
        (5, "D", 5),
    ]
    assert (str(rows[0].pay_gmv_30d_median), str(rows[0].writeoff_rate_30d_median)) == (
        "50.000000",
        "0.6000",
    )


def test_redemption_delay_counts_calendar_days(spark):
    overnight_order = {
        "pay_time": "2025-01-10 23:59",
        "writeoff_time": "2025-01-11 00:01",
        "writeoff_gmv": 1,
    }
    orders = table(
        spark, "voucher_order", overnight_order, {}, {"shop_id": 2, "writeoff_gmv": 100}
    )
    report = tiers.q2_root_cause(orders, shops(spark, 2))
    assert collect_as_strings(
        report, "shop_id", "avg_writeoff_days", "unwriteoff_rate_orders"
    ) == [("1", "1.00", "0.5000")]


def test_funnel_keeps_traffic_without_orders_and_drops_orders_without_traffic(spark):
    traffic = table(
        spark, "traffic_daily", {"channel": "live", "exposure": 3, "clicks": 2}
    )
    report = conversion.channel_funnel(
        traffic, table(spark, "voucher_order", {"channel": "search"})
    )
    assert collect_as_strings(report, "channel", "ctr", "orders_30d", "aov") == [
        ("live", "0.6667", "0", None)
    ]


def test_price_bands_include_lower_bound(spark):
    sku = table(
        spark,
        "sku",
        *[{"deal_price": price} for price in ("19.99", 20, "49.99", 50, 100)],
    )
    bands = sku.select(conversion.price_band("deal_price", (20, 50, 100)).alias("band"))
    assert collect_as_strings(bands, "band") == [
        "<20",
        "20-49",
        "20-49",
        "50-99",
        ">=100",
    ]


def test_root_cause_report_covers_exactly_the_q2_shops(spark):
    data_dir = sample_dir("sf0.01")
    q2_shops = queries.shop_fulfillment_quadrant(spark, data_dir).filter(
        F.col("quadrant").startswith("Q2")
    )
    assert collect_as_strings(
        queries.q2_root_cause(spark, data_dir), "shop_id"
    ) == collect_as_strings(q2_shops, "shop_id")
