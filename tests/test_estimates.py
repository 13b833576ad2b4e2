"""Tests for sketch-based approximations and sampling against exact results."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import run_sql, table
from voucherbook.fulfillment import queries as fulfillment
from voucherbook.marketing import buyers, deals
from voucherbook.marketing import queries as marketing
from voucherbook.quality.audits import order_audit_sample
from voucherbook.sources.tables import read_table
from voucherbook.sql_text import expand_sql


def run_sql_by_key(sql: str, data_dir: str, num_key_columns: int) -> dict[tuple, tuple]:
    _, rows = run_sql(expand_sql(sql), data_dir)
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_rolling_buyers_are_within_five_percent(spark, data_dir):
    exact = run_sql_by_key(
        """SELECT lower(rtrim(district, ' ')), dt, count(*), count(DISTINCT user_id)
           FROM (SELECT *, pay_time::DATE + unnest(range(30))::INT AS dt FROM voucher_order) JOIN shop USING (shop_id)
           WHERE user_id IS NOT NULL AND dt <= (SELECT max(pay_time) FROM voucher_order) GROUP BY ALL""",
        data_dir,
        2,
    )
    rows = marketing.approx_rolling_buyers(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        order_count, buyer_count = exact[row[:2]]
        assert row.pay_orders_30d == order_count
        assert abs(row.buyers_30d - buyer_count) <= max(2, 0.05 * buyer_count)


def test_rolling_buyers_stay_accurate_at_high_cardinality(spark):
    pay_time = "timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 3)) AS pay_time"
    orders = spark.range(600_000).selectExpr(
        "id AS order_id", "1L AS shop_id", "id div 2 AS user_id", pay_time
    )
    estimates = (
        buyers.approx_rolling_buyers(orders, table(spark, "shop", {}))
        .orderBy("dt")
        .collect()
    )
    assert [round(row.buyers_30d / 100_000, 1) for row in estimates] == [2.0, 3.0, 3.0]


def test_delay_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = run_sql_by_key(
        """SELECT shop_id, lower(rtrim(channel, ' ')), list((epoch_us(writeoff_time) - epoch_us(pay_time)) // 1000000)
           FROM voucher_order WHERE writeoff_time >= pay_time GROUP BY ALL""",
        data_dir,
        2,
    )
    rows = fulfillment.approx_writeoff_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        (delays,) = exact[row[:2]]
        assert (row.writeoff_orders, row.max_seconds) == (len(delays), max(delays))
        assert row.p50_seconds <= row.p90_seconds <= row.p99_seconds
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in delays
            assert 100 * sum(delay <= estimate for delay in delays) >= (
                percentile - 1
            ) * len(delays)
            assert 100 * sum(delay < estimate for delay in delays) <= (
                percentile + 1
            ) * len(delays)


def test_sku_quadrant_thresholds_approximate_medians(spark, data_dir):
    exact = run_sql_by_key(
        """SELECT sku_id, sum(user_pay) AS paid,
                  round(decimal_division(coalesce(sum(writeoff_gmv), 0)::DECIMAL(20, 2), nullif(paid, 0), 18), 6)
           FROM ${recent_orders} GROUP BY sku_id HAVING paid > 0""",
        data_dir,
        1,
    )
    rows = marketing.approx_sku_quadrant(spark, data_dir).collect()
    assert {row[:1]: row[1:3] for row in rows} == exact
    (thresholds,) = {(row.gmv_threshold, row.rate_threshold) for row in rows}
    for values, threshold in zip(zip(*exact.values()), thresholds):
        assert min(
            sum(x <= threshold for x in values), sum(x >= threshold for x in values)
        ) >= 0.49 * len(values)
    for row in rows:
        assert row.quadrant == 1 + 2 * (row.pay_gmv_30d < thresholds[0]) + (
            row.writeoff_rate_30d < thresholds[1]
        )


def assert_best_sellers(orders) -> None:
    exact = defaultdict(dict)
    for channel, sku_id, count in (
        orders.groupBy(F.lower(F.rtrim("channel")), "sku_id").count().collect()
    ):
        exact[channel][sku_id] = count
    estimates = {
        row[:2]: row for row in deals.approx_best_selling_skus(orders).collect()
    }
    assert estimates
    for channel, counts in exact.items():
        channel_total = sum(counts.values())
        for sku_id, count in counts.items():
            if row := estimates.get((channel, sku_id)):
                assert count >= 0.003 * channel_total
                assert abs(row.order_estimate - count) <= 0.001 * channel_total
                assert row.channel_orders == channel_total
            else:
                assert count < 0.005 * channel_total


def test_finds_all_best_sellers(spark, data_dir):
    assert_best_sellers(read_table(spark, data_dir, "voucher_order"))


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    # 40 SKUs are exactly at the frequency threshold and 80 are at half of it; each remaining order has a unique SKU.
    sku_expr = "CASE WHEN id % 200 < 40 THEN -1 - id % 200 WHEN id % 200 < 80 THEN -1000 - id % 400 ELSE id END"
    assert_best_sellers(
        spark.range(200_000).selectExpr("'live' AS channel", f"{sku_expr} AS sku_id")
    )


def test_audit_sample_is_unbiased_and_deterministic(spark, data_dir):
    strata = run_sql_by_key(
        "SELECT shop_id, lower(rtrim(channel, ' ')), list(order_id ORDER BY order_id) FROM voucher_order GROUP BY ALL",
        data_dir,
        2,
    )
    orders = read_table(spark, data_dir, "voucher_order")
    rows = order_audit_sample(orders).collect()
    samples_by_stratum = defaultdict(list)
    for row in rows:
        samples_by_stratum[row.shop_id, row.channel].append(row)

    relative_ranks = []
    for stratum, (order_ids,) in strata.items():
        sample = samples_by_stratum[stratum]
        assert (
            len({row.order_id for row in sample})
            == len(sample)
            == min(5, len(order_ids))
        )
        assert {(row.stratum_orders, row.weight) for row in sample} == {
            (len(order_ids), len(order_ids) / len(sample))
        }
        relative_ranks += [
            (order_ids.index(row.order_id) + 0.5) / len(order_ids) for row in sample
        ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )

    assert sorted(
        order_audit_sample(orders.repartition(5, "sku_id")).collect()
    ) == sorted(rows)
    assert sorted(order_audit_sample(orders, seed=1).collect()) != sorted(rows)


def test_budget_allocation_matches_water_filling_by_bisection(spark, data_dir):
    rows_by_district = defaultdict(list)
    for row in marketing.subsidy_budget_allocation(spark, data_dir).collect():
        rows_by_district[row.district].append(row)
    for rows in rows_by_district.values():
        low, high = 0.0, max(row.cap for row in rows)
        for _ in range(80):
            mid = (low + high) / 2
            within_budget = (
                sum(min(row.cap, row.redemptions * mid) for row in rows)
                <= rows[0].budget
            )
            low, high = (mid, high) if within_budget else (low, mid)
        for row in rows:
            assert math.isclose(
                row.allocation, min(row.cap, row.redemptions * low), abs_tol=1e-6
            )
