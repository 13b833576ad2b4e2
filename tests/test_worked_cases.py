"""Tests for shop, fulfilment, settlement and marketing queries, using small hand-calculated datasets."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import collect_as_strings, write_tables
from voucherbook.catalog import all_queries

AGREEMENT = {
    "has_agreement": 1,
    "agreement_target": 150,
    "agreement_rebate_rate": "0.2",
}


def day(day_number: int) -> str:
    """Return the ISO date for a day number, where day 1 is Wednesday, 1 January 2025."""
    return str(date(2024, 12, 31) + timedelta(days=day_number))


def order(
    shop: int,
    paid: int,
    amount: int = 100,
    redeemed: int | None = None,
    refunded: int | None = None,
    **overrides,
):
    """Build an order row that is paid, and optionally redeemed or refunded in full, at noon on the given days."""
    row = {"shop_id": shop, "pay_time": f"{day(paid)} 12:00", "user_pay": amount}
    if redeemed is not None:
        row |= {
            "writeoff_status": 1,
            "writeoff_time": f"{day(redeemed)} 12:00",
            "writeoff_gmv": amount,
        }
    if refunded is not None:
        row |= {
            "refund_status": 1,
            "refund_time": f"{day(refunded)} 12:00",
            "refund_amount": amount,
        }
    return row | overrides


def make_quadrant_orders(paid: int) -> list[dict]:
    """Build orders that place shops 1 to 4 in quadrants 1 to 4, respectively."""
    return [
        order(1, paid, 400, paid),
        order(2, paid, 300),
        order(3, paid, 200, paid),
        order(4, paid, 100),
    ]


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns the selected columns as sorted strings."""

    def run_query(
        query_name: str,
        orders: list[dict],
        columns: str,
        predicate: str = "true",
        **tables,
    ) -> list[str]:
        df = all_queries()[query_name](
            spark, write_tables(tmp_path, voucher_order=orders, **tables)
        ).filter(predicate)
        select_exprs = [
            f"round({name}, 4) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        ]
        rows = collect_as_strings(df.selectExpr(*select_exprs), *columns.split())
        return sorted(" ".join(value or "-" for value in row) for row in rows)

    return run_query


def test_rolling_quadrant_excludes_shop_after_30_inactive_days_until_next_order(ask):
    orders = [order(1, 1, 100, 1), order(1, 33, 40), order(2, 20, 60)]
    gap_filter = f"shop_id = 1 AND dt >= '{day(29)}'"
    assert ask(
        "rolling_shop_quadrant",
        orders,
        "dt pay_gmv_30d pay_gmv_median quadrant",
        gap_filter,
    ) == [
        "2025-01-29 100.00 80.000 1",
        "2025-01-30 100.00 80.000 1",
        "2025-02-02 40.00 50.000 3",
    ]


def test_alert_streak_ends_when_shop_is_outsold_and_restarts(ask):
    orders = [
        order(1, 1, 300),
        order(2, 1, 100, 1),
        order(2, 3, 500, 3),
        order(1, 4, 700, 4),
        order(2, 5, 1, 5),
    ]
    columns = "shop_id start_date streak_days lowest_rate is_ongoing"
    assert ask("fulfillment_alert_streaks", orders, columns) == [
        "1 2025-01-01 2 0.000000 false",
        "1 2025-01-04 2 0.700000 true",
    ]


def test_quadrant_migration_includes_new_and_churned_shops(ask):
    orders = [
        order(9, 0),
        *make_quadrant_orders(30),
        order(2, 31, 500, 31),
        order(5, 60, 50),
    ]
    assert ask(
        "quadrant_migration",
        orders,
        "previous_quadrant current_quadrant previous_gmv current_gmv",
    ) == [
        "0 4 0.00 50.00",
        "1 0 400.00 0.00",
        "2 1 300.00 500.00",
        "3 0 200.00 0.00",
        "4 0 100.00 0.00",
    ]


def test_subsidy_by_quadrant_reports_unredeemed_subsidy(ask):
    orders = [
        row | {"quantity": 2, "platform_subsidy": subsidy}
        for row, subsidy in zip(make_quadrant_orders(1), (10, 30, 0, None))
    ]
    assert ask(
        "subsidy_by_quadrant",
        orders,
        "quadrant list_value unredeemed_subsidy writeoff_per_subsidy",
    ) == [
        "1 300.00 0.00 40.0",
        "2 300.00 30.00 0.0",
        "3 300.00 0.00 -",
        "4 300.00 0.00 -",
    ]


def test_redemption_delays_are_bucketed_by_calendar_day(ask):
    overnight_order = order(
        1, 1, pay_time="2025-01-01 23:59", writeoff_time="2025-01-02 00:01"
    )
    orders = [
        overnight_order,
        order(1, 1, refunded=2),
        *[order(1, 1, redeemed=1 + n) for n in (-1, 0, 3, 4, 7, 8, 15, 16)],
    ]
    assert ask(
        "writeoff_delay_distribution", orders, "delay_band order_share refund_orders"
    ) == [
        "0 0.1 0",
        "1-3 0.2 0",
        "16+ 0.1 0",
        "4-7 0.2 0",
        "8-15 0.2 0",
        "negative 0.1 0",
        "none 0.1 1",
    ]


def test_cohort_curve_counts_orders_only_up_to_their_current_age(ask):
    orders = [
        order(1, 1, redeemed=2),
        order(1, 2, redeemed=9, refunded=2),
        order(1, 3),
        order(1, 3, redeemed=1),
    ]
    columns = "pay_week age_days observed_orders redeemed_share refunded_orders"
    assert ask("redemption_cohort_curve", orders, columns) == [
        "2024-12-30 0 4 0.25 1",
        "2024-12-30 1 2 0.5 1",
        "2024-12-30 2 1 1.0 0",
    ]


def test_backlog_closes_order_at_first_outcome_but_not_before_payment(ask):
    orders = [
        order(1, 1, 10, redeemed=4, refunded=3),
        order(1, 1, 20),
        order(1, 4, 40, redeemed=2),
    ]
    assert ask(
        "open_voucher_backlog",
        orders,
        "dt opened_orders closed_orders open_orders open_gmv",
    ) == [
        "2025-01-01 2 0 2 30.00",
        "2025-01-02 0 0 2 30.00",
        "2025-01-03 0 1 1 20.00",
        "2025-01-04 1 1 1 20.00",
    ]


def test_t7_rate_counts_only_unredeemed_refunds_within_seven_days(ask):
    t7_orders = [order(1, 1, 10, refunded=8), order(1, 1, 20, redeemed=3, refunded=2)]
    other_orders = [
        order(1, 1, 30, refunded=9),
        order(1, 1, 40, redeemed=2, refunded=2),
        order(1, 2),
        order(1, 8),
    ]
    assert ask(
        "t7_unredeemed_refund_rate",
        t7_orders + other_orders,
        "dt t7_order_rate t7_amount_rate is_mature",
    ) == [
        "2025-01-01 0.5 0.3 true",
        "2025-01-02 0.0 0.0 false",
        "2025-01-08 0.0 0.0 false",
    ]


def test_refund_reasons_are_normalised_and_ranked_per_stage(ask):
    orders = [
        order(1, 1, refunded=2, refund_reason=reason)
        for reason in (" Too  FAR ", "too far", None, " ", "closed")
    ]
    orders += [
        order(1, 1, redeemed=1, refunded=2, refund_reason="cold"),
        order(1, 1, refund_reason="not refunded"),
    ]
    assert ask(
        "refund_reason_breakdown", orders, "refund_stage reason order_share reason_rank"
    ) == [
        "after_writeoff cold 1.0 1",
        "before_writeoff closed 0.2 3",
        "before_writeoff too far 0.4 1",
        "before_writeoff unknown 0.4 1",
    ]


def test_refund_ring_edges_require_at_least_three_refunds(ask):
    refund_counts = Counter({(7, 5): 3, (7, 6): 3, (5, 6): 4, (5, 7): 2, (6, 7): 3})
    orders = [
        order(shop, 1, 10, refunded=1, user_id=user)
        for user, shop in refund_counts.elements()
    ]
    assert ask(
        "refund_rings",
        orders,
        "member_type member_id ring_id ring_users ring_refund_amount",
    ) == [
        "shop 5 5 2 100.00",
        "shop 6 5 2 100.00",
        "shop 7 7 1 30.00",
        "user 5 5 2 100.00",
        "user 6 7 1 30.00",
        "user 7 5 2 100.00",
    ]


def test_traffic_is_limited_when_backlog_exceeds_seven_days(ask):
    orders = [
        *[order(1, 1)] * 8,
        order(1, 1, redeemed=1),
        order(1, 1, redeemed=2),
        order(1, 1, refunded=2),
    ]
    orders += [
        *[order(2, 1)] * 14,
        *[order(2, 1, redeemed=2)] * 2,
        order(3, 2, redeemed=2),
        order(4, 2, redeemed=2),
    ]
    assert ask(
        "traffic_limit_list",
        orders,
        "shop_id open_orders daily_capacity backlog_days action",
    ) == [
        "1 8 1 8.0 limit_traffic",
        "2 14 2 7.0 inspect",
    ]


def test_recoverable_refunds_are_the_excess_over_shop_search_refund_rate(ask):
    # Search refund rates are 10% for shop 1 and 0% for shop 2. Shop 3 has no search sales and uses the platform's 5%.
    search_orders = [
        order(1, 1, 90),
        order(1, 1, 10, refunded=2),
        order(2, 1, 100),
        order(2, 8, 999, refunded=8),
    ]
    live_orders = [
        order(1, 1, 140),
        order(1, 1, 60, refunded=2),
        order(3, 1, 100, refunded=2),
    ]
    orders = search_orders + [row | {"channel": "live"} for row in live_orders]
    assert ask(
        "recoverable_refunds",
        orders,
        "channel benchmark_refund_amount recoverable_gmv recoverable_fees",
    ) == [
        "live 25.0 135.0 4.185",
        "search 10.0 0.0 0.0",
    ]


def test_next_day_review_includes_active_inactive_and_never_active_shops(ask):
    orders = [
        order(1, 10, 30),
        order(1, 9, 20, refunded=10),
        order(1, 3, 60, redeemed=10),
        order(2, 6),
    ]
    columns = "shop_id pay_gmv previous_day_gmv week_ratio redemptions refunds exposure silent_days"
    traffic = [{"exposure": 7}, {"stat_date": day(9), "exposure": 100}]
    assert ask(
        "next_day_shop_review", orders, columns, shop=[{}] * 3, traffic_daily=traffic
    ) == [
        "1 30.00 20.00 0.5 1 1 7 0",
        "2 0.00 0.00 - 0 0 0 4",
        "3 0.00 0.00 - 0 0 0 -",
    ]


def test_calendar_trend_includes_zero_sales_days_in_seven_day_window(ask):
    orders = [order(1, 1, 140, redeemed=1), order(1, 7, 70), order(2, 14)]
    date_filter = "shop_id = 1 AND day(dt) IN (2, 7, 8, 14)"
    assert ask(
        "shop_calendar_trend",
        orders,
        "dt span_days pay_gmv_avg7 writeoff_rate_7d",
        date_filter,
    ) == [
        "2025-01-02 2 70.0 1.0",
        "2025-01-07 7 30.0 0.6667",
        "2025-01-08 7 10.0 0.0",
        "2025-01-14 7 0.0 -",
    ]


def test_anomaly_is_flagged_when_deviation_from_median_exceeds_three_times_spread(ask):
    history = [
        order(shop, n, 90 + 20 * (n % 2)) for shop in (1, 2, 3) for n in range(1, 29)
    ]
    orders = [*history, order(1, 29, 131), order(2, 29, 130)]
    assert ask(
        "shop_gmv_anomalies", orders, "shop_id dt baseline spread direction"
    ) == [
        "1 2025-01-29 100.0000 10.0000 spike",
        "3 2025-01-29 100.0000 10.0000 drop",
    ]


def test_agreement_candidates_are_independent_shops_with_high_redemption_rate(ask):
    shops = [{}, {"district": "NORTH "}, {}, {"is_chain": 1}, {"has_agreement": 1}, {}]
    orders = [
        *[
            order(n, 1, amount, 1)
            for n, amount in enumerate((300, 300, 100, 50, 50), 1)
        ],
        order(6, 1, 900),
    ]
    assert ask(
        "agreement_candidates",
        orders,
        "shop_id district quadrant district_rank",
        shop=shops,
    ) == [
        "1 north 1 1",
        "2 north 1 1",
        "3 north 3 3",
    ]


def test_peer_benchmark_excludes_shop_from_its_own_peer_group(ask):
    orders = [order(1, 1, 100, 1), order(2, 1, 100), order(3, 1, 300, 1), order(4, 1)]
    columns = "shop_id peer_cnt gmv_percentile peer_writeoff_rate"
    shops = [{}, {}, {}, {"biz_type": "tea"}]
    assert ask("shop_peer_benchmark", orders, columns, shop=shops) == [
        "1 2 0.0 0.75",
        "2 2 0.0 1.0",
        "3 2 1.0 0.5",
        "4 0 - -",
    ]


def test_top_skus_break_ties_by_id_and_report_share_of_total_shop_gmv(ask):
    gmv_by_sku = {9: 40, 2: 20, 1: 20, 3: 20}
    orders = [
        order(1, 1, 999, sku_id=3),
        *[order(1, 31, amount, sku_id=sku) for sku, amount in gmv_by_sku.items()],
    ]
    assert ask(
        "top_skus_per_shop", orders, "sku_rank sku_id sku_name shop_share", sku=[{}, {}]
    ) == [
        "1 9 - 0.4",
        "2 1 deal 0.2",
        "3 2 deal 0.2",
    ]


def test_subtotals_count_distinct_buyers_and_shops(ask):
    orders = [
        order(1, 1, user_id=1),
        order(1, 1, user_id=1, channel="live"),
        order(2, 1, user_id=1),
        order(2, 1),
    ]
    orders += [order(2, 1, user_id=2), order(9, 1, user_id=3)]
    columns = "district channel pay_orders shop_cnt buyer_cnt"
    shops = [{}, {"district": "south"}]
    assert ask(
        "district_cuisine_totals", orders, columns, "biz_type IS NULL", shop=shops
    ) == [
        "- - 5 2 2",
        "- live 1 1 1",
        "- search 4 2 2",
        "north - 2 1 1",
        "north live 1 1 1",
        "north search 1 1 1",
        "south - 3 1 2",
        "south search 3 1 2",
    ]


def test_growth_is_attributed_to_changed_factors(ask):
    # Exposure and order value double while conversion and redemption are unchanged, so each gets half the 300 increase.
    orders = [order(1, 30, 100, 30), *[order(1, 60, 200, 60)] * 2, order(2, 60, 50, 60)]
    traffic = [
        {"stat_date": day(1), "exposure": 10},
        {"stat_date": day(31), "exposure": 20},
    ]
    columns = (
        "shop_id exposure_effect conversion_effect order_value_effect redemption_effect"
    )
    assert ask("shop_growth_breakdown", orders, columns, traffic_daily=traffic) == [
        "1 150.0 0.0 150.0 0.0",
        "2 - - - -",
    ]


def test_rebate_includes_excess_gmv_on_day_target_is_reached(ask):
    orders = [*[order(1, n, 100, n) for n in (1, 2, 3)], order(2, 1, 100, 1)]
    shops = [AGREEMENT, AGREEMENT, AGREEMENT, AGREEMENT | {"agreement_target": 0}]
    columns = "shop_id reached_date gmv_at_reach rebate_amount remaining_gmv"
    assert ask("agreement_rebate", orders, columns, shop=shops) == [
        "1 2025-01-02 200.00 1.00 0.00",
        "2 - - 0.00 50.00",
        "3 - - 0.00 150.00",
    ]


def test_attainment_resets_each_quarter_and_uses_redemption_date(ask):
    orders = [order(1, 80, 75, redeemed) for redeemed in (90, 91, 95, 99)]
    columns = "quarter_start attainment reached_date"
    assert ask("agreement_quarter_attainment", orders, columns, shop=[AGREEMENT]) == [
        "2025-01-01 0.5 -",
        "2025-04-01 1.5 2025-04-05",
    ]


def test_settlement_posts_each_outcome_on_its_event_date(ask):
    orders = [order(1, 1, 100, redeemed=2, refunded=3), order(1, 1, 1, writeoff_gmv=1)]
    assert ask(
        "event_date_settlement",
        orders,
        "posting_date pay_gmv commission payment_fee settlement_amount",
    ) == [
        "2025-01-01 101.00 0.03 0.01 0.97",
        "2025-01-02 0.00 2.50 0.60 96.90",
        "2025-01-03 0.00 0.00 0.00 -100.00",
    ]


def test_monthly_statement_carries_debt_forward(ask):
    orders = [
        order(1, 1, 100, 1),
        order(1, 31, 150, refunded=31),
        order(1, 32, 100, 32),
        order(1, 60, 100, 60),
    ]
    columns = "month_start opening_debt settlement_amount payout closing_debt"
    assert ask("shop_monthly_statement", orders, columns) == [
        "2025-01-01 0.00 -53.10 96.90 150.00",
        "2025-02-01 150.00 96.90 0.00 53.10",
        "2025-03-01 53.10 96.90 43.80 0.00",
    ]


def test_shop_funnel_uses_last_30_traffic_days_and_keeps_unmatched_rows(ask):
    metrics = {"exposure": 1000, "clicks": 100, "detail_views": 10}
    traffic = [
        metrics | {"stat_date": day(1)},
        metrics | {"stat_date": day(31)},
        metrics | {"stat_date": day(2), "shop_id": 2},
    ]
    orders = [
        order(1, 1),
        order(1, 2, 80, 2),
        order(1, 31),
        order(1, 32),
        order(1, 5, channel="Live "),
    ]
    columns = (
        "shop_id channel ctr order_per_detail writeoff_per_order writeoff_gmv_per_mille"
    )
    assert ask("shop_channel_funnel", orders, columns, traffic_daily=traffic) == [
        "1 live - - 0.0 -",
        "1 search 0.1 0.2 0.5 80.0",
        "2 search 0.1 0.0 - 0.0",
    ]


def test_missing_or_out_of_range_creator_level_defaults_to_zero(ask):
    creator = {"account_type": "KOC_creator "}
    traffic = [
        creator | {"creator_level": 8, "exposure": 50, "clicks": 10, "detail_views": 4}
    ]
    orders = [
        order(1, 1, 100, 1, creator_level=8, **creator),
        order(1, 1, creator_level=8),
    ]
    orders += [order(1, 1, creator_level=9, **creator), order(2, 1, **creator)]
    columns = "creator_level shop_cnt ctr order_per_detail writeoff_rate"
    assert ask("creator_level_performance", orders, columns, traffic_daily=traffic) == [
        "0 2 - - 0.0",
        "8 1 0.2 0.25 1.0",
    ]


def test_buyer_cohort_is_determined_by_first_order(ask):
    orders = [
        order(1, 5, user_id=1, channel="live"),
        order(1, 5, user_id=1),
        *[order(1, 6, user_id=1)] * 2,
    ]
    orders += [
        order(1, 1, user_id=2, channel="live"),
        order(1, 6, user_id=3),
        order(1, 6),
    ]
    assert ask(
        "buyer_retention_cohorts",
        orders,
        "cohort_week first_channel week_no retention pay_gmv",
    ) == [
        "2024-12-30 live 0 1.0 300.00",
        "2024-12-30 live 1 0.5 200.00",
        "2025-01-06 search 0 1.0 100.00",
    ]


def test_promotion_lift_compares_orders_per_calendar_day(ask):
    orders = [
        *[order(1, 6, platform_subsidy=5)] * 3,
        order(1, 11),
        order(1, 7, sku_id=2),
        order(1, 8, sku_id=9),
    ]
    columns = "is_activity sale_days other_days sale_subsidy order_lift"
    assert ask("promotion_lift", orders, columns, sku=[{"is_activity_sku": 1}, {}]) == [
        "false 2 4 0.00 -",
        "true 2 4 15.00 6.0",
    ]


def test_coverage_counts_matched_unmatched_and_inverted_funnel_cells(ask):
    metrics = {"exposure": 9, "clicks": 3, "detail_views": 1}
    traffic = [
        metrics,
        metrics | {"channel": "SEARCH "},
        metrics | {"shop_id": 2},
        metrics | {"shop_id": 3, "clicks": 10},
    ]
    orders = [*[order(1, 10)] * 2, *[order(2, 10)] * 2, order(4, 10, 25)]
    columns = (
        "matched_cells traffic_only_cells order_only_cells uncovered_gmv inverted_cells"
    )
    assert ask("traffic_order_coverage", orders, columns, traffic_daily=traffic) == [
        "2 1 1 25.00 2"
    ]


def test_trial_readout_compares_all_offers_in_each_arm_with_control(ask):
    amounts_by_arm = {
        "control": (0, 0, 30),
        "full": (0, 40, 40, 40),
        "half": (10,),
        "FULL": (99,),
    }
    offers = [
        {"arm": arm, "writeoff_gmv": amount}
        for arm, amounts in amounts_by_arm.items()
        for amount in amounts
    ]
    offers += [offers[2] | {"offer_id": 3}, {"arm": "half", "shop_id": None}]
    columns = "segment arm offers gain std_error split_chi2"
    assert ask(
        "subsidy_trial_readout", [order(1, 1)], columns, shop=[{}], subsidy_trial=offers
    ) == [
        "Q1 control 3 - - 1.75",
        "Q1 full 4 20.0 14.1421 1.75",
        "Q1 half 1 - - 1.75",
        "all control 3 - - 0.6667",
        "all full 4 20.0 14.1421 0.6667",
        "all half 2 -5.0 11.1803 0.6667",
        "untiered half 1 - - 2.0",
    ]
