"""Tests for pricing and order outcome fields, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date

from tests.support import table, collect_as_strings
from voucherbook.functions.dates import SaleCalendar
from voucherbook.pricing.lifecycle import lifecycle_corrections, order_lifecycle
from voucherbook.pricing.prices import (
    PRICED_AMOUNTS,
    price_orders,
    sku_subsidy_cap,
    tag_promotions,
)
from voucherbook.sources.tables import read_table

SALE_DAY = "2025-01-07 23:59"
OTHER_DAY = "2025-01-08 00:00"
PROMOTED_SKU = {
    "is_activity_sku": 1,
    "platform_subsidy_cap": 15,
    "merchant_discount_rate": "0.25",
}


def compute_prices(spark, sku_row: dict, *messages: dict) -> list[tuple]:
    priced_df = price_orders(
        table(spark, "order_intake", *messages), table(spark, "sku", sku_row)
    )
    return collect_as_strings(priced_df.orderBy("intake_id"), *PRICED_AMOUNTS)


def test_sale_days_fall_at_start_of_each_cycle(spark):
    days = [
        "2024-12-02",
        "2024-12-31",
        "2025-01-01",
        "2025-01-07",
        "2025-01-08",
        "2025-01-31",
    ]
    traffic = table(spark, "traffic_daily", *[{"stat_date": day} for day in days])

    def get_sale_days(*calendar):
        return collect_as_strings(
            tag_promotions(traffic, "stat_date", *calendar).filter("is_sale_day"),
            "stat_date",
        )

    assert get_sale_days() == ["2025-01-01", "2025-01-07", "2025-01-31"]
    assert get_sale_days(SaleCalendar(date(2024, 12, 31), every=7, length=1)) == [
        "2024-12-31",
        "2025-01-07",
    ]


def test_boost_days_depend_on_normalized_channel(spark):
    wednesday, thursday = "2025-01-01", "2025-01-02"
    channels = ("SHORT_video", "live ", "search")
    traffic_rows = [
        {"stat_date": day, "channel": channel}
        for day in (wednesday, thursday)
        for channel in channels
    ]
    boosted_df = tag_promotions(
        table(spark, "traffic_daily", *traffic_rows), "stat_date"
    ).filter("is_boost_day")
    assert collect_as_strings(boosted_df, "stat_date", "channel") == [
        (wednesday, "SHORT_video"),
        (thursday, "live "),
    ]


def test_subsidy_cap_rounds_half_away_from_zero(spark):
    sku = table(
        spark,
        "sku",
        {"original_price": "149.85", "platform_subsidy_cap": 10},
        {"original_price": "-0.05"},
    )
    assert collect_as_strings(
        sku_subsidy_cap(sku), "platform_subsidy_cap", "cap_excess"
    ) == [("14.99", "-4.99"), ("-0.01", None)]


def test_promoted_sku_gets_full_cap_on_sale_days_and_clamped_offer_otherwise(spark):
    offers = [(SALE_DAY, 4), (OTHER_DAY, 4), (OTHER_DAY, 99), (OTHER_DAY, -5)]
    assert compute_prices(
        spark,
        PROMOTED_SKU,
        *[{"pay_time": time, "offered_subsidy": offer} for time, offer in offers],
    ) == [
        ("25.00", "15.00", "60.00"),
        ("25.00", "4.00", "71.00"),
        ("25.00", "15.00", "60.00"),
        ("25.00", "0.00", "75.00"),
    ]


def test_user_pays_at_least_a_cent(spark):
    assert compute_prices(
        spark, PROMOTED_SKU | {"deal_price": 10}, {"pay_time": SALE_DAY}
    ) == [("2.50", "15.00", "0.01")]


def test_discount_is_rounded_per_unit(spark):
    sku_row = {"deal_price": "0.05", "merchant_discount_rate": "0.1"}
    ten_unit_amounts, null_quantity_amounts = compute_prices(
        spark, sku_row, {"quantity": 10}, {"quantity": None}
    )
    assert (ten_unit_amounts, null_quantity_amounts) == (
        ("0.10", "0.00", "0.40"),
        ("0.01", "0.00", "0.04"),
    )


def test_unpriceable_orders_are_retained_with_null_amounts(spark):
    invalid_messages = [
        {"quantity": 0},
        {"quantity": 2_000_000_000},
        {"pay_time": None},
        {"sku_id": 99},
    ]
    assert (
        compute_prices(spark, PROMOTED_SKU, *invalid_messages)
        == [(None, None, None)] * 4
    )


def test_lifecycle_correction_is_idempotent(spark, odd_dir):
    orders = read_table(spark, odd_dir, "voucher_order")
    corrected_df = order_lifecycle(orders)
    assert (corrected_df.dtypes, corrected_df.count()) == (
        orders.dtypes,
        orders.count(),
    )
    assert lifecycle_corrections(corrected_df).isEmpty()
