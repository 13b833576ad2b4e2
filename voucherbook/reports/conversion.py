"""Conversion reports: the traffic funnel by channel, and SKU performance by price and promotion."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName, as_column, folded, total
from voucherbook.functions.money import money_sum, money_sum_or_zero
from voucherbook.functions.ratios import count_rate, money_rate
from voucherbook.operators.periods import pay_date, recent_orders, filter_trailing_days
from voucherbook.sources.schemas import TRAFFIC_COUNTS


def channel_funnel(traffic: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate exposure, clicks, detail views and payments per channel and account type.

    The period ends at the latest traffic date. An order is included only if its channel and account
    type had traffic on its pay date, so that missing traffic data does not inflate conversion.
    """
    source_keys = [folded("channel"), folded("account_type")]
    daily_traffic = (
        filter_trailing_days(traffic, "stat_date", days)
        .groupBy("stat_date", *source_keys)
        .agg(*[F.sum(name).alias(name) for name in TRAFFIC_COUNTS])
    )
    daily_payments = (
        recent_orders(orders, days, calendar=traffic.select("stat_date"))
        .groupBy(pay_date(orders).alias("stat_date"), *source_keys)
        .agg(F.count("*").alias("orders"), money_sum_or_zero("user_pay").alias("paid"))
    )
    return (
        daily_traffic.join(
            daily_payments, ["stat_date", "channel", "account_type"], "left"
        )
        .groupBy("channel", "account_type")
        .agg(
            *[F.sum(name).alias(f"{name}_30d") for name in TRAFFIC_COUNTS],
            total("orders").alias("orders_30d"),
            money_sum_or_zero("paid").alias("pay_gmv_30d"),
        )
        .withColumns(
            {
                "ctr": count_rate("clicks_30d", "exposure_30d"),
                "detail_per_click": count_rate("detail_views_30d", "clicks_30d"),
                "order_per_detail": count_rate("orders_30d", "detail_views_30d"),
                "pay_gmv_per_detail": money_rate("pay_gmv_30d", "detail_views_30d"),
                "aov": money_rate("pay_gmv_30d", "orders_30d", places=2),
            }
        )
        .orderBy(F.desc("pay_gmv_30d"), "channel", "account_type")
    )


def price_band(price: ColumnOrName, edges: Sequence[int]) -> Column:
    """Bucket a price as e.g. ``<20``, ``20-49`` or ``>=100``; ``edges`` are ascending, inclusive lower bounds."""
    price = as_column(price)
    band = F.when(price < edges[0], f"<{edges[0]}")
    for lower, upper in pairwise(edges):
        band = band.when(price < upper, f"{lower}-{upper - 1}")
    return band.otherwise(f">={edges[-1]}")


def sku_pricing_activity_effect(
    orders: DataFrame,
    sku: DataFrame,
    days: int = 30,
    edges: Sequence[int] = (20, 50, 100),
) -> DataFrame:
    """Aggregate recent sales, redemption rate and refund rate by SKU catalogue price band and promotion flag."""
    amount_sums = [
        money_sum(name).alias(name)
        for name in ("user_pay", "writeoff_gmv", "refund_amount")
    ]
    return (
        recent_orders(orders, days)
        .groupBy("sku_id")
        .agg(F.count("*").alias("orders"), *amount_sums)
        .join(sku, "sku_id")
        .groupBy(
            price_band("deal_price", edges).alias("deal_price_band"), "is_activity_sku"
        )
        .agg(
            F.count("*").alias("sku_cnt"),
            F.sum("orders").alias("orders_30d"),
            money_sum("user_pay").alias("pay_gmv_30d"),
            money_rate(money_sum("writeoff_gmv"), money_sum("user_pay")).alias(
                "writeoff_rate_30d"
            ),
            money_rate(money_sum("refund_amount"), money_sum("user_pay")).alias(
                "refund_rate_amount_30d"
            ),
        )
        .orderBy(F.desc("pay_gmv_30d"), "deal_price_band", "is_activity_sku")
    )
