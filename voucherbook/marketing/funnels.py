"""Conversion funnels that keep both traffic without orders and orders without traffic.

The two fact tables are unioned and aggregated rather than joined, which avoids join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, total
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.outcomes import writeoff_count
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import recent_orders, filter_trailing_days
from voucherbook.sources.schemas import CREATOR_LEVEL_RANGE, TRAFFIC_COUNTS

UNKNOWN_LEVEL = 0


def _stage_aggregates() -> list[Column]:
    return [
        *[total(name).alias(name) for name in TRAFFIC_COUNTS],
        F.count("user_pay").alias("pay_orders"),
    ]


def _gmv_aggregates() -> list[Column]:
    return [
        money_sum_or_zero("user_pay").alias("pay_gmv"),
        money_sum_or_zero("writeoff_gmv").alias("writeoff_gmv"),
    ]


def _conversion_rates() -> dict[str, Column]:
    return {
        "ctr": float_ratio("clicks", "exposure"),
        "order_per_detail": float_ratio("pay_orders", "detail_views"),
    }


def shop_channel_funnel(
    traffic: DataFrame, orders: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the exposure-to-redemption funnel per shop and channel, up to the latest traffic date."""
    paid_orders = recent_orders(orders, days, calendar=traffic.select("stat_date"))
    return (
        filter_trailing_days(traffic, "stat_date", days)
        .unionByName(paid_orders, allowMissingColumns=True)
        .groupBy("shop_id", folded("channel"))
        .agg(*_stage_aggregates(), writeoff_count(), *_gmv_aggregates())
        .withColumns(
            {
                **_conversion_rates(),
                "writeoff_per_order": float_ratio("writeoff_orders", "pay_orders"),
                "writeoff_gmv_per_mille": float_ratio(
                    1000 * F.col("writeoff_gmv"), "exposure"
                ),
            }
        )
    )


def creator_level_performance(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the funnel for creator posts per channel and creator level. Invalid levels map to level 0."""
    level = F.col("creator_level")
    valid_level = (
        F.when(level.between(*CREATOR_LEVEL_RANGE), level)
        .otherwise(UNKNOWN_LEVEL)
        .cast("tinyint")
    )
    return (
        traffic.drop("shop_id")
        .unionByName(orders, allowMissingColumns=True)
        .filter(folded("account_type") == "koc_creator")
        .groupBy(folded("channel"), valid_level.alias("creator_level"))
        .agg(
            *_stage_aggregates(),
            F.count_distinct("shop_id").alias("shop_cnt"),
            *_gmv_aggregates(),
        )
        .withColumns(
            {
                **_conversion_rates(),
                "writeoff_rate": float_ratio("writeoff_gmv", "pay_gmv"),
            }
        )
    )
