"""Distinct buyer counts and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.functions.dates import week_start
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import latest_pay_date, pay_date, cumulative_window


def buyer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for buyer cohorts, defined by the week and channel of the first order.

    Orders are pre-aggregated to one row per buyer and week, so very active buyers do not skew the window.
    """
    buyer_weeks = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", week_start(pay_date(orders)).alias("week"))
        .agg(
            F.min_by("channel", F.struct("pay_time", "order_id")).alias("channel"),
            money_sum_or_zero("user_pay").alias("paid"),
        )
    )
    buyer_window = cumulative_window(["user_id"], "week")
    cohort_keys = ["cohort_week", "first_channel"]
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        buyer_weeks.withColumns(
            {
                "cohort_week": F.first("week").over(buyer_window),
                "first_channel": F.first(folded("channel")).over(buyer_window),
            }
        )
        .groupBy(*cohort_keys, week_no.alias("week_no"))
        .agg(
            F.count("*").alias("active_buyers"),
            money_sum_or_zero("paid").alias("pay_gmv"),
        )
        # Every member is active in week 0, so that week's count is the size of the cohort.
        .withColumn(
            "cohort_buyers",
            F.max("active_buyers").over(Window.partitionBy(*cohort_keys)),
        )
        .select(
            *cohort_keys,
            "week_no",
            "cohort_buyers",
            "active_buyers",
            "pay_gmv",
            float_ratio("active_buyers", "cohort_buyers").alias("retention"),
        )
    )


def approx_rolling_buyers(
    orders: DataFrame, shop: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Count orders and approximate distinct buyers per district and date over a trailing window of ``days`` days.

    One HyperLogLog sketch is built per district and day, and each window merges its daily sketches.
    With ``2 ** 14`` registers the standard error is 0.8%.
    """
    buyer_orders = orders.filter(F.col("user_id").isNotNull())
    shop_districts = shop.select("shop_id", folded("district"))
    daily = (
        lookup(
            buyer_orders,
            shop_districts,
            ["shop_id"],
            spread_by=["order_id"],
            how="inner",
        )
        .groupBy("district", pay_date(orders).alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("user_id", precision).alias("buyers"),
        )
    )
    return (
        daily.withColumn(
            "counts_until",
            F.least(F.date_add("day", days - 1), latest_pay_date(orders)),
        )
        .withColumn("dt", F.explode(F.sequence("day", "counts_until")))
        .groupBy("district", "dt")
        .agg(
            F.sum("orders").alias("pay_orders_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_30d"),
        )
    )
