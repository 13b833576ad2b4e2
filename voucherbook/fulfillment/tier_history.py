"""Shop quadrant metrics computed directly from orders, for the latest period and historically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import total
from voucherbook.functions.money import to_cents, from_cents, money_sum_or_zero
from voucherbook.functions.outcomes import order_amount_sums
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import (
    fill_missing_days,
    latest_pay_date,
    pay_date,
    recent_orders,
    series_window,
    cumulative_window,
)
from voucherbook.reports.tiers import FULFILMENT_GAP, assign_shop_tiers

NO_SALES_TIER = 0


def rolling_shop_quadrant(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return the daily quadrant of each shop with sales in the trailing window of ``days`` days."""
    daily = orders.groupBy("shop_id", pay_date(orders).alias("dt")).agg(
        total(to_cents("user_pay")).alias("paid"),
        total(to_cents("writeoff_gmv")).alias("redeemed"),
    )
    # A shop stays in the ranking until its last sale leaves the rolling window.
    last_ranked_date = F.least(F.date_add("dt", days - 1), latest_pay_date(orders))
    # Each day adds its own amount and subtracts the one leaving the window. A row-based lag is
    # safe because a date gap can only follow a full window of zeros.
    deltas = {
        name: F.col(name) - F.lag(name, days, 0).over(series_window(["shop_id"]))
        for name in ("paid", "redeemed")
    }
    running_window = cumulative_window(["shop_id"])
    totals = (
        fill_missing_days(daily, ["shop_id"], last_ranked_date)
        .withColumns(deltas)
        .select(
            "dt",
            "shop_id",
            from_cents(F.sum("paid").over(running_window)).alias("pay_gmv_30d"),
            from_cents(F.sum("redeemed").over(running_window)).alias(
                "writeoff_gmv_30d"
            ),
        )
    )
    return assign_shop_tiers(totals, period="dt").select(
        "dt",
        "shop_id",
        "pay_gmv_30d",
        "writeoff_rate_30d",
        F.col("pay_gmv_30d_median").cast("decimal(19,3)").alias("pay_gmv_median"),
        F.col("writeoff_rate_30d_median")
        .cast("decimal(21,7)")
        .alias("writeoff_rate_median"),
        "quadrant",
    )


def fulfillment_alert_streaks(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return each streak of consecutive days on which a shop had high GMV and a low redemption rate."""
    alerts = rolling_shop_quadrant(orders, days).filter(
        F.col("quadrant") == FULFILMENT_GAP
    )
    # Gaps and islands: date minus row number is constant within a streak.
    streak_id = F.unix_date("dt") - F.row_number().over(series_window(["shop_id"]))
    return (
        alerts.withColumn("run", streak_id)
        .groupBy("shop_id", "run")
        .agg(
            F.min("dt").alias("start_date"),
            F.max("dt").alias("end_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.min("writeoff_rate_30d").alias("lowest_rate"),
        )
        .withColumn("is_ongoing", F.col("end_date") == latest_pay_date(orders))
        .drop("run")
    )


def quadrant_migration(orders: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate shops by previous and current quadrant; quadrant 0 means no sales in that period."""
    totals = (
        recent_orders(orders, 2 * days)
        .withColumn("is_current", pay_date(orders) > latest_pay_date(orders, days))
        .groupBy("is_current", "shop_id")
        .agg(*order_amount_sums("_30d"))
        .drop("refund_amount_30d")
    )
    is_current = F.col("is_current")
    return (
        assign_shop_tiers(totals, period="is_current")
        .groupBy("shop_id")
        .agg(
            F.max(
                F.when(~is_current, F.col("quadrant")).otherwise(NO_SALES_TIER)
            ).alias("previous_quadrant"),
            F.max(F.when(is_current, F.col("quadrant")).otherwise(NO_SALES_TIER)).alias(
                "current_quadrant"
            ),
            money_sum_or_zero("pay_gmv_30d", ~is_current).alias("previous_gmv"),
            money_sum_or_zero("pay_gmv_30d", is_current).alias("current_gmv"),
        )
        .groupBy("previous_quadrant", "current_quadrant")
        .agg(
            F.count("*").alias("shop_cnt"),
            money_sum_or_zero("previous_gmv").alias("previous_gmv"),
            money_sum_or_zero("current_gmv").alias("current_gmv"),
        )
    )


def subsidy_by_quadrant(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return each quadrant's waterfall from list value to redeemed GMV, and its unredeemed subsidy."""
    totals = (
        recent_orders(orders, days)
        .groupBy("shop_id")
        .agg(
            F.sum(F.col("original_price") * F.col("quantity")).alias("list_value"),
            F.sum(F.col("deal_price") * F.col("quantity")).alias("deal_value"),
            money_sum_or_zero("merchant_discount").alias("merchant_discount"),
            money_sum_or_zero("platform_subsidy").alias("platform_subsidy"),
            money_sum_or_zero(
                "platform_subsidy", F.col("writeoff_time").isNull()
            ).alias("unredeemed_subsidy"),
            money_sum_or_zero("user_pay").alias("pay_gmv_30d"),
            money_sum_or_zero("writeoff_gmv").alias("writeoff_gmv_30d"),
        )
    )
    return (
        assign_shop_tiers(totals)
        .groupBy("quadrant")
        .agg(
            F.count("*").alias("shop_cnt"),
            F.sum("list_value").cast("decimal(28,2)").alias("list_value"),
            F.sum("deal_value").cast("decimal(28,2)").alias("deal_value"),
            money_sum_or_zero("merchant_discount").alias("merchant_discount"),
            money_sum_or_zero("platform_subsidy").alias("platform_subsidy"),
            money_sum_or_zero("pay_gmv_30d").alias("pay_gmv"),
            money_sum_or_zero("writeoff_gmv_30d").alias("writeoff_gmv"),
            money_sum_or_zero("unredeemed_subsidy").alias("unredeemed_subsidy"),
        )
        .withColumn(
            "writeoff_per_subsidy", float_ratio("writeoff_gmv", "platform_subsidy")
        )
    )
