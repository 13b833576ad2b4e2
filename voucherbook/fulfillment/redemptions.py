"""Redemption delay and backlog metrics. These use order timestamps and ignore the status flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, total
from voucherbook.functions.dates import days_between, seconds_between, week_start
from voucherbook.functions.money import to_cents, from_cents, money_sum_or_zero
from voucherbook.functions.outcomes import order_count
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import (
    fill_missing_days,
    latest_pay_date,
    pay_date,
    cumulative_window,
)

# Inclusive upper bound of each delay bucket, in calendar days.
DELAY_BUCKETS = {"negative": -1, "0": 0, "1-3": 3, "4-7": 7, "8-15": 15}


def writeoff_delay_distribution(orders: DataFrame) -> DataFrame:
    """Bucket each shop's orders by days until redemption, using ``none`` for unredeemed orders."""
    delay = days_between("pay_time", "writeoff_time")
    bucket = F.when(delay.isNull(), "none")
    for label, upper_bound in DELAY_BUCKETS.items():
        bucket = bucket.when(delay <= upper_bound, label)
    return (
        orders.groupBy("shop_id", bucket.otherwise("16+").alias("delay_band"))
        .agg(
            order_count(),
            money_sum_or_zero("user_pay").alias("pay_gmv"),
            F.count("refund_time").alias("refund_orders"),
        )
        .withColumn(
            "order_share",
            float_ratio(
                "pay_orders", F.sum("pay_orders").over(Window.partitionBy("shop_id"))
            ),
        )
    )


def approx_writeoff_delay_quantiles(
    orders: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 redemption delay in seconds, per shop and channel.

    The estimates use a mergeable sketch of bounded size, with a rank error of ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    delay = seconds_between("pay_time", "writeoff_time")
    return (
        orders.filter(F.col("writeoff_time") >= F.col("pay_time"))
        .groupBy("shop_id", folded("channel"))
        .agg(
            F.count("*").alias("writeoff_orders"),
            F.percentile_approx(
                delay, [percentile / 100 for percentile in percentiles], accuracy
            ).alias("quantiles"),
            F.max(delay).alias("max_seconds"),
        )
        .select(
            "shop_id",
            "channel",
            "writeoff_orders",
            *[
                F.col("quantiles")[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
            "max_seconds",
        )
    )


def redemption_cohort_curve(orders: DataFrame, max_age_days: int = 15) -> DataFrame:
    """Compute cumulative redemption and refund rates by order age in days, per pay week and channel.

    An order counts only at ages it has reached, so recent orders do not bias the rates downward.
    Orders are pre-aggregated by day and delay so that only the counts are exploded across ages.
    """

    def age_at_event(timestamp_col: str) -> Column:
        delay = days_between("pay_time", timestamp_col)
        return F.when(delay <= max_age_days, F.greatest(delay, F.lit(0)))

    def cumulative_count(age_col: str) -> Column:
        return total(F.when(F.col(age_col) <= F.col("age_days"), F.col("count")))

    order_counts = orders.groupBy(
        pay_date(orders).alias("dt"),
        folded("channel"),
        age_at_event("writeoff_time").alias("writeoff_age"),
        age_at_event("refund_time").alias("refund_age"),
    ).count()
    return (
        order_counts.withColumn(
            "oldest",
            F.least(F.datediff(latest_pay_date(orders), "dt"), F.lit(max_age_days)),
        )
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest")))
        .groupBy(week_start("dt").alias("pay_week"), "channel", "age_days")
        .agg(
            F.sum("count").alias("observed_orders"),
            cumulative_count("writeoff_age").alias("redeemed_orders"),
            cumulative_count("refund_age").alias("refunded_orders"),
        )
        .withColumn("redeemed_share", float_ratio("redeemed_orders", "observed_orders"))
        .withColumn("refunded_share", float_ratio("refunded_orders", "observed_orders"))
    )


def open_voucher_backlog(orders: DataFrame) -> DataFrame:
    """Compute the backlog of vouchers sold but not yet redeemed or refunded, per shop and calendar day.

    Each order emits one +1 delta and at most one -1 delta, regardless of how long it stays open.
    The backlog is the running sum of the daily deltas.
    """

    def make_delta(event_date: Column, sign: int) -> Column:
        return F.struct(event_date.alias("dt"), F.lit(sign).alias("direction"))

    first_outcome_time = F.least("writeoff_time", "refund_time")
    close_date = F.when(
        first_outcome_time.isNotNull(),
        F.to_date(F.greatest(first_outcome_time, F.col("pay_time"))),
    )
    deltas = F.array(make_delta(pay_date(orders), 1), make_delta(close_date, -1))
    direction = F.col("direction")
    daily_deltas = (
        orders.select("shop_id", to_cents("user_pay").alias("paid"), F.inline(deltas))
        .filter(F.col("dt").isNotNull())
        .groupBy("shop_id", "dt")
        .agg(
            F.count_if(direction > 0).alias("opened_orders"),
            F.count_if(direction < 0).alias("closed_orders"),
            F.sum(direction * F.col("paid")).alias("net_cents"),
        )
    )
    running_window = cumulative_window(["shop_id"])
    return fill_missing_days(daily_deltas, ["shop_id"], latest_pay_date(orders)).select(
        "shop_id",
        "dt",
        "opened_orders",
        "closed_orders",
        F.sum(F.col("opened_orders") - F.col("closed_orders"))
        .over(running_window)
        .alias("open_orders"),
        from_cents(F.sum("net_cents").over(running_window)).alias("open_gmv"),
    )
