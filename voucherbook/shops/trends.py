"""Per-shop time series metrics. A day without orders counts as a day of zero sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import with_pushdown_barrier, total
from voucherbook.functions.money import to_cents, from_cents, money_sum_or_zero
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import (
    fill_missing_days,
    latest_pay_date,
    pay_date,
    series_window,
)


def _daily_sales_cents(orders: DataFrame) -> DataFrame:
    daily_sales = orders.groupBy("shop_id", pay_date(orders).alias("dt")).agg(
        total(to_cents("user_pay")).alias("paid"),
        total(to_cents("writeoff_gmv")).alias("redeemed"),
        total(to_cents("refund_amount")).alias("refunded"),
    )
    return fill_missing_days(daily_sales, ["shop_id"], latest_pay_date(orders))


def shop_calendar_trend(orders: DataFrame) -> DataFrame:
    """Compute each shop's average GMV and GMV-weighted rates over a rolling window of seven calendar days."""
    window_7d = series_window(["shop_id"]).rowsBetween(-6, Window.currentRow)
    paid_7d = F.sum("paid").over(window_7d)
    span_days = F.count("*").over(window_7d)
    return _daily_sales_cents(orders).select(
        "shop_id",
        "dt",
        from_cents("paid").alias("pay_gmv"),
        span_days.cast("int").alias("span_days"),
        float_ratio(paid_7d, 100 * span_days).alias("pay_gmv_avg7"),
        float_ratio(F.sum("redeemed").over(window_7d), paid_7d).alias(
            "writeoff_rate_7d"
        ),
        float_ratio(F.sum("refunded").over(window_7d), paid_7d).alias("refund_rate_7d"),
    )


def shop_gmv_anomalies(
    orders: DataFrame, baseline_days: int = 28, threshold: int = 3
) -> DataFrame:
    """Return days whose GMV is more than ``threshold`` median absolute deviations from the trailing median.

    Medians are robust to earlier spikes, which would make a test on mean and variance less sensitive.
    Working in quarter cents keeps both medians integers, so the comparison is exact.
    """

    def median(sorted_array_col: str) -> Column:
        return F.shiftright(
            F.col(sorted_array_col)[(baseline_days - 1) // 2]
            + F.col(sorted_array_col)[baseline_days // 2],
            1,
        )

    def from_quarter_cents(column: str) -> Column:
        return (
            (F.col(column).cast("decimal(19,0)") / 400)
            .cast("decimal(20,4)")
            .alias(column)
        )

    paid_quarter_cents = 4 * F.col("paid")
    baseline_window = series_window(["shop_id"]).rowsBetween(-baseline_days, -1)
    abs_deviations = F.sort_array(
        F.array(
            *[F.expr(f"abs(history[{day}] - baseline)") for day in range(baseline_days)]
        )
    )
    deviation = paid_quarter_cents - F.col("baseline")
    return (
        _daily_sales_cents(orders)
        .withColumn(
            "history",
            F.sort_array(F.collect_list(paid_quarter_cents).over(baseline_window)),
        )
        .filter(F.size("history") == baseline_days)
        .withColumn("baseline", median("history"))
        .withColumn("deviations", with_pushdown_barrier(abs_deviations))
        .withColumn("spread", median("deviations"))
        .filter(
            (F.col("spread") > 0) & (F.abs(deviation) > threshold * F.col("spread"))
        )
        .select(
            "shop_id",
            "dt",
            from_cents("paid").alias("pay_gmv"),
            from_quarter_cents("baseline"),
            from_quarter_cents("spread"),
            F.when(deviation > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def next_day_shop_review(
    shop: DataFrame, orders: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Compare the latest pay date with one day and one week earlier for every shop, even those with no sales."""
    review_date = latest_pay_date(orders)

    def is_on_day(timestamp_col: str, days_before: int = 0) -> Column:
        return F.to_date(timestamp_col) == F.date_sub("review_date", days_before)

    aggregations = {
        "pay_orders": F.count_if(is_on_day("pay_time")),
        "pay_gmv": money_sum_or_zero("user_pay", is_on_day("pay_time")),
        "previous_day_gmv": money_sum_or_zero("user_pay", is_on_day("pay_time", 1)),
        "previous_week_gmv": money_sum_or_zero("user_pay", is_on_day("pay_time", 7)),
        "redemptions": F.count_if(is_on_day("writeoff_time")),
        "refunds": F.count_if(is_on_day("refund_time")),
    }
    shop_sales = (
        orders.withColumn("review_date", review_date)
        .groupBy("shop_id")
        .agg(
            F.max(pay_date(orders)).alias("last_sale"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
    )
    shop_exposure = (
        traffic.filter(F.col("stat_date") == review_date)
        .groupBy("shop_id")
        .agg(F.sum("exposure").alias("exposure"))
    )
    return (
        shop.select("shop_id", review_date.alias("review_date"))
        .filter(F.col("review_date").isNotNull())
        .join(shop_sales, "shop_id", "left")
        .join(shop_exposure, "shop_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in (*aggregations, "exposure")}
        )
        .select(
            "shop_id",
            "review_date",
            *aggregations,
            "exposure",
            float_ratio("pay_gmv", "previous_week_gmv").alias("week_ratio"),
            F.datediff("review_date", "last_sale").alias("silent_days"),
        )
    )
