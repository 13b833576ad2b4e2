"""One-week forecasts of sales and redemptions.

Both forecasts use only data available at the end of the ``cutoff`` day. Any later rows populate
the ``actual`` columns for backtesting.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, total
from voucherbook.functions.dates import DEFAULT_SALE_CALENDAR, SaleCalendar
from voucherbook.functions.money import to_cents, from_cents
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import (
    fill_missing_days,
    filter_by_pay_date,
    pay_date,
    series_window,
)
from voucherbook.sources.schemas import ALLOWED_VALUES
from voucherbook.sources.scratch import materialize

DAYS_PER_WEEK = 7


def _calendar_factor(history: DataFrame, sale_calendar: SaleCalendar) -> Column:
    """Return the expected platform-wide sales for ``dt``, modelled as weekday effect x sale-day effect."""
    weekday = F.weekday("dt")
    on_sale = sale_calendar.is_sale_day("dt").cast("int")
    sales_totals = np.zeros((DAYS_PER_WEEK, 2))
    day_counts = np.zeros((DAYS_PER_WEEK, 2))
    # Safe to collect: at most 14 rows (7 weekdays x sale-day flag).
    for *index, amount, count in (
        history.groupBy(weekday, on_sale)
        .agg(F.sum("paid"), F.count_distinct("dt"))
        .collect()
    ):
        sales_totals[*index], day_counts[*index] = max(amount, 0), count

    def estimate_effect(observed: np.ndarray, exposure: np.ndarray) -> np.ndarray:
        has_data = (observed > 0) & (exposure > 0)
        fallback = (
            observed[has_data].sum() / exposure[has_data].sum()
            if has_data.any()
            else 1.0
        )
        return np.divide(
            observed, exposure, out=np.full(len(observed), fallback), where=has_data
        )

    sale_effects = np.ones(2)
    for _ in range(20):
        weekday_effects = estimate_effect(
            sales_totals.sum(axis=1), day_counts @ sale_effects
        )
        sale_effects = estimate_effect(
            sales_totals.sum(axis=0), weekday_effects @ day_counts
        )
    return (
        F.lit(weekday_effects.tolist())[weekday] * F.lit(sale_effects.tolist())[on_sale]
    )


def shop_gmv_forecast(
    orders: DataFrame,
    cutoff: date,
    half_life_days: float = 14,
    sale_calendar: SaleCalendar = DEFAULT_SALE_CALENDAR,
) -> DataFrame:
    """Forecast each shop's daily GMV for the seven days after ``cutoff``.

    The result includes a seasonal naive baseline: GMV on the same weekday one week earlier.

    Most shops have too few sales to estimate their own weekly seasonality, so it is fitted platform-wide.
    Only the level is fitted per shop, as its exponentially weighted sales relative to that seasonality.
    """
    daily_sales = materialize(
        filter_by_pay_date(orders, None, cutoff + timedelta(days=DAYS_PER_WEEK))
        .groupBy("shop_id", pay_date(orders).alias("dt"))
        .agg(total(to_cents("user_pay")).alias("paid"))
    )
    is_history = F.col("dt") <= F.lit(cutoff)
    seasonality = _calendar_factor(daily_sales.filter(is_history), sale_calendar)
    weight = F.when(
        is_history, F.pow(0.5, F.datediff(F.lit(cutoff), "dt") / half_life_days)
    )
    window = Window.partitionBy("shop_id")
    return (
        fill_missing_days(
            daily_sales, ["shop_id"], F.date_add(F.lit(cutoff), DAYS_PER_WEEK)
        )
        .withColumns(
            {
                "has_history": F.bool_or(is_history).over(window),
                "level": float_ratio(
                    F.sum(weight * F.col("paid")).over(window),
                    F.sum(weight * seasonality).over(window),
                ),
                "week_before": F.lag("paid", DAYS_PER_WEEK, 0).over(
                    series_window(["shop_id"])
                ),
            }
        )
        .filter(F.col("has_history") & ~is_history)
        .select(
            "shop_id",
            "dt",
            from_cents("paid").alias("actual_gmv"),
            from_cents("week_before").alias("naive_gmv"),
            F.greatest(F.col("level") * seasonality / 100, F.lit(0.0)).alias(
                "forecast_gmv"
            ),
        )
    )


def _count_open_vouchers(orders: DataFrame, cutoff: date, max_age: int) -> DataFrame:
    """Count the vouchers open at each weekly snapshot up to ``cutoff``, and those redeemed in the following week.

    Orders are pre-aggregated, and each count is then exploded over only the weeks in which it was open.
    """

    def weeks_before_cutoff(date_col: Column | str) -> Column:
        return F.floor(F.datediff(F.lit(cutoff), date_col) / DAYS_PER_WEEK).cast("int")

    redeemed_on = F.to_date("writeoff_time")
    closed_on = F.least(redeemed_on, F.to_date("refund_time"))
    channel = F.when(
        folded("channel").isin(*ALLOWED_VALUES["channel"]), folded("channel")
    ).otherwise("other")
    age = F.least(
        F.datediff(F.lit(cutoff), "paid_on") - DAYS_PER_WEEK * F.col("weeks_back"),
        F.lit(max_age),
    )
    redeemed_count = total(
        F.when(F.col("redeemed_week") >= F.col("weeks_back") - 1, F.col("count"))
    )
    return (
        filter_by_pay_date(orders, None, cutoff)
        .groupBy(
            "shop_id",
            channel.alias("channel"),
            pay_date(orders).alias("paid_on"),
            F.greatest(weeks_before_cutoff(closed_on) + 1, F.lit(0)).alias(
                "last_open_week"
            ),
            weeks_before_cutoff(redeemed_on).alias("redeemed_week"),
        )
        .count()
        .filter(F.col("last_open_week") <= weeks_before_cutoff("paid_on"))
        .withColumn(
            "weeks_back",
            F.explode(F.sequence("last_open_week", weeks_before_cutoff("paid_on"))),
        )
        .groupBy("shop_id", "weeks_back", "channel", age.alias("age"))
        .agg(F.sum("count").alias("vouchers"), redeemed_count.alias("redeemed"))
    )


def redemption_load_forecast(
    orders: DataFrame, cutoff: date, max_age: int = 21, prior_count: int = 20
) -> DataFrame:
    """Forecast, per shop, how many vouchers open at ``cutoff`` will be redeemed in the next seven days.

    Earlier weekly snapshots, whose outcomes are known, provide a redemption rate per channel and voucher
    age (capped at ``max_age``) and an actual-to-expected ratio per shop. Both are smoothed with
    ``prior_count`` pseudo-observations to limit the influence of small samples.
    """
    snapshots = materialize(_count_open_vouchers(orders, cutoff, max_age))
    is_history = F.col("weeks_back") > 0
    is_current = F.col("weeks_back") == 0
    age_window = Window.partitionBy("age")
    rate_by_age = F.sum("redeemed").over(age_window) / F.sum("vouchers").over(
        age_window
    )
    smoothed_rate = (F.col("redeemed") + prior_count * rate_by_age) / (
        F.col("vouchers") + prior_count
    )
    redemption_rates = (
        snapshots.filter(is_history)
        .groupBy("channel", "age")
        .agg(F.sum("vouchers").alias("vouchers"), F.sum("redeemed").alias("redeemed"))
        .select("channel", "age", smoothed_rate.alias("chance"))
    )
    expected = F.col("vouchers") * F.coalesce("chance", F.lit(0.5))
    shop_factor = (total(F.when(is_history, F.col("redeemed"))) + prior_count) / (
        total(F.when(is_history, expected)) + prior_count
    )
    open_orders = total(F.when(is_current, F.col("vouchers")))
    return (
        # Safe to broadcast: one row per allowed channel (or "other") and capped age.
        snapshots.join(F.broadcast(redemption_rates), ["channel", "age"], "left")
        .groupBy("shop_id")
        .agg(
            open_orders.alias("open_orders"),
            total(F.when(is_current, F.col("redeemed"))).alias("actual_redemptions"),
            F.least(
                shop_factor * total(F.when(is_current, expected)), open_orders
            ).alias("predicted_redemptions"),
        )
        .filter(F.col("open_orders") > 0)
    )
