"""Daily time series per shop and channel, with moving averages.

Redemptions and refunds are attributed to the order's pay date. Moving averages use a window of rows,
not calendar days, and the moving average of a rate is the unweighted mean of the daily rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.functions.money import MONEY_TYPE, money_sum
from voucherbook.functions.outcomes import (
    flagged_refund_amount,
    order_count,
    refund_count,
    refund_stage,
    writeoff_count,
)
from voucherbook.functions.ratios import ratio_or_zero
from voucherbook.operators.periods import pay_date, with_moving_averages


def _sales_aggregates() -> list[Column]:
    return [
        money_sum("user_pay").alias("pay_gmv"),
        money_sum("writeoff_gmv").alias("writeoff_gmv"),
        order_count(),
        writeoff_count(),
    ]


def _aggregate_channel_daily(orders: DataFrame) -> DataFrame:
    return orders.groupBy(pay_date(orders).alias("dt"), folded("channel")).agg(
        *_sales_aggregates()
    )


def shop_daily_gmv_quality(
    orders: DataFrame, shop: DataFrame, ma_rows: int = 7
) -> DataFrame:
    """Compute daily GMV, redemption and refund metrics for each shop in the shop table."""
    daily = (
        orders.groupBy("shop_id", pay_date(orders).alias("dt"))
        .agg(*_sales_aggregates(), flagged_refund_amount(), refund_count())
        .join(shop.select("shop_id", "shop_name"), "shop_id")
        # Range partitioning by shop satisfies both the windows and the final sort, which saves a shuffle.
        .repartitionByRange("shop_id")
        .select(
            "shop_id",
            "shop_name",
            "dt",
            "pay_gmv",
            "writeoff_gmv",
            "refund_amount",
            (F.col("pay_gmv") - F.col("refund_amount"))
            .cast(MONEY_TYPE)
            .alias("net_gmv"),
            ratio_or_zero("writeoff_gmv", "pay_gmv").alias("writeoff_rate"),
            ratio_or_zero("refund_amount", "pay_gmv").alias("refund_rate"),
            "pay_orders",
            "writeoff_orders",
            "refund_orders",
        )
    )
    ma_columns = [
        "pay_gmv",
        "writeoff_gmv",
        "refund_amount",
        "writeoff_rate",
        "refund_rate",
    ]
    return with_moving_averages(daily, ["shop_id"], ma_columns, ma_rows).orderBy(
        "shop_id", "dt"
    )


def channel_writeoff_rate(orders: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Compute each channel's daily redemption rate as a share of paid GMV."""
    daily = _aggregate_channel_daily(orders).select(
        "dt",
        "channel",
        "pay_gmv",
        "writeoff_gmv",
        ratio_or_zero("writeoff_gmv", "pay_gmv").alias("writeoff_rate"),
        "pay_orders",
        "writeoff_orders",
    )
    ma_columns = ["pay_gmv", "writeoff_gmv", "writeoff_rate"]
    return with_moving_averages(daily, ["channel"], ma_columns, ma_rows).orderBy(
        "dt", "channel"
    )


def channel_aov(orders: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Compute each channel's daily paid and redeemed average order value; the latter is 0 without redemptions."""
    daily = _aggregate_channel_daily(orders).select(
        "dt",
        "channel",
        "pay_gmv",
        "pay_orders",
        ratio_or_zero("pay_gmv", "pay_orders").alias("pay_aov"),
        "writeoff_gmv",
        "writeoff_orders",
        ratio_or_zero("writeoff_gmv", "writeoff_orders").alias("writeoff_aov"),
    )
    return with_moving_averages(
        daily, ["channel"], ["pay_aov", "writeoff_aov"], ma_rows
    ).orderBy("dt", "channel")


def refund_rate_structure(orders: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Compute each channel's daily refund rate separately for redeemed and unredeemed vouchers.

    Each distinct ``writeoff_status`` forms its own series, so unexpected values get the same label
    as regular unredeemed vouchers but appear as separate rows instead of being aggregated with them.
    """
    daily = (
        orders.groupBy(
            pay_date(orders).alias("dt"), folded("channel"), "writeoff_status"
        )
        .agg(
            money_sum("user_pay").alias("pay_gmv"),
            flagged_refund_amount(),
            order_count(),
            refund_count(),
        )
        .select(
            "dt",
            "channel",
            "writeoff_status",
            refund_stage(),
            "pay_gmv",
            "refund_amount",
            ratio_or_zero("refund_amount", "pay_gmv").alias("refund_rate"),
            "pay_orders",
            "refund_orders",
        )
    )
    return (
        with_moving_averages(
            daily, ["channel", "writeoff_status"], ["refund_rate"], ma_rows
        )
        .orderBy("dt", "channel", "refund_stage", "writeoff_status")
        .drop("writeoff_status")
    )
