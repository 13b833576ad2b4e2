"""Recommended actions for poor fulfilment and estimates of recoverable revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.fulfillment.refunds import REFUND_HORIZON_DAYS
from voucherbook.functions.columns import folded, total
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.outcomes import order_amount_sums, is_refunded_unredeemed
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import latest_pay_date, pay_date, recent_orders
from voucherbook.reports.tiers import FULFILMENT_GAP, assign_shop_tiers
from voucherbook.settlement.ledger import STANDARD_FEES, FeeRates
from voucherbook.sources.scratch import materialize


def traffic_limit_list(
    orders: DataFrame, lookback_days: int = 30, max_backlog_days: int = 7
) -> DataFrame:
    """Recommend a traffic limit or an inspection for each shop in quadrant 2.

    A shop's capacity is its peak daily redemption count over the last ``lookback_days`` days. It is
    oversold if clearing its open vouchers at that rate would take longer than ``max_backlog_days``.
    """
    shop_totals = (
        recent_orders(orders, lookback_days)
        .groupBy("shop_id")
        .agg(*order_amount_sums("_30d"))
    )
    fulfillment_gap_shops = assign_shop_tiers(shop_totals).filter(
        F.col("quadrant") == FULFILMENT_GAP
    )

    days_ago = F.datediff("today", F.to_date("writeoff_time"))
    is_open = F.coalesce(
        F.to_date(F.least("writeoff_time", "refund_time")) > F.col("today"), F.lit(True)
    )
    workload = (
        orders.withColumn("today", latest_pay_date(orders))
        .groupBy(
            "shop_id",
            F.when(days_ago.between(0, lookback_days - 1), days_ago).alias("days_ago"),
        )
        .agg(F.count("*").alias("vouchers"), F.count_if(is_open).alias("open"))
        .groupBy("shop_id")
        .agg(
            total("open").alias("open_orders"),
            F.max(
                F.when(F.col("days_ago").isNotNull(), F.col("vouchers")).otherwise(0)
            ).alias("daily_capacity"),
        )
    )
    is_oversold = F.col("open_orders") > max_backlog_days * F.col("daily_capacity")
    return fulfillment_gap_shops.join(workload, "shop_id").select(
        "shop_id",
        "pay_gmv_30d",
        "writeoff_rate_30d",
        "open_orders",
        "daily_capacity",
        float_ratio("open_orders", "daily_capacity").alias("backlog_days"),
        F.when(is_oversold, "limit_traffic").otherwise("inspect").alias("action"),
    )


def recoverable_refunds(
    orders: DataFrame, benchmark_channel: str = "search", fees: FeeRates = STANDARD_FEES
) -> DataFrame:
    """Estimate the GMV and fees each channel would retain at the T+7 refund rate of ``benchmark_channel``.

    The rate covers unredeemed refunds within seven days, among orders at least that old. To control
    for each channel's shop mix, every shop is compared with its own rate in the benchmark channel,
    falling back to the platform-wide rate in that channel if the shop has no sales there.
    """
    shop_channel_totals = materialize(
        orders.filter(pay_date(orders) <= latest_pay_date(orders, REFUND_HORIZON_DAYS))
        .groupBy("shop_id", folded("channel"))
        .agg(
            money_sum_or_zero("user_pay").alias("paid"),
            money_sum_or_zero(
                "refund_amount", is_refunded_unredeemed(REFUND_HORIZON_DAYS)
            ).alias("regretted"),
        )
    )

    def benchmark_sum(amount_col: str) -> Column:
        return F.sum(
            F.when(
                (F.col("channel") == benchmark_channel) & (F.col("paid") > 0),
                F.col(amount_col),
            )
        )

    shop_window = Window.partitionBy("shop_id")
    benchmark_rate = F.coalesce(
        float_ratio(
            benchmark_sum("regretted").over(shop_window),
            benchmark_sum("paid").over(shop_window),
        ),
        shop_channel_totals.agg(
            float_ratio(benchmark_sum("regretted"), benchmark_sum("paid"))
        ).scalar(),
    )
    excess_refunds = F.greatest(
        F.col("t7_refund_amount") - F.col("benchmark_refund_amount"), F.lit(0.0)
    )
    return (
        shop_channel_totals.withColumn("usual_rate", benchmark_rate)
        .groupBy("channel")
        .agg(
            money_sum_or_zero("paid").alias("pay_gmv"),
            money_sum_or_zero("regretted").alias("t7_refund_amount"),
            F.sum(F.col("paid") * F.col("usual_rate")).alias("benchmark_refund_amount"),
        )
        .withColumn("recoverable_gmv", excess_refunds)
        .withColumn(
            "recoverable_fees",
            F.col("recoverable_gmv") * float(fees.commission + fees.payment_fee),
        )
    )
