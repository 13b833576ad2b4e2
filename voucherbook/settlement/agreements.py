"""Progress towards the redemption target for shops with a rebate agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.money import MONEY_TYPE, money_sum_or_zero
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import cumulative_window
from voucherbook.settlement.ledger import (
    STANDARD_FEES,
    FeeRates,
    get_rebate_agreements,
    with_rebates,
    shop_daily_rollup,
)


def agreement_rebate(
    orders: DataFrame, shop: DataFrame, fees: FeeRates = STANDARD_FEES
) -> DataFrame:
    """Return the date and cumulative redeemed GMV at which each agreement earned its rebate, or the GMV remaining."""
    agreements = get_rebate_agreements(shop)
    daily = shop_daily_rollup(orders).join(agreements, "shop_id", "left_semi")
    reaches_target = F.col("reaches_target")
    progress = (
        with_rebates(daily, shop, fees)
        .groupBy("shop_id")
        .agg(
            money_sum_or_zero("writeoff_gmv").alias("redeemed"),
            F.max(F.when(reaches_target, F.col("stat_date"))).alias("reached_date"),
            F.max(F.when(reaches_target, F.col("cum_writeoff_gmv"))).alias(
                "gmv_at_reach"
            ),
            money_sum_or_zero(F.col("rebate_amount").cast(MONEY_TYPE)).alias(
                "rebate_amount"
            ),
        )
    )
    redeemed_gmv = F.coalesce("redeemed", F.lit(0))
    remaining_gmv = F.when(
        F.col("reached_date").isNull(), F.col("agreement_target") - redeemed_gmv
    ).otherwise(0)
    return agreements.join(progress, "shop_id", "left").select(
        "shop_id",
        "agreement_target",
        redeemed_gmv.alias("total_writeoff_gmv"),
        "reached_date",
        "gmv_at_reach",
        F.coalesce("rebate_amount", F.lit(0)).alias("rebate_amount"),
        remaining_gmv.cast(MONEY_TYPE).alias("remaining_gmv"),
    )


def agreement_quarter_attainment(orders: DataFrame, shop: DataFrame) -> DataFrame:
    """Compute target attainment by redemption date, assuming targets reset every calendar quarter."""
    daily = (
        orders.filter(F.col("writeoff_time").isNotNull())
        .groupBy("shop_id", F.to_date("writeoff_time").alias("dt"))
        .agg(
            F.count("*").alias("orders"),
            money_sum_or_zero("writeoff_gmv").alias("redeemed"),
        )
        .join(
            get_rebate_agreements(shop).filter(F.col("agreement_target") > 0), "shop_id"
        )
        .withColumn("quarter_start", F.trunc("dt", "quarter"))
    )
    quarter_to_date = F.sum("redeemed").over(
        cumulative_window(["shop_id", "quarter_start"])
    )
    return (
        daily.withColumn("on_target", quarter_to_date >= F.col("agreement_target"))
        .groupBy("shop_id", "quarter_start", "agreement_target")
        .agg(
            F.sum("orders").alias("writeoff_orders"),
            money_sum_or_zero("redeemed").alias("writeoff_gmv"),
            float_ratio(money_sum_or_zero("redeemed"), "agreement_target").alias(
                "attainment"
            ),
            F.min(F.when(F.col("on_target"), F.col("dt"))).alias("reached_date"),
        )
    )
