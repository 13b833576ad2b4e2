"""Decomposition of period-over-period changes in each shop's redeemed GMV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import total
from voucherbook.functions.money import to_cents, from_cents
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.periods import (
    latest_pay_date,
    pay_date,
    recent_orders,
    filter_trailing_days,
)

# Maps each funnel stage to the output column for the effect of its ratio to the previous stage.
STAGE_EFFECTS = {
    "exposure": "exposure_effect",
    "orders": "conversion_effect",
    "paid": "order_value_effect",
    "redeemed": "redemption_effect",
}


def shop_growth_breakdown(
    orders: DataFrame, traffic: DataFrame, days: int = 30
) -> DataFrame:
    """Decompose each shop's change in redeemed GMV between the last two periods into four effects.

    Redeemed GMV is exposure x conversion x order value x redemption rate. The logarithmic mean Divisia
    index (LMDI) method (Ang, 2005) attributes an effect to each factor, and the effects sum exactly to
    the change. They are null unless every stage is positive in both periods. Recent orders have had less
    time to be redeemed, so compare the redemption effect across shops rather than against zero.
    """
    sales = recent_orders(orders, 2 * days).select(
        "shop_id",
        pay_date(orders).alias("stat_date"),
        F.lit(1).alias("orders"),
        to_cents("user_pay").alias("paid"),
        to_cents("writeoff_gmv").alias("redeemed"),
    )
    recent_traffic = filter_trailing_days(
        traffic, "stat_date", 2 * days, end=latest_pay_date(orders)
    )
    period_filters = {"previous": ~F.col("is_current"), "current": F.col("is_current")}
    shop_totals = (
        sales.unionByName(recent_traffic, allowMissingColumns=True)
        .withColumn("is_current", F.col("stat_date") > latest_pay_date(orders, days))
        .groupBy("shop_id")
        .agg(
            *[
                total(F.when(in_period, F.col(stage))).alias(f"{period}_{stage}")
                for period, in_period in period_filters.items()
                for stage in STAGE_EFFECTS
            ]
        )
    )

    prev = F.col("previous_redeemed")
    curr = F.col("current_redeemed")
    log_mean = (
        F.when(curr == prev, curr).otherwise(
            (curr - prev) / F.log(float_ratio(curr, prev))
        )
        / 100
    )
    log_growth = [
        F.log(float_ratio(f"current_{stage}", f"previous_{stage}"))
        for stage in STAGE_EFFECTS
    ]
    all_positive = F.least(*shop_totals.columns[1:]) > 0
    return shop_totals.filter("previous_orders + current_orders > 0").select(
        "shop_id",
        from_cents(prev).alias("previous_writeoff_gmv"),
        from_cents(curr).alias("current_writeoff_gmv"),
        *[
            F.when(all_positive, log_mean * (stage_growth - upstream_growth)).alias(
                effect
            )
            for effect, stage_growth, upstream_growth in zip(
                STAGE_EFFECTS.values(), log_growth, [0, *log_growth]
            )
        ],
    )
