"""Shop segmentation into quadrants by GMV and redemption rate, with root cause analysis for quadrant 2.

Medians are computed over all shops with sales in the period, including those missing from the shop table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.dates import days_between
from voucherbook.functions.money import money_sum
from voucherbook.functions.ratios import (
    RATIO_TYPE,
    count_rate,
    money_rate,
    ratio_or_null,
)
from voucherbook.operators.medians import with_median_quadrant
from voucherbook.operators.ordered import with_dense_rank
from voucherbook.operators.periods import recent_orders
from voucherbook.reports.settlement import SHOP_PROFILE_COLUMNS, shop_window_totals

CORE = 1
FULFILMENT_GAP = 2
GROWTH_POTENTIAL = 3
FIX_OR_DROP = 4

# Display labels for quadrants 1 to 4: core, fulfilment gap, growth potential, fix or drop.
QUADRANT_LABELS = (
    "Q1 高GMV·高核销（核心优质）",
    "Q2 高GMV·低核销（履约短板）",
    "Q3 低GMV·高核销（增长潜力）",
    "Q4 低GMV·低核销（治理/淘汰）",
)


def assign_shop_tiers(totals: DataFrame, period: str | None = None) -> DataFrame:
    """Add the redemption rate, both medians and ``quadrant``, given ``pay_gmv_30d`` and ``writeoff_gmv_30d``."""
    totals_with_rate = totals.withColumn(
        "writeoff_rate_30d", ratio_or_null("writeoff_gmv_30d", "pay_gmv_30d")
    )
    return with_median_quadrant(
        totals_with_rate, "pay_gmv_30d", "writeoff_rate_30d", period
    )


def shop_fulfillment_quadrant(
    ledger: DataFrame,
    shop: DataFrame,
    days: int = 30,
    end: Column | None = None,
    labels: Sequence[str] = QUADRANT_LABELS,
) -> DataFrame:
    """Assign shops in the shop table to quadrants over the trailing window, ranked by quadrant and then GMV."""
    tiered = assign_shop_tiers(shop_window_totals(ledger, days, end)).join(
        shop.select(*SHOP_PROFILE_COLUMNS), "shop_id"
    )
    rounded = tiered.withColumn(
        "writeoff_rate_30d", F.col("writeoff_rate_30d").cast("decimal(18,4)")
    )
    rank_order = [F.asc("quadrant"), F.desc("pay_gmv_30d")]
    tiebreakers = [F.desc("writeoff_rate_30d"), "shop_id"]
    return with_dense_rank(
        rounded, ["quadrant", "pay_gmv_30d"], rank_order, "priority_rank", tiebreakers
    ).select(
        *SHOP_PROFILE_COLUMNS,
        "pay_gmv_30d",
        "writeoff_gmv_30d",
        "writeoff_rate_30d",
        "refund_amount_30d",
        "settlement_amount_30d",
        "commission_30d",
        "payment_fee_30d",
        "rebate_amount_30d",
        F.col("pay_gmv_30d_median").cast(RATIO_TYPE),
        F.col("writeoff_rate_30d_median").cast("decimal(18,4)"),
        F.element_at(F.lit(list(labels)), F.col("quadrant")).alias("quadrant"),
        "priority_rank",
    )


def q2_root_cause(orders: DataFrame, shop: DataFrame, days: int = 30) -> DataFrame:
    """Report the drivers of low redemption in quadrant 2: unredeemed vouchers, redemption delay and refunds.

    Uses the orders' timestamps rather than their status flags. A single aggregation computes both
    the tiering and the diagnostic metrics.
    """
    totals = (
        recent_orders(orders, days)
        .groupBy("shop_id")
        .agg(
            money_sum("user_pay").alias("pay_gmv_30d"),
            money_sum("writeoff_gmv").alias("writeoff_gmv_30d"),
            money_sum("refund_amount").alias("refund_amount_30d"),
            F.count("*").alias("orders_30d"),
            F.count("writeoff_time").alias("redeemed_orders"),
            F.count("refund_time").alias("refund_orders_30d"),
            F.sum(days_between("pay_time", "writeoff_time")).alias("days_waited"),
        )
    )
    unredeemed_count = F.col("orders_30d") - F.col("redeemed_orders")
    return (
        assign_shop_tiers(totals)
        .filter(F.col("quadrant") == FULFILMENT_GAP)
        .join(shop, "shop_id")
        .select(
            *SHOP_PROFILE_COLUMNS,
            "pay_gmv_30d",
            F.col("writeoff_rate_30d").cast("decimal(18,4)"),
            money_rate("refund_amount_30d", "pay_gmv_30d").alias(
                "refund_rate_amount_30d"
            ),
            "orders_30d",
            unredeemed_count.alias("unwriteoff_orders_30d"),
            count_rate(unredeemed_count, "orders_30d").alias("unwriteoff_rate_orders"),
            count_rate("days_waited", "redeemed_orders")
            .cast("decimal(18,2)")
            .alias("avg_writeoff_days"),
            "refund_orders_30d",
            count_rate("refund_orders_30d", "orders_30d").alias("refund_rate_orders"),
        )
        .orderBy(F.desc("pay_gmv_30d"), "shop_id")
    )
