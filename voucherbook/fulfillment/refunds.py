"""Refund analytics: T+7 unredeemed refund rates, refund reasons and refund ring detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, is_flag_set
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.outcomes import (
    order_count,
    refund_stage,
    is_refunded_unredeemed,
)
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.components import connected_components
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import latest_pay_date, pay_date
from voucherbook.sources.scratch import materialize

REFUND_HORIZON_DAYS = 7


def t7_unredeemed_refund_rate(orders: DataFrame) -> DataFrame:
    """Compute the share of each channel's daily sales refunded unredeemed within seven days.

    A high rate suggests impulse buying. ``is_mature`` is true once the seven days have elapsed;
    until then, that day's rates can still rise.
    """
    is_t7_refund = is_refunded_unredeemed(REFUND_HORIZON_DAYS)
    return (
        orders.groupBy(pay_date(orders).alias("dt"), folded("channel"))
        .agg(
            order_count(),
            money_sum_or_zero("user_pay").alias("pay_gmv"),
            F.count_if(is_t7_refund).alias("t7_orders"),
            money_sum_or_zero("refund_amount", is_t7_refund).alias("t7_refund_amount"),
        )
        .withColumns(
            {
                "t7_order_rate": float_ratio("t7_orders", "pay_orders"),
                "t7_amount_rate": float_ratio("t7_refund_amount", "pay_gmv"),
                "is_mature": F.col("dt")
                <= latest_pay_date(orders, REFUND_HORIZON_DAYS),
            }
        )
    )


def refund_reason_breakdown(orders: DataFrame) -> DataFrame:
    """Rank refund reasons by frequency within each shop and refund stage (before or after redemption).

    Reasons are free text, so one shop can have millions. To keep window partitions small, ranks are
    computed over the distinct order counts, of which ``n`` orders can produce only about ``sqrt(2n)``.
    """
    normalised_reason = F.lower(F.trim(F.regexp_replace("refund_reason", " +", " ")))
    group_keys = ["shop_id", "refund_stage"]
    reason_totals = materialize(
        orders.filter(is_flag_set("refund_status"))
        .groupBy(
            "shop_id",
            refund_stage(),
            F.coalesce(F.nullif(normalised_reason, F.lit("")), F.lit("unknown")).alias(
                "reason"
            ),
        )
        .agg(
            F.count("*").alias("refund_orders"),
            money_sum_or_zero("refund_amount").alias("refund_amount"),
        )
    )
    stage_window = Window.partitionBy(*group_keys)
    tie_count = F.col("count")
    ranks_by_count = (
        reason_totals.groupBy(*group_keys, "refund_orders")
        .count()
        .withColumn(
            "order_share",
            float_ratio(
                "refund_orders",
                F.sum(tie_count * F.col("refund_orders")).over(stage_window),
            ),
        )
        .withColumn(
            "reason_rank",
            F.sum(tie_count).over(stage_window.orderBy(F.desc("refund_orders")))
            - tie_count
            + 1,
        )
    )
    ranked_reasons = lookup(
        reason_totals,
        ranks_by_count,
        [*group_keys, "refund_orders"],
        spread_by=["reason"],
    )
    return ranked_reasons.select(*reason_totals.columns, "order_share", "reason_rank")


def refund_rings(orders: DataFrame, min_refunds: int = 3) -> DataFrame:
    """Find connected components of users and shops linked by repeated refunds.

    A ring is identified by its smallest shop ID. Each user is first mapped to their smallest linked
    shop ID, so the connected components search runs on a much smaller, shop-only graph.
    """
    edges = materialize(
        orders.filter(is_flag_set("refund_status") & F.col("user_id").isNotNull())
        .groupBy("user_id", "shop_id")
        .agg(
            F.count("*").alias("refunds"),
            money_sum_or_zero("refund_amount").alias("refunded"),
        )
        .filter(F.col("refunds") >= min_refunds)
    )
    users = materialize(
        edges.groupBy("user_id").agg(
            F.min("shop_id").alias("node"),
            money_sum_or_zero("refunded").alias("refunded"),
        )
    )
    shop_edges = lookup(edges, users, ["user_id"], spread_by=["shop_id"])
    components = connected_components(shop_edges.select("shop_id", "node"))

    shops = edges.select(
        F.col("shop_id").alias("member_id"), F.col("shop_id").alias("node")
    ).distinct()
    vertices = (
        users.withColumnRenamed("user_id", "member_id")
        .withColumn("member_type", F.lit("user"))
        .unionByName(
            shops.withColumn("member_type", F.lit("shop")), allowMissingColumns=True
        )
    )
    labelled_vertices = lookup(vertices, components, ["node"], spread_by=["member_id"])
    members = materialize(
        labelled_vertices.withColumn("ring_id", F.coalesce("component", "node"))
    )
    ring_stats = materialize(
        members.groupBy("ring_id").agg(
            F.count_if(F.col("member_type") == "user").alias("ring_users"),
            F.count_if(F.col("member_type") == "shop").alias("ring_shops"),
            money_sum_or_zero("refunded").alias("ring_refund_amount"),
        )
    )
    enriched_members = lookup(members, ring_stats, ["ring_id"], spread_by=["member_id"])
    return enriched_members.select("member_type", "member_id", *ring_stats.columns)
