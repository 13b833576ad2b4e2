"""Business-rule audits for rows that are schema-valid but may be incorrect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, is_flag_set, total
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.operators.keyed import top_n_per_key
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import pay_date
from voucherbook.pricing.prices import MINIMUM_CHARGE
from voucherbook.sources.schemas import TRAFFIC_COUNTS
from voucherbook.sources.scratch import materialize


def _amount_or_zero(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(0))


def _consistency_checks() -> dict[str, Column]:
    user_pay = F.col("user_pay")
    charge = (
        F.col("deal_price") * F.col("quantity")
        - _amount_or_zero("merchant_discount")
        - _amount_or_zero("platform_subsidy")
    )
    return {
        "pay_formula": user_pay != F.greatest(charge, F.lit(MINIMUM_CHARGE)),
        "writeoff_flag": is_flag_set("writeoff_status")
        != F.col("writeoff_time").isNotNull(),
        "refund_flag": is_flag_set("refund_status") != F.col("refund_time").isNotNull(),
        "before_payment": F.least("writeoff_time", "refund_time") < F.col("pay_time"),
        "above_payment": F.greatest(
            _amount_or_zero("writeoff_gmv"), _amount_or_zero("refund_amount")
        )
        > user_pay,
    }


def order_consistency_audit(orders: DataFrame, sku: DataFrame) -> DataFrame:
    """Return one row per order and violated rule.

    A ``double_submit`` has the same user, SKU and pay time as an order with a lower ID. Duplicates are
    found by aggregation rather than a self-join, so a large burst of identical submissions stays cheap.
    """
    submission_key = ["user_id", "sku_id", "pay_time"]
    duplicates = materialize(
        orders.filter(F.col("user_id").isNotNull())
        .groupBy(*submission_key)
        .agg(
            F.min("order_id").alias("first_order_id"), F.count("*").alias("submissions")
        )
        .filter("submissions > 1")
    )
    sku_lookup = sku.select(
        "sku_id", F.col("shop_id").alias("sku_shop_id"), "platform_subsidy_cap"
    )
    # Evaluate row-level rules first, so the joins carry a few flags instead of every order column.
    row_rules = _consistency_checks()
    join_rules = {
        "foreign_sku": F.col("sku_shop_id") != F.col("shop_id"),
        "above_cap": _amount_or_zero("platform_subsidy")
        > F.col("quantity") * F.col("platform_subsidy_cap"),
        "double_submit": F.col("order_id") > F.col("first_order_id"),
    }
    violations = F.array(
        *[F.when(F.col(rule), rule) for rule in (*row_rules, *join_rules)]
    )
    flagged = lookup(
        orders.withColumns(row_rules),
        duplicates,
        submission_key,
        spread_by=["order_id"],
    )
    return (
        lookup(flagged, sku_lookup, ["sku_id"], spread_by=["order_id"], source=orders)
        .withColumns(join_rules)
        .select("order_id", F.explode(violations).alias("rule"), "shop_id")
        .filter(F.col("rule").isNotNull())
    )


def traffic_order_coverage(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile shop-level traffic with orders, summarized by day, channel and account type.

    A *cell* is one combination of day, channel, account type and shop. It is *inverted* if a funnel
    stage has a higher count than the preceding stage.
    """
    dated_traffic = traffic.withColumn("dt", F.col("stat_date"))
    cells = (
        dated_traffic.unionByName(
            orders.withColumn("dt", pay_date(orders)), allowMissingColumns=True
        )
        .groupBy("dt", folded("channel"), folded("account_type"), "shop_id")
        .agg(
            (F.count("stat_date") > 0).alias("has_traffic"),
            *[total(name).alias(name) for name in TRAFFIC_COUNTS],
            F.count("user_pay").alias("orders"),
            money_sum_or_zero("user_pay").alias("paid"),
        )
    )
    has_traffic = F.col("has_traffic")
    has_orders = F.col("orders") > 0
    is_inverted = F.expr(
        "clicks > exposure OR detail_views > clicks OR orders > detail_views"
    )
    return cells.groupBy("dt", "channel", "account_type").agg(
        F.count_if(has_traffic & has_orders).alias("matched_cells"),
        F.count_if(~has_orders).alias("traffic_only_cells"),
        F.count_if(~has_traffic).alias("order_only_cells"),
        total(F.when(~has_traffic, F.col("orders"))).alias("uncovered_orders"),
        money_sum_or_zero("paid", ~has_traffic).alias("uncovered_gmv"),
        F.count_if(has_traffic & is_inverted).alias("inverted_cells"),
    )


def order_audit_sample(
    orders: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` orders per shop and channel, with sampling weights.

    The orders with the smallest hashes are selected, so the sample is deterministic across task retries and reruns.
    """
    stratum_key = ["shop_id", "channel"]
    candidates = orders.select("order_id", "shop_id", folded("channel"), "user_pay")
    stratum_sizes = candidates.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_orders")
    )
    weight = F.col("stratum_orders") / F.least("stratum_orders", F.lit(sample_size))
    return (
        top_n_per_key(
            candidates,
            stratum_key,
            [F.xxhash64(F.lit(seed), "order_id"), "order_id"],
            sample_size,
        )
        .join(stratum_sizes, stratum_key)
        .select(*candidates.columns, "stratum_orders", weight.alias("weight"))
    )
