"""Rankings of shops within their peer group and of SKUs within their shop.

District is a skewed key (one may hold a third of all shops), so ranks use the distributed ranking operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, is_flag_set
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.outcomes import order_amount_sums
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.keyed import top_n_per_key
from voucherbook.operators.lookup import lookup
from voucherbook.operators.ordered import with_row_number, with_rank
from voucherbook.operators.periods import recent_orders
from voucherbook.reports.tiers import CORE, GROWTH_POTENTIAL, assign_shop_tiers
from voucherbook.sources.scratch import materialize


def _recent_shop_totals(orders: DataFrame, days: int) -> DataFrame:
    return (
        recent_orders(orders, days)
        .groupBy("shop_id")
        .agg(*order_amount_sums("_30d"))
        .drop("refund_amount_30d")
    )


def agreement_candidates(
    orders: DataFrame, shop: DataFrame, days: int = 30
) -> DataFrame:
    """Rank, per district, independent shops with no agreement and at least the median redemption rate."""
    eligible_shops = shop.filter(
        ~is_flag_set("is_chain") & ~is_flag_set("has_agreement")
    ).select("shop_id", folded("district"))
    leads = (
        assign_shop_tiers(_recent_shop_totals(orders, days))
        .filter(F.col("quadrant").isin(CORE, GROWTH_POTENTIAL))
        .join(eligible_shops, "shop_id")
        .select("shop_id", "district", "quadrant", "writeoff_gmv_30d")
    )
    numbered = with_row_number(
        leads, ["district", F.desc("writeoff_gmv_30d"), "shop_id"]
    )
    ranked = with_rank(
        numbered, ["district"], F.col("writeoff_gmv_30d"), "district_rank"
    )
    return ranked.select(*leads.columns, "district_rank")


def shop_peer_benchmark(
    orders: DataFrame, shop: DataFrame, days: int = 30
) -> DataFrame:
    """Compare each shop that has recent sales with the other such shops of its district and cuisine."""
    market_keys = ["district", "biz_type"]
    shop_totals = _recent_shop_totals(orders, days).join(
        shop.select("shop_id", *map(folded, market_keys)), "shop_id"
    )
    numbered = with_row_number(shop_totals, [*market_keys, "pay_gmv_30d", "shop_id"])
    market_totals = numbered.groupBy(*market_keys).agg(
        (F.count("*") - 1).alias("peer_cnt"),
        money_sum_or_zero("pay_gmv_30d").alias("market_paid"),
        money_sum_or_zero("writeoff_gmv_30d").alias("market_redeemed"),
    )
    paid_gmv = F.col("pay_gmv_30d")
    redeemed_gmv = F.col("writeoff_gmv_30d")
    ranked = with_rank(numbered, market_keys, -paid_gmv, "rank_from_bottom")
    return lookup(
        ranked,
        materialize(market_totals),
        market_keys,
        spread_by=["shop_id"],
        source=numbered,
    ).select(
        "shop_id",
        *market_keys,
        "peer_cnt",
        "pay_gmv_30d",
        float_ratio(F.col("rank_from_bottom") - 1, "peer_cnt").alias("gmv_percentile"),
        float_ratio(redeemed_gmv, paid_gmv).alias("writeoff_rate"),
        float_ratio(
            F.col("market_redeemed") - redeemed_gmv, F.col("market_paid") - paid_gmv
        ).alias("peer_writeoff_rate"),
    )


def top_skus_per_shop(
    orders: DataFrame, sku: DataFrame, n: int = 3, days: int = 30
) -> DataFrame:
    """Return each shop's top ``n`` SKUs by GMV, with their GMV share, redemption rate and refund rate."""
    sku_totals = materialize(
        recent_orders(orders, days)
        .groupBy("shop_id", "sku_id")
        .agg(F.count("*").alias("orders_30d"), *order_amount_sums("_30d"))
    )
    top_skus = top_n_per_key(
        sku_totals, ["shop_id"], [F.desc("pay_gmv_30d"), "sku_id"], n, "sku_rank"
    ).join(
        sku_totals.groupBy("shop_id").agg(
            money_sum_or_zero("pay_gmv_30d").alias("shop_paid")
        ),
        "shop_id",
    )
    sku_attributes = sku.select("sku_id", "sku_name", "is_activity_sku")
    return lookup(
        top_skus, sku_attributes, ["sku_id"], spread_by=["shop_id"], source=sku_totals
    ).select(
        "shop_id",
        "sku_rank",
        "sku_id",
        "sku_name",
        "is_activity_sku",
        "orders_30d",
        "pay_gmv_30d",
        float_ratio("pay_gmv_30d", "shop_paid").alias("shop_share"),
        float_ratio("writeoff_gmv_30d", "pay_gmv_30d").alias("writeoff_rate_30d"),
        float_ratio("refund_amount_30d", "pay_gmv_30d").alias("refund_rate_30d"),
    )
