"""Totals by district, cuisine and channel, with subtotals for every grouping set."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, total
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.outcomes import order_amount_sums, order_count
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.lookup import lookup
from voucherbook.settlement.ledger import DAILY_AMOUNTS

DIMENSIONS = ("district", "biz_type", "channel")

# Map each of the eight grouping sets to a sort order that has it as a prefix. Three sort orders cover all of them.
_SORT_ORDERS = [DIMENSIONS[start:] + DIMENSIONS[:start] for start in range(3)]
_SUBTOTALS = {
    tuple(sorted(order[:size])): order for order in _SORT_ORDERS for size in range(4)
}


def _subtotal_contributions(
    df: DataFrame, id_col: str, count_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Compute each dimension combination's contribution to the distinct ``id_col`` count of every grouping set.

    ``df`` must have one row per ID and dimension combination. For each grouping set, only an ID's
    first row in a group adds to ``count_col``, which makes distinct counts additive like ``sums``.
    """
    first_row_flags, subtotal_structs = {}, []
    for index, (grouping_set, sort_order) in enumerate(_SUBTOTALS.items()):
        key = F.struct(id_col, *grouping_set)
        first_row_flags[f"first_{index}"] = ~key.eqNullSafe(
            F.lag(key).over(Window.partitionBy(id_col).orderBy(*sort_order))
        )
        dimension_cols = [
            F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
            for name in DIMENSIONS
        ]
        subtotal_structs.append(
            F.struct(*dimension_cols, F.col(f"first_{index}").alias(count_col))
        )
    aggregates = {name: F.count_if(name) for name in first_row_flags} | dict(sums)
    return (
        df.withColumns(first_row_flags)
        .groupBy(*DIMENSIONS)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(F.inline(F.array(*subtotal_structs)), *sums)
    )


def district_cuisine_totals(orders: DataFrame, shop: DataFrame) -> DataFrame:
    """Aggregate orders, amounts and exact distinct shop and buyer counts; a null dimension means "all".

    A cube with two distinct counts would shuffle up to 24 copies of the orders, so only pre-aggregated
    counts are expanded into grouping sets. Skew is bounded: no shop or buyer has more rows than the result.
    """
    shop_dims = shop.select("shop_id", folded("district"), folded("biz_type"))
    sums = {
        "pay_orders": total("pay_orders"),
        **{name: money_sum_or_zero(name) for name in DAILY_AMOUNTS},
    }
    sales = (
        orders.groupBy("shop_id", folded("channel"))
        .agg(order_count(), *order_amount_sums())
        .join(shop_dims, "shop_id")
    )
    buyers = (
        lookup(
            orders.filter(F.col("user_id").isNotNull()),
            shop_dims,
            ["shop_id"],
            spread_by=["order_id"],
            how="inner",
        )
        .select("user_id", "district", "biz_type", folded("channel"))
        .distinct()
    )
    counts = {"shop_cnt": total("shop_cnt"), "buyer_cnt": total("buyer_cnt")}
    return (
        _subtotal_contributions(sales, "shop_id", "shop_cnt", sums)
        .unionByName(
            _subtotal_contributions(buyers, "user_id", "buyer_cnt", {}),
            allowMissingColumns=True,
        )
        .groupBy(*DIMENSIONS)
        .agg(*[expr.alias(name) for name, expr in (sums | counts).items()])
        .select(*DIMENSIONS, "pay_orders", *counts, *DAILY_AMOUNTS)
        .withColumn("writeoff_rate", float_ratio("writeoff_gmv", "pay_gmv"))
    )
