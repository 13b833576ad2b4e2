"""Sale-day order lift and subsidy budget allocation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, is_flag_set, total
from voucherbook.functions.dates import DEFAULT_SALE_CALENDAR, SaleCalendar
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.lookup import lookup
from voucherbook.operators.ordered import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from voucherbook.operators.periods import pay_date, recent_orders
from voucherbook.pricing.prices import SUBSIDY_CAP_RATE
from voucherbook.sources.scratch import materialize


def promotion_lift(
    orders: DataFrame,
    sku: DataFrame,
    sale_calendar: SaleCalendar = DEFAULT_SALE_CALENDAR,
) -> DataFrame:
    """Compute the ratio of daily orders on sale days to other days, by channel, for promoted and regular SKUs."""
    day = pay_date(orders)
    sale_days = F.array_size(F.filter("days", sale_calendar.is_sale_day))
    day_counts = orders.agg(F.sequence(F.min(day), F.max(day)).alias("days")).select(
        F.struct(
            sale_days.alias("sale_days"),
            (F.array_size("days") - sale_days).alias("other_days"),
        )
    )
    day_filters = {"sale": F.col("on_sale"), "other": ~F.col("on_sale")}
    measures = {
        **{
            f"{day_type}_orders": total(F.when(condition, F.col("orders")))
            for day_type, condition in day_filters.items()
        },
        **{
            f"{day_type}_gmv": money_sum_or_zero("paid", condition)
            for day_type, condition in day_filters.items()
        },
        **{
            f"{day_type}_subsidy": money_sum_or_zero("subsidy", condition)
            for day_type, condition in day_filters.items()
        },
    }
    return (
        orders.groupBy(
            "sku_id", folded("channel"), sale_calendar.is_sale_day(day).alias("on_sale")
        )
        .agg(
            F.count("*").alias("orders"),
            money_sum_or_zero("user_pay").alias("paid"),
            money_sum_or_zero("platform_subsidy").alias("subsidy"),
        )
        .join(sku, "sku_id")
        .groupBy("channel", is_flag_set("is_activity_sku").alias("is_activity"))
        .agg(*[value.alias(name) for name, value in measures.items()])
        .withColumn("calendar", day_counts.scalar())
        .select("channel", "is_activity", "calendar.*", *measures)
        .withColumn(
            "order_lift",
            float_ratio(
                float_ratio("sale_orders", "sale_days"),
                float_ratio("other_orders", "other_days"),
            ),
        )
    )


def subsidy_budget_allocation(
    orders: DataFrame,
    shop: DataFrame,
    days: int = 30,
    cap_rate: Decimal = SUBSIDY_CAP_RATE,
) -> DataFrame:
    """Allocate each district's recent subsidy to its SKUs in proportion to redemptions, up to a per-SKU cap.

    Uses water-filling: a SKU gets ``min(cap, redemptions * level)``. SKUs are sorted by the level at
    which they reach their cap. Each one gives a candidate level by assuming that all preceding SKUs are
    capped and dividing the remaining budget among the rest. No candidate exceeds the true level and one
    equals it, so the level is their maximum and no iteration is needed.
    """
    recent = recent_orders(orders, days)
    shop_sku_totals = recent.groupBy("shop_id", "sku_id").agg(
        F.count_if(is_flag_set("writeoff_status")).alias("redemptions"),
        F.sum(F.col("original_price") * F.col("quantity")).alias("list_value"),
        money_sum_or_zero("platform_subsidy").alias("subsidy"),
    )
    district_skus = (
        lookup(
            shop_sku_totals,
            shop.select("shop_id", "district"),
            ["shop_id"],
            spread_by=["sku_id"],
            how="inner",
            source=recent,
        )
        .groupBy(folded("district"), "sku_id")
        .agg(
            F.sum("redemptions").alias("redemptions"),
            F.greatest(F.sum("list_value") * F.lit(cap_rate), F.lit(0)).alias("cap"),
            money_sum_or_zero("subsidy").alias("subsidy"),
        )
    )
    numbered = with_row_number(
        district_skus,
        ["district", float_ratio("cap", "redemptions").asc_nulls_last(), "sku_id"],
    )
    district_totals = materialize(
        numbered.groupBy("district").agg(
            F.greatest(money_sum_or_zero("subsidy"), F.lit(0)).alias("budget"),
            F.sum("redemptions").alias("weight"),
        )
    )
    preceding_totals = {
        "full_caps": RunningAggregate(F.sum, F.col("cap"), lag=1),
        "full_weight": RunningAggregate(F.sum, F.col("redemptions"), lag=1),
    }
    candidate_level = float_ratio(
        F.col("budget") - F.coalesce("full_caps", F.lit(0)),
        F.col("weight") - F.coalesce("full_weight", F.lit(0)),
    )
    levels = materialize(
        with_running_aggregates(
            lookup(numbered, district_totals, ["district"], spread_by=["sku_id"]),
            ["district"],
            preceding_totals,
        )
        .groupBy("district", "budget")
        .agg(F.coalesce(F.max(candidate_level), F.lit(0.0)).alias("level"))
    )
    return lookup(numbered, levels, ["district"], spread_by=["sku_id"]).select(
        "district",
        "sku_id",
        "redemptions",
        F.col("cap").cast("double"),
        F.col("budget").cast("double"),
        F.least(
            F.col("cap").cast("double"), F.col("redemptions") * F.col("level")
        ).alias("allocation"),
    )
