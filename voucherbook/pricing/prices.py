"""Promotion tagging, subsidy caps and order pricing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import with_pushdown_barrier, folded, is_flag_set
from voucherbook.functions.dates import (
    DEFAULT_SALE_CALENDAR,
    SaleCalendar,
    is_boost_day,
)
from voucherbook.functions.money import CENT, MONEY_TYPE, PRICE_TYPE
from voucherbook.operators.lookup import lookup

SUBSIDY_CAP_RATE = Decimal("0.10")
MINIMUM_CHARGE = CENT

PRICED_AMOUNTS = ("merchant_discount", "platform_subsidy", "user_pay")
_DEAL_PRICING_COLUMNS = (
    "is_activity_sku",
    "platform_subsidy_cap",
    "merchant_discount_rate",
)


def tag_promotions(
    df: DataFrame, date_col: str, sales: SaleCalendar = DEFAULT_SALE_CALENDAR
) -> DataFrame:
    """Add ``is_sale_day`` and, if ``df`` has a ``channel`` column, ``is_boost_day``."""
    tagged = df.withColumn("is_sale_day", sales.is_sale_day(date_col))
    if "channel" in df.columns:
        tagged = tagged.withColumn(
            "is_boost_day", is_boost_day(date_col, folded("channel"))
        )
    return tagged


def standard_subsidy_cap(rate: Decimal = SUBSIDY_CAP_RATE) -> Column:
    """Return the standard per-unit cap on the platform subsidy: ``rate`` times the list price."""
    return (F.col("original_price") * F.lit(rate)).cast(PRICE_TYPE)


def sku_subsidy_cap(sku: DataFrame, rate: Decimal = SUBSIDY_CAP_RATE) -> DataFrame:
    """Return each SKU's standard cap, its stored (negotiated) cap, and the excess over the standard."""
    standard_cap = standard_subsidy_cap(rate)
    stored_cap = F.col("platform_subsidy_cap")
    return sku.select(
        "sku_id",
        "shop_id",
        "original_price",
        standard_cap.alias("platform_subsidy_cap"),
        stored_cap.alias("stored_cap"),
        (stored_cap - standard_cap).cast(MONEY_TYPE).alias("cap_excess"),
    )


def price_orders(
    orders: DataFrame,
    sku: DataFrame,
    sales: SaleCalendar = DEFAULT_SALE_CALENDAR,
    source: DataFrame | None = None,
) -> DataFrame:
    """Enrich each paid order with its SKU's shop (``sku_shop_id``) and prices, and compute ``PRICED_AMOUNTS``.

    The merchant discount is rounded per unit. The platform subsidy is the full cap for a promoted SKU
    on a sale day, and otherwise the offered subsidy clamped between 0 and the cap. The user pays the
    remainder, with a minimum of one cent. No rows are dropped: the amounts are null if an order has
    no pay time, an unknown SKU, a quantity below 1, or an amount that overflows ``PRICE_TYPE``.
    ``source`` is the stored table that ``orders`` derives from, where hot SKU keys are cheaper to detect.
    """
    sku_pricing = sku.select(
        "sku_id",
        F.col("shop_id").alias("sku_shop_id"),
        "original_price",
        "deal_price",
        *_DEAL_PRICING_COLUMNS,
    )
    quantity = F.col("quantity")
    discount_rate, subsidy_cap, offered_subsidy = (
        F.coalesce(name, F.lit(Decimal(0)))
        for name in (
            "merchant_discount_rate",
            "platform_subsidy_cap",
            "offered_subsidy",
        )
    )
    is_on_sale = is_flag_set("is_activity_sku") & sales.is_sale_day(
        F.to_date("pay_time")
    )
    unit_discount = F.round(F.col("deal_price") * discount_rate, 2)
    unit_subsidy = F.when(is_on_sale, subsidy_cap).otherwise(
        F.greatest(F.least(offered_subsidy, subsidy_cap), F.lit(Decimal(0)))
    )

    discount = F.col("merchant_discount")
    subsidy = F.col("platform_subsidy")
    charge = F.greatest(
        F.col("deal_price") * quantity - discount - subsidy, F.lit(MINIMUM_CHARGE)
    )
    amounts_in_range = (
        discount.try_cast(PRICE_TYPE).isNotNull()
        & subsidy.try_cast(PRICE_TYPE).isNotNull()
    )
    user_pay = F.when(
        (quantity >= 1) & F.col("pay_time").isNotNull() & amounts_in_range,
        charge.try_cast(PRICE_TYPE),
    )
    is_priced = F.col("user_pay").isNotNull()

    id_col = "intake_id" if "intake_id" in orders.columns else "order_id"
    return (
        lookup(
            orders.drop("original_price", "deal_price"),
            sku_pricing,
            ["sku_id"],
            spread_by=[id_col],
            source=source,
        )
        .withColumn("quantity", F.coalesce(quantity, F.lit(1)))
        .withColumns(
            {
                "merchant_discount": unit_discount * quantity,
                "platform_subsidy": unit_subsidy * quantity,
            }
        )
        .withColumn("user_pay", with_pushdown_barrier(user_pay))
        .withColumns(
            {
                name: F.when(is_priced, F.col(name)).cast(PRICE_TYPE)
                for name in PRICED_AMOUNTS
            }
        )
        .drop(*_DEAL_PRICING_COLUMNS)
    )
