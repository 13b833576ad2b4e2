"""Pricing queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.pricing import lifecycle, prices
from voucherbook.sources.tables import load_table, read_table, read_tables
from voucherbook.sources.warehouse import Warehouse


def tag_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each traffic row falls on a sale day or on its channel's boost day."""
    traffic = read_table(spark, data_dir, "traffic_daily")
    exposures = traffic.select(
        "stat_date", "shop_id", "channel", "account_type", "exposure"
    )
    return prices.tag_promotions(exposures, "stat_date")


def sku_subsidy_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's standard subsidy cap with its stored cap."""
    return prices.sku_subsidy_cap(read_table(spark, data_dir, "sku"))


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount, subsidy and payment for each intake message with a pay time and a known SKU."""
    intake, sku = read_tables(spark, data_dir, "order_intake", "sku")
    messages = intake.select(
        "intake_id", "order_id", "sku_id", "quantity", "offered_subsidy", "pay_time"
    )
    return (
        prices.price_orders(messages.distinct(), sku)
        .filter("pay_time IS NOT NULL AND deal_price IS NOT NULL")
        .select(
            "intake_id",
            "order_id",
            "sku_id",
            "original_price",
            "deal_price",
            "quantity",
            *prices.PRICED_AMOUNTS,
        )
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders with flags and amounts derived from their timestamps, and return the corrected ones."""
    orders = read_table(spark, data_dir, "voucher_order")
    load_table(
        lifecycle.order_lifecycle(orders), "voucher_order", Warehouse.temporary(spark)
    )
    return lifecycle.lifecycle_corrections(orders)
