"""Streaming jobs for order pricing and hourly channel totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from voucherbook.functions.columns import folded
from voucherbook.functions.dates import hour_start
from voucherbook.functions.money import MONEY_TYPE, PRICE_TYPE, money_sum_or_zero
from voucherbook.functions.outcomes import order_count
from voucherbook.functions.ratios import float_ratio
from voucherbook.pricing.prices import PRICED_AMOUNTS, price_orders
from voucherbook.sources.schemas import ORDER_INTAKE, TIMESTAMP
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import Load, Warehouse
from voucherbook.streaming.sinks import (
    KeyedTable,
    append_by_day,
    deduplicate_messages,
    warehouse_sink,
)

PRICED_MESSAGES = "order_intake_priced"
UNPRICED_MESSAGES = "order_intake_unpriced"
PRICED_COLUMNS = {
    **ORDER_INTAKE.columns,
    "sku_shop_id": "bigint",
    **dict.fromkeys(("original_price", "deal_price", *PRICED_AMOUNTS), PRICE_TYPE),
}

CHANNEL_HOURLY = KeyedTable(
    "channel_hourly",
    {
        "hour_start": TIMESTAMP,
        "channel": "string",
        "account_type": "string",
        "pay_orders": "bigint",
        "pay_gmv": MONEY_TYPE,
        "platform_subsidy": MONEY_TYPE,
        "aov": "double",
    },
    key=("hour_start", "channel", "account_type"),
)


def order_pricing(
    warehouse: Warehouse, intake: DataFrame, sku: DataFrame
) -> DataStreamWriter:
    """Deduplicate, price and store intake messages, quarantining unpriceable ones with a rejection reason."""
    rejection_reason = (
        F.when(F.col("pay_time").isNull(), "missing_value")
        .when(F.col("sku_shop_id").isNull(), "unknown_sku")
        .otherwise("unpriceable")
    )

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        # Run the join outside the stream's session so that AQE can split the skewed partition of a hot SKU.
        priced_df = price_orders(materialize(batch_df, warehouse.spark), sku)
        has_price = F.col("user_pay").isNotNull()
        rejected_df = priced_df.filter(~has_price).select(
            *ORDER_INTAKE.columns, rejection_reason.alias("status")
        )
        append_by_day(
            load,
            PRICED_MESSAGES,
            priced_df.filter(has_price).select(*PRICED_COLUMNS),
            "received_at",
        )
        append_by_day(load, UNPRICED_MESSAGES, rejected_df, "received_at")

    return warehouse_sink(
        deduplicate_messages(intake, "intake_id"),
        warehouse,
        "order_pricing",
        "append",
        write_batch,
    )


def priced_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the priced messages by payment date and the shop that owns the SKU."""
    return (
        warehouse.read(PRICED_MESSAGES, PRICED_COLUMNS)
        .groupBy(
            F.to_date("pay_time").alias("dt"), F.col("sku_shop_id").alias("shop_id")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("quantity").alias("units"),
            money_sum_or_zero("merchant_discount").alias("merchant_discount"),
            money_sum_or_zero("platform_subsidy").alias("platform_subsidy"),
            money_sum_or_zero("user_pay").alias("pay_gmv"),
        )
    )


def channel_gmv(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain sales and subsidy totals per hour, channel and account type in ``CHANNEL_HOURLY``."""
    hourly_df = (
        orders.groupBy(
            hour_start("pay_time").alias("hour_start"),
            folded("channel"),
            folded("account_type"),
        )
        .agg(
            order_count(),
            money_sum_or_zero("user_pay").alias("pay_gmv"),
            money_sum_or_zero("platform_subsidy").alias("platform_subsidy"),
        )
        .withColumn("aov", float_ratio("pay_gmv", "pay_orders"))
    )
    return warehouse_sink(
        hourly_df, warehouse, "channel_gmv", "update", CHANNEL_HOURLY.apply
    )
