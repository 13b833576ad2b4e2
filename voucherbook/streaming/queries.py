"""Run each streaming job over all available input in a data directory, writing to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.sources.tables import read_table, stream_table
from voucherbook.sources.warehouse import Warehouse
from voucherbook.streaming import bursts, ledger, sales, vouchers
from voucherbook.streaming.sinks import run_available_now


def stream_order_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price incoming orders as they arrive, and return the stored totals per day and shop."""
    warehouse = Warehouse.temporary(spark)
    intake_df = stream_table(spark, data_dir, "order_intake")
    run_available_now(
        sales.order_pricing(warehouse, intake_df, read_table(spark, data_dir, "sku"))
    )
    return sales.priced_totals(warehouse)


def stream_channel_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of hourly sales and subsidy per channel and account type."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        sales.channel_gmv(warehouse, stream_table(spark, data_dir, "voucher_order"))
    )
    return sales.CHANNEL_HOURLY.read(warehouse)


def stream_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live settlement ledger, recomputing rebates when late orders change when a target is reached."""
    warehouse = Warehouse.temporary(spark)
    orders_df = stream_table(spark, data_dir, "voucher_order")
    run_available_now(
        ledger.settlement_ledger(
            warehouse, orders_df, read_table(spark, data_dir, "shop")
        )
    )
    return ledger.LIVE_LEDGER.read(warehouse)


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track impulse buying: consecutive orders by the same user at most 30 minutes apart."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        bursts.purchase_bursts(
            warehouse, stream_table(spark, data_dir, "voucher_order")
        )
    )
    return bursts.current_bursts(warehouse)


def stream_voucher_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each voucher's current state; multiple redemption events indicate a duplicate scan."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        vouchers.voucher_state(
            warehouse, stream_table(spark, data_dir, "voucher_event")
        )
    )
    return vouchers.VOUCHER_STATES.read(warehouse)


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on shops with at least three refunds, and more refunds than redemptions, within 24 hours."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        vouchers.refund_alerts(
            warehouse, stream_table(spark, data_dir, "voucher_event")
        )
    )
    return vouchers.REFUND_ALERTS.read(warehouse)


def stream_redemption_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to the redemptions that follow within 15 days, keeping unmatched payments."""
    warehouse = Warehouse.temporary(spark)
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("order_intake", "voucher_event")
    ]
    run_available_now(vouchers.redemption_match(warehouse, *streams))
    return vouchers.REDEMPTION_MATCHES.read(warehouse)
