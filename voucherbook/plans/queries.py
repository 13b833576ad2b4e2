"""Dry runs of the warehouse jobs. Each runs against a temporary warehouse and returns what it wrote."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.ingest.notices import apply_notices, get_earliest_notices
from voucherbook.operators.periods import fetch_latest_pay_date
from voucherbook.plans import (
    closing,
    expiry,
    nightly,
    orders,
    publishing,
    refresh,
    upserts,
)
from voucherbook.plans.concurrency import run_concurrently
from voucherbook.pricing.lifecycle import OUTCOME_COLUMNS
from voucherbook.settlement.ledger import settlement_ledger
from voucherbook.sources.conform import with_missing_columns
from voucherbook.sources.schemas import (
    SHOP,
    SHOP_ATTRIBUTES,
    SKU,
    TIMESTAMP,
    TRAFFIC_DAILY,
)
from voucherbook.sources.tables import load_table, read_table, read_tables
from voucherbook.sources.warehouse import Warehouse


def _copy_to_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        run_concurrently(
            spark,
            [
                partial(load.copy, name, read_table(spark, data_dir, name))
                for name in table_names
            ],
        )
    return warehouse


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load all base tables, derive the ledger, and return the control totals."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_warehouse(warehouse, data_dir)
    return refresh.control_totals(warehouse)


def order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid incoming orders with their prices and outcomes, and return the new rows."""
    warehouse = _copy_to_warehouse(spark, data_dir, "voucher_order", "shop", "sku")
    appended = orders.load_orders(
        warehouse, *read_tables(spark, data_dir, "order_intake", "voucher_event")
    )
    return appended.drop("created_at", "pay_date")


def order_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving notices into the stored orders, and return every order's resulting outcomes."""
    warehouse = _copy_to_warehouse(spark, data_dir, "voucher_order")
    orders.merge_notices(warehouse, read_table(spark, data_dir, "voucher_event"))
    return with_missing_columns(
        warehouse.read("voucher_order"), {"changed": "boolean"}
    ).select(
        "order_id",
        *[
            name
            for time_col, flag_col, amount_col in OUTCOME_COLUMNS
            for name in (flag_col, time_col, amount_col)
        ],
        "refund_reason",
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )


def shop_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shop updates in effective-time order, and return the merged table."""
    warehouse = _copy_to_warehouse(spark, data_dir, "shop")
    upserts.upsert_shops(warehouse, read_table(spark, data_dir, "shop_update"))
    merged = upserts.read_merged_rows(warehouse, SHOP, effective_at=TIMESTAMP)
    return merged.select("shop_id", *SHOP_ATTRIBUTES, "effective_at", "action")


def sku_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the merchants' catalogue uploads, and return the merged SKU table."""
    warehouse = _copy_to_warehouse(spark, data_dir, "sku", "shop")
    upserts.upsert_skus(warehouse, read_table(spark, data_dir, "sku_upload"))
    return upserts.read_merged_rows(warehouse, SKU)


def traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected traffic rows from the feed, and return the merged traffic table."""
    warehouse = _copy_to_warehouse(spark, data_dir, "traffic_daily", "shop")
    upserts.upsert_traffic(warehouse, read_table(spark, data_dir, "traffic_feed"))
    return upserts.read_merged_rows(warehouse, TRAFFIC_DAILY, feed_id="bigint")


def ledger_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the ledger three days before the latest pay date, close each later day, and return the shop state."""
    paid_orders, shop = read_tables(spark, data_dir, "voucher_order", "shop")
    warehouse = Warehouse.temporary(spark)
    latest_pay_date = fetch_latest_pay_date(paid_orders)
    closing.open_books(
        warehouse, paid_orders, shop, latest_pay_date - timedelta(days=3)
    )
    closing.close_day(warehouse, paid_orders, shop, latest_pay_date)
    return warehouse.read(closing.SHOP_STATE)


def ledger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger, restate it for late-arriving notices, and return the resulting adjustments."""
    paid_orders, events, shop = read_tables(
        spark, data_dir, "voucher_order", "voucher_event", "shop"
    )
    warehouse = Warehouse.temporary(spark)
    load_table(settlement_ledger(paid_orders, shop), closing.LEDGER, warehouse)
    return closing.restate_ledger(
        warehouse, apply_notices(paid_orders, get_earliest_notices(events)), shop
    )


def report_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve standard reports, and return each one's row count and total GMV."""
    target = Warehouse.temporary(spark)
    publishing.run_report_suite(target, data_dir, run_id="trial")
    return publishing.report_totals(target)


def report_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop tiers and settlement quality as CSV, and return the records read back in file order."""
    target = Warehouse.temporary(spark)
    return publishing.read_snapshot_records(
        target, publishing.export_snapshots(target, data_dir)
    )


def nightly_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five feeds, restate the ledger, republish the reports, and return each shop's control totals."""
    warehouse = _copy_to_warehouse(
        spark, data_dir, "shop", "sku", "voucher_order", "traffic_daily"
    )
    closing.open_books(
        warehouse, *read_tables(spark, data_dir, "voucher_order", "shop")
    )
    previous_ledger = warehouse.read(closing.LEDGER)
    nightly.update_warehouse(warehouse, data_dir)
    return nightly.shop_control_totals(warehouse, previous_ledger)


def expired_voucher_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund vouchers left unredeemed for 15 days, unless a notice is pending, and restate the ledger."""
    warehouse = _copy_to_warehouse(spark, data_dir, "voucher_order", "shop")
    closing.open_books(
        warehouse, *read_tables(spark, data_dir, "voucher_order", "shop")
    )
    expiry.refund_expired(warehouse, read_table(spark, data_dir, "voucher_event"))
    return expiry.expiry_report(warehouse)
