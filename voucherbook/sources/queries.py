"""Queries that read, load and export warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.sources import conform, csv_files, tables
from voucherbook.sources.scratch import scratch_path
from voucherbook.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the SKU table with its declared schema."""
    return tables.read_table(spark, data_dir, "sku")


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform unpriced intake messages to the order schema, using defaults for missing columns."""
    intake = tables.read_table(spark, data_dir, "order_intake")
    return conform.conform_table(intake, "voucher_order").drop("created_at")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the traffic table into a warehouse, partitioned by day, and return it as stored."""
    traffic = tables.read_table(spark, data_dir, "traffic_daily")
    return tables.load_table(traffic, "traffic_daily", Warehouse.temporary(spark))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shop table as CSV, sorted by district, and read the files back."""
    sorted_shops = tables.read_table(spark, data_dir, "shop").orderBy(
        "district", "shop_id"
    )
    path = scratch_path(spark, "shop-directory")
    csv_files.export_report_csv(sorted_shops, path)
    return csv_files.read_csv(spark, path, sorted_shops.schema)
