"""Ingestion queries over a directory of tables. All writes go to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.ingest import intake, shop_terms, text_feeds
from voucherbook.ingest.quarantine import write_to_quarantine
from voucherbook.sources.scratch import materialize
from voucherbook.sources.tables import load_table, read_table, read_tables
from voucherbook.sources.warehouse import Warehouse


def _quarantine_invalid_rows(parsed: DataFrame, feed: str) -> DataFrame:
    messages = materialize(parsed)
    with Warehouse.temporary(parsed.sparkSession).load() as load:
        write_to_quarantine(
            load, feed, messages.filter(F.col("status") != text_feeds.STATUS_OK)
        )
    return messages


def conform_traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON traffic message into a typed record, or report why it was quarantined."""
    parsed = text_feeds.conform_traffic_feed(
        read_table(spark, data_dir, "traffic_feed")
    )
    return _quarantine_invalid_rows(parsed, "traffic_feed").drop(
        "payload", "received_at"
    )


def read_sku_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded CSV line into a typed SKU record, or report why it was quarantined."""
    parsed = text_feeds.read_sku_upload(read_table(spark, data_dir, "sku_upload"))
    return _quarantine_invalid_rows(parsed, "sku_upload").drop(
        "csv_line", "received_at"
    )


def order_intake_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming order messages, store the accepted and rejected ones, and return each verdict."""
    validated = intake.validate_intake(
        *read_tables(spark, data_dir, "order_intake", "voucher_order", "shop", "sku")
    )
    with Warehouse.temporary(spark).load() as load:
        intake.write_validation_results(load, validated)
    return validated.select("intake_id", "order_id", "copies", "verdict")


def shop_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each shop's agreement terms."""
    history = shop_terms.shop_terms_history(
        *read_tables(spark, data_dir, "shop", "shop_update")
    )
    return load_table(history, "shop_terms_history", Warehouse.temporary(spark))


def gmv_by_terms_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each shop's sales and redemptions by its agreement status at payment time."""
    return shop_terms.gmv_by_terms_at_payment(
        *read_tables(spark, data_dir, "voucher_order", "shop", "shop_update")
    )
