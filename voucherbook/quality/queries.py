"""Data quality queries over a directory of tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.quality import audits, constraints
from voucherbook.sources.schemas import TABLES, TRAFFIC_DAILY, VOUCHER_ORDER
from voucherbook.sources.tables import read_table, read_tables

# Columns that should be unique in each table. For feeds, these identify the entity rather than the message.
BUSINESS_KEYS = {
    "voucher_order": VOUCHER_ORDER.key,
    "traffic_daily": TRAFFIC_DAILY.key,
    "order_intake": ("order_id",),
    "voucher_event": ("order_id", "event_type"),
}
CHILD_TABLES = (
    "sku",
    "voucher_order",
    "traffic_daily",
    "order_intake",
    "voucher_event",
)
TYPED_FEEDS = ("order_intake", "voucher_event", "shop_update")


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in orders, traffic, incoming orders and notices."""
    return _union_all(
        _with_labels(
            constraints.check_primary_key(read_table(spark, data_dir, name), key),
            table_name=name,
        )
        for name, key in BUSINESS_KEYS.items()
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop, SKU and order IDs that are referenced but missing from their parent tables."""
    violations = []
    for name in CHILD_TABLES:
        for foreign_key, parents in TABLES[name].parents.items():
            parent_keys = _union_all(
                parent.select(foreign_key)
                for parent in read_tables(spark, data_dir, *parents)
            )
            orphans = constraints.check_foreign_key(
                read_table(spark, data_dir, name), parent_keys, foreign_key
            )
            violations.append(
                _with_labels(orphans, table_name=name, column_name=foreign_key)
            )
    return _union_all(violations)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each feed's required columns."""
    return _union_all(
        _with_labels(
            constraints.check_not_null(feed, TABLES[name].required), table_name=name
        )
        for name, feed in zip(TYPED_FEEDS, read_tables(spark, data_dir, *TYPED_FEEDS))
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's violations of the maximum length, allowed value and range rules."""
    return _union_all(
        _with_labels(constraints.check_domains(feed, name), table_name=name)
        for name, feed in zip(TYPED_FEEDS, read_tables(spark, data_dir, *TYPED_FEEDS))
    )


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that are internally inconsistent, conflict with their SKU, or are likely duplicates."""
    return audits.order_consistency_audit(
        *read_tables(spark, data_dir, "voucher_order", "sku")
    )


def traffic_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by day and channel where funnel metrics rely on missing or implausible traffic data."""
    return audits.traffic_order_coverage(
        *read_tables(spark, data_dir, "traffic_daily", "voucher_order")
    )


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to five orders per shop and channel for manual settlement checks."""
    return audits.order_audit_sample(read_table(spark, data_dir, "voucher_order"))
