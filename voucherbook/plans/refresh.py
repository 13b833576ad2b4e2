"""Full refresh of the warehouse from its source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.ingest.quarantine import quarantine_table_name
from voucherbook.operators.lookup import lookup
from voucherbook.plans.concurrency import run_concurrently
from voucherbook.quality.constraints import any_null, check_foreign_key
from voucherbook.settlement.ledger import settlement_ledger
from voucherbook.sources.ledger_status import mark_rebuilt
from voucherbook.sources.schemas import (
    SHOP,
    SHOP_METRIC,
    SKU,
    TRAFFIC_DAILY,
    VOUCHER_ORDER,
    WAREHOUSE_TABLES,
    Table,
)
from voucherbook.sources.scratch import materialize
from voucherbook.sources.tables import read_table
from voucherbook.sources.warehouse import Load, Warehouse, warehouse_job

# The column summed as each table's control total, used to verify that a load is complete.
CONTROL_COLUMNS = {
    "shop": "avg_price",
    "sku": "deal_price",
    "voucher_order": "user_pay",
    "traffic_daily": "exposure",
    "shop_metric": "settlement_amount",
}


class DuplicateKeyError(ValueError):
    """Raised when a source table has a duplicate primary key. There is no tiebreaker, so nothing is published."""


def _with_rejection_reason(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``rejection`` reason column, which is null for valid rows.

    Orphaned foreign keys are found from the key column alone. There are normally few, so the wide
    rows can then be flagged without a shuffle.
    """
    rejection = F.when(any_null(table.required), "missing_value")
    flagged = df
    for foreign_key, (parent,) in table.parents.items():
        reason = f"unknown_{parent}"
        orphans = check_foreign_key(df, parents[parent], foreign_key).toDF(
            foreign_key, reason
        )
        flagged = lookup(
            flagged, materialize(orphans), [foreign_key], spread_by=table.key, source=df
        )
        rejection = rejection.when(F.col(reason).isNotNull(), reason)
    return flagged.select(*table.columns, rejection.alias("rejection"))


def _reload_table(
    load: Load, source_dir: str, table: Table, **parents: DataFrame
) -> DataFrame:
    df = _with_rejection_reason(
        read_table(load.warehouse.spark, source_dir, table.name), table, parents
    )
    load.replace(
        quarantine_table_name(table.name), df.filter(F.col("rejection").isNotNull())
    )
    stored = load.replace(
        table.name, df.filter(F.col("rejection").isNull()).drop("rejection")
    )
    if duplicate := stored.groupBy(*table.key).count().filter("count > 1").first():
        raise DuplicateKeyError(f"{table.name} repeats a key: {duplicate.asDict()}")
    return stored


@warehouse_job
def refresh_warehouse(warehouse: Warehouse, source_dir: str) -> None:
    """Overwrite the four base tables with the valid rows from ``source_dir`` and derive the ledger.

    Rows with a null required column or no loaded parent row go to ``TABLE_quarantine``. All tables
    are published atomically, so orders are never visible without their ledger. Any daily close in
    progress is reset, since its state belongs to the ledger being replaced.
    """
    with warehouse.load() as load:
        shop = _reload_table(load, source_dir, SHOP)

        def reload_sales() -> None:
            sku = _reload_table(load, source_dir, SKU, shop=shop)
            orders = _reload_table(load, source_dir, VOUCHER_ORDER, shop=shop, sku=sku)
            load.replace(SHOP_METRIC.name, settlement_ledger(orders, shop))

        run_concurrently(
            warehouse.spark,
            [
                reload_sales,
                lambda: _reload_table(load, source_dir, TRAFFIC_DAILY, shop=shop),
            ],
        )
        mark_rebuilt(load)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count, rejected row count, shop count, date range and control total."""

    def compute_totals(table: Table) -> DataFrame:
        date_col = F.col(table.day) if table.day else F.lit(None).cast("date")
        rejected_count = (
            warehouse.read(quarantine_table_name(table.name), table.columns)
            .agg(F.count("*"))
            .scalar()
        )
        control_total = F.coalesce(
            F.sum(F.col(CONTROL_COLUMNS[table.name]).cast("decimal(22,2)")), F.lit(0)
        )
        totals = warehouse.read(table.name).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("shop_id").alias("shop_cnt"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            control_total.cast("decimal(28,2)").alias("control_total"),
        )
        table_name = F.lit(table.name).alias("table_name")
        return totals.select(
            table_name,
            "row_count",
            rejected_count.alias("rejected_rows"),
            *totals.columns[1:],
        )

    return reduce(DataFrame.unionByName, map(compute_totals, WAREHOUSE_TABLES.values()))
