"""Nightly pipeline: ingest all five feeds, update the ledger, then publish the standard reports."""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import total
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.plans.closing import LEDGER, restate_changes
from voucherbook.plans.concurrency import run_concurrently
from voucherbook.plans.orders import ORDERS, load_orders, merge_notices
from voucherbook.plans.publishing import run_report_suite
from voucherbook.plans.upserts import upsert_shops, upsert_skus, upsert_traffic
from voucherbook.sources.schemas import FEEDS, WAREHOUSE_TABLES
from voucherbook.sources.tables import read_table
from voucherbook.sources.warehouse import Warehouse

_ROW_COUNT_ALIASES = {
    "sku": "sku_cnt",
    ORDERS: "pay_orders",
    "traffic_daily": "traffic_rows",
    LEDGER: "ledger_days",
}
_LEDGER_SUM_COLUMNS = (
    "pay_gmv",
    "writeoff_gmv",
    "refund_amount",
    "rebate_amount",
    "settlement_amount",
)


def update_warehouse(warehouse: Warehouse, feed_dir: str) -> None:
    """Ingest the feeds in ``feed_dir``, update the ledger and republish the twelve reports.

    Shops load before their SKUs and traffic, and SKUs before the orders priced from them. Rejected
    messages go to each feed's quarantine. Changed agreement terms apply retroactively, including to closed days.

    Every step is atomic and idempotent, so an interrupted run can simply be restarted.
    Reports run last, with a run id hashed from the tables' data folder paths, so they never read a stale
    ledger and are not rebuilt if nothing has changed.
    """
    spark = warehouse.spark
    feeds = {name: read_table(spark, feed_dir, name) for name in FEEDS}

    def update_sales() -> None:
        upsert_skus(warehouse, feeds["sku_upload"])
        load_orders(warehouse, feeds["order_intake"], feeds["voucher_event"])
        merge_notices(warehouse, feeds["voucher_event"])
        restate_changes(
            warehouse, warehouse.read(ORDERS), warehouse.read("shop"), all_days=True
        )

    upsert_shops(warehouse, feeds["shop_update"])
    run_concurrently(
        spark, [update_sales, lambda: upsert_traffic(warehouse, feeds["traffic_feed"])]
    )
    folder_listing = " ".join(
        folder for name in WAREHOUSE_TABLES for folder in warehouse.folders(name)
    )
    run_report_suite(
        warehouse,
        warehouse.location,
        run_id=f"nightly-{sha256(folder_listing.encode()).hexdigest()[:16]}",
    )


def shop_control_totals(warehouse: Warehouse, previous_ledger: DataFrame) -> DataFrame:
    """Return row counts, totals, settlement change and published settlement for each shop id in any table."""
    sources = {
        name: warehouse.read(name).select("shop_id") for name in ("shop", "sku", ORDERS)
    } | {
        "traffic_daily": warehouse.read("traffic_daily").select("shop_id", "exposure"),
        LEDGER: warehouse.read(LEDGER).select("shop_id", *_LEDGER_SUM_COLUMNS),
        "earlier": previous_ledger.select(
            "shop_id", F.col("settlement_amount").alias("earlier_settlement")
        ),
        "report": warehouse.read("settlement_quality").select(
            "shop_id", "settlement_amount_30d"
        ),
    }
    tagged_dfs = [df.withColumn("table", F.lit(name)) for name, df in sources.items()]
    current_amount, previous_amount = (
        F.coalesce(name, F.lit(0))
        for name in ("settlement_amount", "earlier_settlement")
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        .groupBy("shop_id")
        .agg(
            F.bool_or(F.col("table") == "shop").alias("in_shop"),
            *[
                F.count_if(F.col("table") == name).alias(count_col)
                for name, count_col in _ROW_COUNT_ALIASES.items()
            ],
            total("exposure").alias("exposure"),
            *[money_sum_or_zero(name).alias(name) for name in _LEDGER_SUM_COLUMNS],
            money_sum_or_zero(current_amount - previous_amount).alias(
                "settlement_change"
            ),
            F.max("settlement_amount_30d").alias("published_settlement_30d"),
        )
    )
