"""Load the ledger used as input to reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from voucherbook.operators.periods import (
    latest_date,
    latest_pay_date,
    filter_trailing_days,
)
from voucherbook.settlement.ledger import recent_ledger
from voucherbook.sources.ledger_status import get_unsettled_sources
from voucherbook.sources.schemas import SHOP_METRIC, VOUCHER_ORDER
from voucherbook.sources.tables import read_tables
from voucherbook.sources.warehouse import Warehouse


def read_recent_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """Return the last 30 days of the ledger and an inexpensive expression for its latest date.

    Uses the warehouse's stored ledger if it is up to date with the stored orders and shops. If it is
    stale or missing, the ledger is computed from the orders.
    """
    warehouse = Warehouse(spark, data_dir)
    is_stale = warehouse.folders(VOUCHER_ORDER.name) and get_unsettled_sources(
        warehouse
    )
    if warehouse.folders(SHOP_METRIC.name) and not is_stale:
        stored_ledger = warehouse.read(SHOP_METRIC.name)
        return filter_trailing_days(stored_ledger, "stat_date"), latest_date(
            stored_ledger, "stat_date"
        )
    orders, shop = read_tables(spark, data_dir, "voucher_order", "shop")
    return recent_ledger(orders, shop), latest_pay_date(orders)
