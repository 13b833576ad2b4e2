"""Automatic refunds for vouchers that expired without being redeemed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import is_flag_set
from voucherbook.operators.periods import fetch_latest_pay_date
from voucherbook.plans.closing import LEDGER, restate_changes
from voucherbook.plans.orders import ORDERS, get_pending_events
from voucherbook.pricing.lifecycle import OUTCOME_COLUMNS
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import (
    Warehouse,
    collect_distinct_dates,
    warehouse_job,
)

VOUCHER_VALIDITY_DAYS = 15
# In English: "Automatic refund, customer did not visit the shop".
EXPIRY_REASON = "未到店自动退款"
# Tables of all orders this job has ever refunded, and of the orders it put on hold in its latest run.
REFUNDED = "expired_voucher_refunded"
HELD = "expired_voucher_held"


def _is_open() -> Column:
    """Return true for orders with no timestamp, flag or amount indicating a redemption or refund."""
    has_outcome = [
        F.col(time).isNotNull() | is_flag_set(flag) | (F.col(amount) > 0)
        for time, flag, amount in OUTCOME_COLUMNS
    ]
    return ~F.coalesce(has_outcome[0] | has_outcome[1], F.lit(False))


@warehouse_job
def refund_expired(
    warehouse: Warehouse, events: DataFrame, today: date | None = None
) -> None:
    """Fully refund the open orders that have expired by ``today``, and restate the ledger.

    A voucher is valid for ``VOUCHER_VALIDITY_DAYS`` full days after its pay date and is refunded as of midnight
    at the end of that period. It is put on hold if an unmerged notice in ``events`` reports an outcome.
    ``today`` defaults to the latest pay date. Only pay date partitions with a refund are rewritten. The job is
    idempotent: refunded orders are no longer open, so a rerun only completes any pending ledger restatement.
    """
    orders = warehouse.read(ORDERS)
    cutoff_date = F.date_sub(
        F.lit(today or fetch_latest_pay_date(orders)), VOUCHER_VALIDITY_DAYS + 1
    )
    notice_flags = (
        get_pending_events(warehouse, events)
        .select("order_id", F.lit(True).alias("noticed"))
        .distinct()
    )
    expired = orders.filter((F.col("pay_date") <= cutoff_date) & _is_open()).select(
        "order_id", "pay_date"
    )
    expired = materialize(expired.join(notice_flags, "order_id", "left"))

    refund_values = {
        "refund_status": F.lit(1),
        "refund_time": F.date_add("pay_date", VOUCHER_VALIDITY_DAYS + 1).cast(
            "timestamp_ntz"
        ),
        "refund_amount": F.col("user_pay"),
        "refund_reason": F.lit(EXPIRY_REASON),
    }
    with warehouse.load() as load:
        load.replace(HELD, expired.filter("noticed").drop("noticed"))
        to_refund = load.append(
            REFUNDED, expired.filter("noticed IS NULL").drop("noticed")
        )
        if affected_dates := collect_distinct_dates(to_refund, "pay_date"):
            refund_flags = to_refund.select("order_id", F.lit(True).alias("due"))
            flagged_orders = orders.filter(F.col("pay_date").isin(affected_dates)).join(
                refund_flags, "order_id", "left"
            )
            updates = {
                name: F.when(F.col("due"), value).otherwise(F.col(name))
                for name, value in refund_values.items()
            }
            load.replace_days(
                ORDERS, affected_dates, flagged_orders.withColumns(updates).drop("due")
            )
    restate_changes(warehouse, warehouse.read(ORDERS), warehouse.read("shop"))


def expiry_report(warehouse: Warehouse) -> DataFrame:
    """Return the refunded and held orders as stored, each with its shop's settlement amount for the pay date."""
    refunded, held = (
        warehouse.read(table).select("order_id", F.lit(action).alias("action"))
        for table, action in ((REFUNDED, "refunded"), (HELD, "held"))
    )
    daily_settlements = warehouse.read(LEDGER).select(
        "shop_id",
        F.col("stat_date").alias("pay_date"),
        F.col("settlement_amount").alias("day_settlement"),
    )
    report = (
        warehouse.read(ORDERS)
        .join(refunded.union(held), "order_id")
        .join(daily_settlements, ["shop_id", "pay_date"], "left")
    )
    refund_cols = ("refund_status", "refund_time", "refund_amount", "refund_reason")
    return report.select(
        "order_id", "shop_id", "pay_date", "action", *refund_cols, "day_settlement"
    )
