"""Jobs that maintain the order table: loading new orders, merging late notices and repairing outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.ingest.intake import (
    ACCEPTED,
    validate_intake,
    write_validation_results,
)
from voucherbook.ingest.notices import (
    apply_notices,
    get_earliest_notices,
    is_outcome_notice,
)
from voucherbook.operators.lookup import lookup
from voucherbook.operators.sieve import split_by_key_membership
from voucherbook.pricing.lifecycle import order_lifecycle
from voucherbook.sources.conform import conform_table, with_missing_columns
from voucherbook.sources.schemas import VOUCHER_EVENT, VOUCHER_ORDER
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import (
    Warehouse,
    collect_distinct_dates,
    warehouse_job,
)

ORDERS = VOUCHER_ORDER.name
PENDING_EVENTS = "voucher_event_waiting"


def get_pending_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the feed's valid outcome notices, plus earlier notices not yet matched to an order."""
    return events.filter(is_outcome_notice()).unionByName(
        warehouse.read(PENDING_EVENTS, VOUCHER_EVENT.columns)
    )


@warehouse_job
def load_orders(
    warehouse: Warehouse, intake: DataFrame, events: DataFrame
) -> DataFrame:
    """Validate and price incoming orders, apply their notices, append them, and return the new rows as stored.

    Validation rejects orders that are already stored, so reloading a feed appends nothing.
    """
    validated = validate_intake(intake, *map(warehouse.read, (ORDERS, "shop", "sku")))
    accepted = conform_table(validated.filter(F.col("verdict") == ACCEPTED), ORDERS)
    new_orders = apply_notices(
        accepted, get_earliest_notices(get_pending_events(warehouse, events))
    ).drop("applied")
    with warehouse.load() as load:
        write_validation_results(load, validated)
        return load.append(ORDERS, new_orders)


@warehouse_job
def merge_notices(warehouse: Warehouse, events: DataFrame) -> None:
    """Apply late-arriving notices to the stored orders and flag the updated orders as ``changed``.

    Only pay date partitions with an updated order are rewritten, and their other orders are not shuffled.
    Notices for orders that are not yet stored are saved to ``voucher_event_waiting`` and retried on the next run.
    """
    orders = with_missing_columns(warehouse.read(ORDERS), {"changed": "boolean"})
    pending = get_pending_events(warehouse, events)
    notices = materialize(get_earliest_notices(pending))
    # The first pass reads only ids and timestamps to find the partitions to rewrite.
    candidate_orders, _ = split_by_key_membership(orders, notices, ["order_id"])
    orders_with_notices = apply_notices(
        candidate_orders.join(notices, "order_id", "left_semi"), notices
    )
    matched_orders = materialize(
        orders_with_notices.select("order_id", "pay_date", "applied")
    )
    candidate_events, unmatched_events = split_by_key_membership(
        pending, matched_orders, ["order_id"]
    )
    joined_events = lookup(
        candidate_events,
        matched_orders,
        ["order_id"],
        spread_by=["event_id"],
        source=pending,
    )
    still_pending = (
        joined_events.filter(F.col("pay_date").isNull())
        .select(pending.columns)
        .union(unmatched_events)
    )
    with warehouse.load() as load:
        load.replace(PENDING_EVENTS, still_pending.distinct())
        if affected_dates := collect_distinct_dates(
            matched_orders.filter("applied"), "pay_date"
        ):
            stored_orders = orders.filter(
                F.col("pay_date").isin(affected_dates)
            ).withColumn("changed", F.col("changed").eqNullSafe(True))
            update_candidates, unchanged_orders = split_by_key_membership(
                stored_orders, matched_orders.filter("applied"), ["order_id"]
            )
            merged = apply_notices(update_candidates, notices).withColumn(
                "changed", F.col("applied") | F.col("changed")
            )
            load.revise_days(
                ORDERS, affected_dates, unchanged_orders, merged.drop("applied")
            )


def repair_outcomes(warehouse: Warehouse) -> None:
    """Rewrite the stored orders, recomputing each outcome's flag and amount from its timestamp."""
    with warehouse.load() as load:
        load.replace(ORDERS, order_lifecycle(warehouse.read(ORDERS)))
