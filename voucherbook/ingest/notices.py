"""Apply redemption and refund notices, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.pricing.lifecycle import OUTCOME_COLUMNS
from voucherbook.sources.schemas import MAX_LENGTH

WRITEOFF, REFUND = "writeoff", "refund"


def is_outcome_notice() -> Column:
    """Return whether an event is a redemption or refund with a non-null event time."""
    return F.col("event_type").isin(WRITEOFF, REFUND) & F.col("event_time").isNotNull()


def get_earliest_notices(events: DataFrame) -> DataFrame:
    """Return each order's earliest redemption and refund times, and the earliest refund's reason."""
    is_writeoff = F.col("event_type") == WRITEOFF
    is_refund = F.col("event_type") == REFUND
    # Truncate to the order table's maximum column length.
    reason = F.substring("refund_reason", 1, MAX_LENGTH["refund_reason"])
    return (
        events.filter(is_outcome_notice() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_writeoff, F.col("event_time"))).alias(
                "noticed_writeoff_time"
            ),
            F.min(F.when(is_refund, F.col("event_time"))).alias("noticed_refund_time"),
            F.min_by(
                reason, F.when(is_refund, F.struct("event_time", "event_id"))
            ).alias("noticed_reason"),
        )
    )


def apply_notices(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Return all orders, filling outcomes that have no timestamp from :func:`get_earliest_notices`.

    Existing outcomes are never overwritten, so the operation is idempotent. ``applied`` flags the
    orders that were updated.
    """
    updates, should_update = {}, {}
    for time_col, flag_col, amount_col in OUTCOME_COLUMNS:
        notice_time = F.col(f"noticed_{time_col}")
        should_update[time_col] = F.col(time_col).isNull() & notice_time.isNotNull()
        for name, value in (
            (time_col, notice_time),
            (flag_col, F.lit(1).cast("tinyint")),
            (amount_col, F.col("user_pay")),
        ):
            updates[name] = F.when(should_update[time_col], value).otherwise(
                F.col(name)
            )
    updates["refund_reason"] = F.when(
        should_update["refund_time"], F.col("noticed_reason")
    ).otherwise(F.col("refund_reason"))
    updates["applied"] = should_update["writeoff_time"] | should_update["refund_time"]
    return (
        orders.join(notices, "order_id", "left")
        .withColumns(updates)
        .drop(*notices.columns[1:])
    )
