"""Derive an order's outcome flags and amounts from its timestamps, which are the source of truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.money import PRICE_TYPE

# The (timestamp, flag, amount) column names for each outcome.
OUTCOME_COLUMNS = (
    ("writeoff_time", "writeoff_status", "writeoff_gmv"),
    ("refund_time", "refund_status", "refund_amount"),
)


def _outcome_fields() -> dict[str, Column]:
    fields = {}
    for time_col, flag_col, amount_col in OUTCOME_COLUMNS:
        has_outcome = F.col(time_col).isNotNull()
        fields[flag_col] = has_outcome.cast("tinyint")
        fields[amount_col] = (
            F.when(has_outcome, F.col("user_pay")).otherwise(0).cast(PRICE_TYPE)
        )
    return fields


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """Set each outcome's flag to 1 and its amount to ``user_pay`` if it has a timestamp, otherwise both to 0."""
    return orders.withColumns(_outcome_fields())


def lifecycle_corrections(orders: DataFrame) -> DataFrame:
    """Return the orders that :func:`order_lifecycle` changes, with their corrected values and state."""
    fields = _outcome_fields()
    expected = F.struct(*[value.alias(name) for name, value in fields.items()])
    is_redeemed = F.col("writeoff_time").isNotNull()
    is_refunded = F.col("refund_time").isNotNull()
    state = (
        F.when(is_redeemed & is_refunded, "both")
        .when(is_redeemed, "redeemed")
        .when(is_refunded, "refunded")
        .otherwise("open")
    )
    mismatched = orders.filter(~F.struct(*fields).eqNullSafe(expected))
    return order_lifecycle(mismatched).select("order_id", *fields, state.alias("state"))
