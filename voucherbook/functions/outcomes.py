"""Order outcome expressions. A "writeoff" is a successful in-store voucher redemption, not a loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherbook.functions.columns import is_flag_set
from voucherbook.functions.dates import days_between
from voucherbook.functions.money import money_sum, money_sum_or_zero


def order_count() -> Column:
    """Count all orders as ``pay_orders``."""
    return F.count("*").alias("pay_orders")


def writeoff_count() -> Column:
    """Count the orders flagged as redeemed as ``writeoff_orders``."""
    return F.count_if(is_flag_set("writeoff_status")).alias("writeoff_orders")


def refund_count() -> Column:
    """Count the orders flagged as refunded as ``refund_orders``."""
    return F.count_if(is_flag_set("refund_status")).alias("refund_orders")


def order_amount_sums(suffix: str = "") -> list[Column]:
    """Sum the paid, redeemed and refunded amounts regardless of status flags, treating nulls as 0."""
    return [
        money_sum_or_zero("user_pay").alias(f"pay_gmv{suffix}"),
        money_sum_or_zero("writeoff_gmv").alias(f"writeoff_gmv{suffix}"),
        money_sum_or_zero("refund_amount").alias(f"refund_amount{suffix}"),
    ]


def flagged_refund_amount() -> Column:
    """Sum ``refund_amount`` over the orders flagged as refunded; other orders contribute 0."""
    amount = F.when(is_flag_set("refund_status"), F.col("refund_amount")).otherwise(0)
    return money_sum(amount).alias("refund_amount")


def refund_stage() -> Column:
    """Classify an order's refund stage as before or after redemption, based on ``writeoff_status``."""
    stage = F.when(is_flag_set("writeoff_status"), "after_writeoff").otherwise(
        "before_writeoff"
    )
    return stage.alias("refund_stage")


def is_refunded_unredeemed(within_days: int) -> Column:
    """Return whether the order was refunded before redemption, within ``within_days`` calendar days of payment."""
    is_within_window = days_between("pay_time", "refund_time").between(0, within_days)
    is_unredeemed = F.col("writeoff_time").isNull() | (
        F.col("writeoff_time") > F.col("refund_time")
    )
    return F.coalesce(is_within_window & is_unredeemed, F.lit(False))
