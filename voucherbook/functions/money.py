"""Exact aggregation of monetary amounts.

Spark widens a decimal sum beyond 18 digits, which takes it off the fast path. Summing integer cents
gives the same result in about half the time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName, as_column, total

PRICE_TYPE = "decimal(10,2)"
LEDGER_MONEY_TYPE = "decimal(14,2)"
MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents) * F.lit(CENT)).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts, ignoring nulls; return null if there are no non-null values."""
    return from_cents(F.sum(to_cents(amount)))


def money_sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts over the rows matching ``where``, treating nulls and an empty group as 0."""
    return from_cents(
        total(to_cents(amount) if where is None else F.when(where, to_cents(amount)))
    )
