"""Safe division helpers. Decimal results use HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName, as_column

RATIO_TYPE = "decimal(20,6)"
STORED_RATE_TYPE = "decimal(5,4)"

# Fits any count or monetary sum and gives the quotient a scale of 17. With wider operands Spark
# reduces the scale enough that double rounding can change the last digit of the result.
_OPERAND_TYPE = "decimal(21,2)"


def decimal_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the decimal quotient for the caller to round, or null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast(_OPERAND_TYPE),
        as_column(denominator).cast(_OPERAND_TYPE),
    )


def ratio_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio to six decimal places, or null for a zero denominator."""
    return decimal_divide(numerator, denominator).cast(RATIO_TYPE)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio to six decimal places, or 0 for a zero denominator so daily series have no gaps."""
    return F.when(as_column(denominator) == 0, 0).otherwise(
        ratio_or_null(numerator, denominator)
    )


def money_rate(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 4
) -> Column:
    """Return the ratio of two amounts, rounded as in the standard reports: to six places, then to ``places``."""
    return ratio_or_null(numerator, denominator).cast(f"decimal(18,{places})")


def count_rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts, rounded once to four decimal places."""
    return decimal_divide(numerator, denominator).cast("decimal(18,4)")


def float_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded floating-point ratio, or null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
