"""Reconcile a posted ledger against its expected values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.money import LEDGER_MONEY_TYPE, MONEY_TYPE
from voucherbook.settlement.ledger import (
    DAILY_AMOUNTS,
    LEDGER_KEY,
    settlement_before_rebate,
    shop_daily_rollup,
)

# Fees, rebate and settlement are rounded independently, so a recomputed settlement can differ by this much.
ROUNDING_TOLERANCE = Decimal("0.02")

RESTATED_AMOUNTS = (
    "writeoff_gmv",
    "refund_amount",
    "rebate_amount",
    "settlement_amount",
)


def reconcile_settlement(
    ledger: DataFrame, orders: DataFrame, tolerance: Decimal = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return mismatches between ledger and order totals, and between each settlement and its components.

    Amounts for a date and shop missing from either side are treated as 0.
    """

    def build_check(measure: str, expected: Column, actual: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.coalesce(expected, F.lit(0)).cast(MONEY_TYPE).alias("expected"),
            F.coalesce(actual, F.lit(0)).cast(MONEY_TYPE).alias("actual"),
        )

    order_totals = shop_daily_rollup(orders).withColumnsRenamed(
        {name: f"ordered_{name}" for name in DAILY_AMOUNTS}
    )
    checks = [
        build_check(name, F.col(f"ordered_{name}"), F.col(name))
        for name in DAILY_AMOUNTS
    ]
    expected_settlement = settlement_before_rebate() + F.col("rebate_amount")
    checks.append(
        build_check(
            "settlement_amount", expected_settlement, F.col("settlement_amount")
        )
    )
    return (
        order_totals.join(ledger, LEDGER_KEY, "full")
        .select(*LEDGER_KEY, F.inline(F.array(*checks)))
        .filter(F.abs(F.col("expected") - F.col("actual")) > F.lit(tolerance))
    )


def ledger_adjustments(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Diff two ledgers by date and shop, returning old and new values and the settlement adjustment."""

    def prefix_amounts(ledger: DataFrame, prefix: str) -> DataFrame:
        return ledger.select(
            *LEDGER_KEY,
            *[F.col(name).alias(f"{prefix}_{name}") for name in RESTATED_AMOUNTS],
        )

    amount_cols = [
        f"{prefix}_{name}" for name in RESTATED_AMOUNTS for prefix in ("old", "new")
    ]
    return (
        prefix_amounts(old_ledger, "old")
        .join(prefix_amounts(new_ledger, "new"), LEDGER_KEY, "full")
        .select(
            *LEDGER_KEY,
            *[
                F.coalesce(name, F.lit(0)).cast(LEDGER_MONEY_TYPE).alias(name)
                for name in amount_cols
            ],
        )
        .filter(F.array(*amount_cols[0::2]) != F.array(*amount_cols[1::2]))
        .withColumn(
            "adjustment",
            (F.col("new_settlement_amount") - F.col("old_settlement_amount")).cast(
                MONEY_TYPE
            ),
        )
    )
