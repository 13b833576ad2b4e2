"""Tests for the settlement ledger rules, using hand-calculated cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import table, collect_as_strings
from voucherbook.settlement.cash import payout_carry_forward
from voucherbook.settlement.ledger import STANDARD_FEES, FeeRates, settlement_ledger
from voucherbook.settlement.reconcile import reconcile_settlement
from voucherbook.sources.tables import read_tables

AGREEMENT = {
    "has_agreement": 1,
    "agreement_target": 250,
    "agreement_rebate_rate": "0.2",
}


def redeemed(day: int, amount) -> dict:
    return {
        "pay_time": f"2025-01-{day:02} 12:00",
        "user_pay": amount,
        "writeoff_gmv": amount,
    }


def refunded(day: int, amount) -> dict:
    return {
        "pay_time": f"2025-01-{day:02} 12:00",
        "user_pay": amount,
        "refund_amount": amount,
    }


def compute_ledger(
    spark, *orders: dict, terms: dict | None = None, fees: FeeRates = STANDARD_FEES
):
    ledger = settlement_ledger(
        table(spark, "voucher_order", *orders), table(spark, "shop", terms or {}), fees
    )
    return ledger.orderBy("stat_date")


def test_rebate_is_paid_once_on_cumulative_total_including_excess_over_target(spark):
    orders = [
        redeemed(1, 100),
        refunded(1, 50),
        redeemed(2, 200),
        redeemed(3, 100),
        refunded(4, 40),
    ]
    ledger = compute_ledger(spark, *orders, terms=AGREEMENT)
    assert collect_as_strings(
        ledger, "rebate_amount", "settlement_amount", "writeoff_rate", "refund_rate"
    ) == [
        ("0.00", "46.90", "0.6667", "0.3333"),
        ("1.50", "195.30", "1.0000", "0.0000"),
        ("0.00", "96.90", "1.0000", "0.0000"),
        ("0.00", "-40.00", "0.0000", "1.0000"),
    ]


@pytest.mark.parametrize(
    ("change", "rebate"),
    [
        ({}, "1.25"),
        ({"agreement_target": "250.01"}, "0.00"),
        ({"agreement_target": 0}, "0.00"),
        ({"agreement_target": None}, "0.00"),
        ({"has_agreement": 2}, "0.00"),
        ({"agreement_rebate_rate": None}, "0.00"),
    ],
)
def test_rebate_requires_agreement_with_target_met(spark, change, rebate):
    assert collect_as_strings(
        compute_ledger(spark, redeemed(1, 250), terms=AGREEMENT | change),
        "rebate_amount",
    ) == [rebate]


def test_reaching_target_again_earns_no_second_rebate(spark):
    ledger = compute_ledger(
        spark, redeemed(1, 300), redeemed(2, -200), redeemed(3, 300), terms=AGREEMENT
    )
    assert collect_as_strings(ledger, "rebate_amount") == ["1.50", "0.00", "0.00"]


def test_settlement_amount_uses_unrounded_fees(spark):
    columns = ("commission", "payment_fee", "settlement_amount")
    assert collect_as_strings(compute_ledger(spark, redeemed(1, 101)), *columns) == [
        ("2.53", "0.61", "97.87")
    ]
    higher_fees = FeeRates(commission=Decimal("0.1"), payment_fee=Decimal("0.01"))
    assert collect_as_strings(
        compute_ledger(spark, redeemed(1, 101), fees=higher_fees), *columns
    ) == [("10.10", "1.01", "89.89")]


def test_rate_is_zero_without_positive_sales_and_null_on_overflow(spark):
    orders = [
        redeemed(1, -5),
        redeemed(2, 10) | {"user_pay": 0},
        redeemed(3, 10) | {"user_pay": 1},
    ]
    assert collect_as_strings(compute_ledger(spark, *orders), "writeoff_rate") == [
        "0.0000",
        "0.0000",
        None,
    ]


def test_negative_settlements_carry_forward_against_later_payouts(spark):
    amounts = [10, -30, 5, 40, -1]
    ledger_rows = [
        {"stat_date": f"2025-01-0{day}", "settlement_amount": amount}
        for day, amount in enumerate(amounts, 1)
    ]
    payouts = (
        payout_carry_forward(table(spark, "shop_metric", *ledger_rows))
        .orderBy("stat_date")
        .collect()
    )
    assert [(row.opening_debt, row.payout, row.closing_debt) for row in payouts] == [
        (0, 10, 0),
        (0, 0, 30),
        (30, 0, 25),
        (25, 15, 0),
        (0, 0, 1),
    ]


def test_valid_ledger_reconciles(spark, data_dir):
    orders, shop = read_tables(spark, data_dir, "voucher_order", "shop")
    assert reconcile_settlement(settlement_ledger(orders, shop), orders).isEmpty()


def test_reconciliation_detects_missing_extra_and_miscalculated_rows(spark):
    posted_ledger = compute_ledger(spark, redeemed(1, 100), refunded(3, 7)).withColumn(
        "settlement_amount",
        F.col("settlement_amount") + (F.day("stat_date") == 1).cast("int"),
    )
    discrepancies = reconcile_settlement(
        posted_ledger, table(spark, "voucher_order", redeemed(1, 100), redeemed(2, 5))
    )
    assert sorted(
        collect_as_strings(discrepancies, "stat_date", "measure", "expected", "actual")
    ) == [
        ("2025-01-01", "settlement_amount", "96.90", "97.90"),
        ("2025-01-02", "pay_gmv", "5.00", "0.00"),
        ("2025-01-02", "writeoff_gmv", "5.00", "0.00"),
        ("2025-01-03", "pay_gmv", "0.00", "7.00"),
        ("2025-01-03", "refund_amount", "0.00", "7.00"),
    ]
