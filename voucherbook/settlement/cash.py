"""Cash-basis settlement: event-date postings, payouts and monthly statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.money import MONEY_TYPE, money_sum_or_zero
from voucherbook.operators.periods import series_window, cumulative_window
from voucherbook.settlement.ledger import (
    DAILY_AMOUNTS,
    STANDARD_FEES,
    FeeRates,
    settlement_before_rebate,
    platform_fees,
)
from voucherbook.sources.schemas import LEDGER_AMOUNTS


def event_date_settlement(
    orders: DataFrame, fees: FeeRates = STANDARD_FEES
) -> DataFrame:
    """Compute settlements, excluding rebates, with redemptions and refunds posted on their event dates.

    An amount with a null event timestamp falls back to the pay date.
    """

    def build_posting(kind: int, time_col: str, amount_col: str) -> Column:
        posting_date = F.to_date(F.coalesce(time_col, "pay_time"))
        return F.struct(
            F.lit(kind).alias("kind"),
            posting_date.alias("posting_date"),
            F.col(amount_col).alias("amount"),
        )

    event_columns = [
        ("pay_time", "user_pay"),
        ("writeoff_time", "writeoff_gmv"),
        ("refund_time", "refund_amount"),
    ]
    postings = F.array(
        *[build_posting(kind, *columns) for kind, columns in enumerate(event_columns)]
    )
    daily = (
        orders.select("shop_id", F.inline(postings))
        .groupBy("shop_id", "posting_date")
        .agg(
            *[
                money_sum_or_zero("amount", F.col("kind") == kind).alias(name)
                for kind, name in enumerate(DAILY_AMOUNTS)
            ]
        )
    )
    return (
        platform_fees(daily, fees)
        .withColumn("settlement_amount", settlement_before_rebate())
        .withColumns(
            {
                name: F.col(name).cast(MONEY_TYPE)
                for name in ("commission", "payment_fee", "settlement_amount")
            }
        )
    )


def _with_payouts(ledger: DataFrame) -> DataFrame:
    """Add ``opening_debt``, ``payout`` and ``closing_debt``.

    Payouts are never clawed back, so a shop's cumulative payout is the running maximum of its balance,
    and its debt is that maximum minus the balance. This lets window functions replace the recurrence.
    """
    running_window = cumulative_window(["shop_id"], "stat_date")
    cumulative_payout = F.greatest(F.max("balance").over(running_window), F.lit(0))
    return (
        ledger.withColumn(
            "balance", F.sum("settlement_amount").over(running_window).cast(MONEY_TYPE)
        )
        .withColumn(
            "closing_debt", (cumulative_payout - F.col("balance")).cast(MONEY_TYPE)
        )
        .withColumn(
            "opening_debt",
            F.lag("closing_debt", 1, 0).over(series_window(["shop_id"], "stat_date")),
        )
        .withColumn(
            "payout",
            F.greatest(
                F.col("settlement_amount") - F.col("opening_debt"), F.lit(0)
            ).cast(MONEY_TYPE),
        )
    )


def payout_carry_forward(ledger: DataFrame) -> DataFrame:
    """Compute daily payouts, carrying negative settlements forward as debt to offset against later days."""
    return _with_payouts(ledger).select(
        "shop_id",
        "stat_date",
        F.col("settlement_amount").cast(MONEY_TYPE),
        "opening_debt",
        "payout",
        "closing_debt",
    )


def shop_monthly_statement(ledger: DataFrame) -> DataFrame:
    """Return opening debt, ledger totals, payouts and closing debt per shop and calendar month."""
    net_repayment = F.col("settlement_amount") - F.col("payout")
    return (
        _with_payouts(ledger)
        .groupBy("shop_id", F.trunc("stat_date", "month").alias("month_start"))
        .agg(
            F.min_by("opening_debt", "stat_date").alias("opening_debt"),
            *[
                money_sum_or_zero(name).alias(name)
                for name in (*LEDGER_AMOUNTS, "payout")
            ],
        )
        .withColumn(
            "closing_debt", (F.col("opening_debt") - net_repayment).cast(MONEY_TYPE)
        )
    )
