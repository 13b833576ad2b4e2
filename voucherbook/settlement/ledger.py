"""Build the daily settlement ledger (table ``shop_metric``).

Redemptions and refunds are attributed to the order's pay date. Orders are pre-aggregated by shop and
day, so even a shop with a third of all orders causes no data skew downstream.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import is_flag_set
from voucherbook.functions.money import LEDGER_MONEY_TYPE, MONEY_TYPE
from voucherbook.functions.outcomes import order_amount_sums
from voucherbook.functions.ratios import STORED_RATE_TYPE, decimal_divide
from voucherbook.operators.periods import (
    is_first_crossing,
    pay_date,
    recent_orders,
    cumulative_window,
)
from voucherbook.sources.schemas import LEDGER_AMOUNTS

LEDGER_KEY = ["stat_date", "shop_id"]
DAILY_AMOUNTS = ["pay_gmv", "writeoff_gmv", "refund_amount"]


@dataclass(frozen=True)
class FeeRates:
    """Platform fee rates, as fractions of redeemed GMV."""

    commission: Decimal = Decimal("0.025")
    payment_fee: Decimal = Decimal("0.006")


STANDARD_FEES = FeeRates()


def shop_daily_rollup(orders: DataFrame) -> DataFrame:
    """Sum paid, redeemed and refunded amounts per pay date and shop."""
    return orders.groupBy(pay_date(orders).alias("stat_date"), "shop_id").agg(
        *order_amount_sums()
    )


def platform_fees(daily: DataFrame, fees: FeeRates = STANDARD_FEES) -> DataFrame:
    """Add ``commission`` and ``payment_fee``, unrounded so that the settlement is rounded only once."""
    redeemed_gmv = F.col("writeoff_gmv")
    return daily.withColumns(
        {
            "commission": redeemed_gmv * F.lit(fees.commission),
            "payment_fee": redeemed_gmv * F.lit(fees.payment_fee),
        }
    )


def settlement_before_rebate() -> Column:
    """Return the settlement before rebates. It can be negative, as refunds of unredeemed vouchers are also deducted."""
    return (
        F.col("writeoff_gmv")
        - F.col("commission")
        - F.col("payment_fee")
        - F.col("refund_amount")
    )


def get_rebate_agreements(shop: DataFrame) -> DataFrame:
    """Return the agreement terms of rebate-eligible shops: those with an agreement and a non-zero target."""
    return shop.filter(
        is_flag_set("has_agreement") & (F.col("agreement_target") != 0)
    ).select("shop_id", "agreement_target", "agreement_rebate_rate")


def with_rebates(
    daily: DataFrame,
    shop: DataFrame,
    fees: FeeRates = STANDARD_FEES,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add ``cum_writeoff_gmv``, ``reaches_target`` and the unrounded ``rebate_amount``.

    On the first day that a shop's cumulative redeemed GMV reaches its target, it earns its agreed share
    of all commission paid to date. The rebate is granted once and the total is never reset, so ``daily``
    must contain each shop's full history, unless ``opening`` provides its ``cum_writeoff_gmv`` and
    ``rebate_date`` as of the end of the omitted period.
    """
    joined = daily.join(get_rebate_agreements(shop), "shop_id", "left")
    running_total = F.sum("writeoff_gmv").over(
        cumulative_window(["shop_id"], "stat_date")
    )
    target = F.col("agreement_target")
    if opening is not None:
        opening_balances = opening.select(
            "shop_id", F.col("cum_writeoff_gmv").alias("_carried"), "rebate_date"
        )
        joined = joined.join(opening_balances, "shop_id", "left")
        running_total += F.coalesce("_carried", F.lit(0))
        target = F.when(F.col("rebate_date").isNull(), target)

    cumulative_gmv = F.col("cum_writeoff_gmv")
    rebate = cumulative_gmv * F.lit(fees.commission) * F.col("agreement_rebate_rate")
    return (
        joined.withColumn("cum_writeoff_gmv", running_total.cast(MONEY_TYPE))
        .withColumn(
            "reaches_target",
            is_first_crossing(cumulative_gmv, target, ["shop_id"], "stat_date"),
        )
        .withColumn(
            "rebate_amount",
            F.coalesce(F.when(F.col("reaches_target"), rebate), F.lit(0)),
        )
        .select(*daily.columns, "cum_writeoff_gmv", "reaches_target", "rebate_amount")
    )


def _build_ledger_rows(daily: DataFrame, fees: FeeRates) -> DataFrame:
    """Build rounded ledger rows from daily totals with ``rebate_amount``. Rates that overflow their type are null."""

    def share_of_gmv(amount: str) -> Column:
        return (
            F.when(F.col("pay_gmv") > 0, decimal_divide(amount, "pay_gmv"))
            .otherwise(0)
            .try_cast(STORED_RATE_TYPE)
        )

    return (
        platform_fees(daily, fees)
        .withColumn(
            "settlement_amount", settlement_before_rebate() + F.col("rebate_amount")
        )
        .select(
            *LEDGER_KEY,
            *[F.col(name).cast(LEDGER_MONEY_TYPE) for name in LEDGER_AMOUNTS],
            share_of_gmv("writeoff_gmv").alias("writeoff_rate"),
            share_of_gmv("refund_amount").alias("refund_rate"),
        )
    )


def settle_daily_totals(
    daily: DataFrame,
    shop: DataFrame,
    fees: FeeRates = STANDARD_FEES,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Convert daily totals into ledger rows; see :func:`with_rebates` for the required history."""
    return _build_ledger_rows(with_rebates(daily, shop, fees, opening), fees)


def settlement_ledger(
    orders: DataFrame, shop: DataFrame, fees: FeeRates = STANDARD_FEES
) -> DataFrame:
    """Build the full ledger: one row per pay date and shop, including shops missing from the shop table."""
    return settle_daily_totals(shop_daily_rollup(orders), shop, fees)


def recent_ledger(
    orders: DataFrame, shop: DataFrame, days: int = 30, fees: FeeRates = STANDARD_FEES
) -> DataFrame:
    """Return the last ``days`` days of :func:`settlement_ledger` without computing earlier settlements.

    Older orders are used only to compute rebates, from the redeemed GMV of shops with an agreement.
    """
    history = shop_daily_rollup(orders).join(
        get_rebate_agreements(shop), "shop_id", "left_semi"
    )
    rebates = (
        with_rebates(history, shop, fees)
        .filter("reaches_target")
        .select(*LEDGER_KEY, "rebate_amount")
    )
    recent = shop_daily_rollup(recent_orders(orders, days)).join(
        rebates, LEDGER_KEY, "left"
    )
    return _build_ledger_rows(
        recent.withColumn("rebate_amount", F.coalesce("rebate_amount", F.lit(0))), fees
    )
