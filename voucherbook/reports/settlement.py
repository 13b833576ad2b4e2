"""Settlement reports over a trailing window of the ledger.

Each report takes the full ledger, because rebates depend on the full history, and filters it to the
``days`` days ending at ``end`` (by default the ledger's latest date). Rates are ratios of sums, so
high-volume days carry more weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName
from voucherbook.functions.money import money_sum
from voucherbook.functions.ratios import money_rate, ratio_or_null
from voucherbook.operators.periods import filter_trailing_days
from voucherbook.sources.schemas import LEDGER_AMOUNTS

SHOP_PROFILE_COLUMNS = (
    "shop_id",
    "shop_name",
    "district",
    "biz_type",
    "is_chain",
    "has_agreement",
)


def shop_window_totals(
    ledger: DataFrame, days: int = 30, end: Column | None = None
) -> DataFrame:
    """Sum the seven ledger amounts per shop over the trailing window, as ``<amount>_30d`` columns."""
    return (
        filter_trailing_days(ledger, "stat_date", days, end)
        .groupBy("shop_id")
        .agg(*[money_sum(name).alias(f"{name}_30d") for name in LEDGER_AMOUNTS])
    )


def _share_of_gmv(amount: ColumnOrName, alias: str) -> Column:
    return money_rate(amount, "pay_gmv_30d").alias(alias)


def _take_rate() -> Column:
    net_revenue = (
        F.col("commission_30d") + F.col("payment_fee_30d") - F.col("rebate_amount_30d")
    )
    return _share_of_gmv(net_revenue, "platform_take_rate")


def _group_aggregates() -> list[Column]:
    amount_sums = [
        money_sum(f"{name}_30d").alias(f"{name}_30d") for name in LEDGER_AMOUNTS
    ]
    return [F.count("*").alias("shop_cnt"), *amount_sums]


def agreement_settlement(
    ledger: DataFrame, shop: DataFrame, days: int = 30, end: Column | None = None
) -> DataFrame:
    """Compare settlement metrics between shops with and without an agreement.

    ``avg_target_attainment`` divides the period's *paid* GMV by the redemption target, so it only
    indicates relative size; use ``agreement_rebate`` for actual progress towards the target.
    """
    attainment = F.avg(ratio_or_null("pay_gmv_30d", "agreement_target")).cast(
        "decimal(18,4)"
    )
    return (
        shop_window_totals(ledger, days, end)
        .join(shop, "shop_id")
        .groupBy("has_agreement")
        .agg(*_group_aggregates(), attainment.alias("avg_target_attainment"))
        .select(
            "has_agreement",
            "shop_cnt",
            "pay_gmv_30d",
            _share_of_gmv("writeoff_gmv_30d", "writeoff_rate_30d"),
            "rebate_amount_30d",
            _share_of_gmv("rebate_amount_30d", "rebate_rate_by_gmv"),
            "settlement_amount_30d",
            _share_of_gmv("settlement_amount_30d", "settlement_rate_by_gmv"),
            _take_rate(),
            "avg_target_attainment",
        )
        .orderBy(F.desc("pay_gmv_30d"), "has_agreement")
    )


def chain_vs_single(
    ledger: DataFrame, shop: DataFrame, days: int = 30, end: Column | None = None
) -> DataFrame:
    """Compare fulfilment and settlement metrics between chain and independent shops."""
    return (
        shop_window_totals(ledger, days, end)
        .join(shop, "shop_id")
        .groupBy("is_chain")
        .agg(*_group_aggregates())
        .select(
            "is_chain",
            "shop_cnt",
            "pay_gmv_30d",
            _share_of_gmv("writeoff_gmv_30d", "writeoff_rate_30d"),
            _share_of_gmv("refund_amount_30d", "refund_rate_amount_30d"),
            _share_of_gmv("settlement_amount_30d", "settlement_rate_by_gmv"),
            _take_rate(),
        )
        .orderBy(F.desc("pay_gmv_30d"), "is_chain")
    )


def settlement_quality(
    ledger: DataFrame, shop: DataFrame, days: int = 30, end: Column | None = None
) -> DataFrame:
    """Break down each shop's GMV to net settlement, to identify shops with high GMV but low settlement."""
    return (
        shop_window_totals(ledger, days, end)
        .join(shop, "shop_id")
        .select(
            *SHOP_PROFILE_COLUMNS,
            "pay_gmv_30d",
            "writeoff_gmv_30d",
            _share_of_gmv("writeoff_gmv_30d", "writeoff_rate_30d"),
            "refund_amount_30d",
            _share_of_gmv("refund_amount_30d", "refund_rate_amount_30d"),
            "commission_30d",
            "payment_fee_30d",
            "rebate_amount_30d",
            "settlement_amount_30d",
            _share_of_gmv("commission_30d", "commission_rate"),
            _share_of_gmv("payment_fee_30d", "fee_rate"),
            _share_of_gmv("rebate_amount_30d", "rebate_rate"),
            _share_of_gmv("settlement_amount_30d", "settlement_rate"),
            _take_rate(),
        )
        .orderBy(F.desc("settlement_amount_30d"), "shop_id")
    )
