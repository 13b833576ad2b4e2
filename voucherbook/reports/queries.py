"""Entry points that run the standard reports on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voucherbook.reports import contribution, conversion, daily, settlement, tiers
from voucherbook.reports.inputs import read_recent_ledger
from voucherbook.sources.tables import read_table, read_tables


def _run_ledger_report(
    report: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    ledger, end_date = read_recent_ledger(spark, data_dir)
    return report(ledger, read_table(spark, data_dir, "shop"), end=end_date)


def shop_daily_gmv_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's daily GMV, redemptions and refunds, with moving averages."""
    return daily.shop_daily_gmv_quality(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def channel_writeoff_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily redemption rate, with moving averages."""
    return daily.channel_writeoff_rate(read_table(spark, data_dir, "voucher_order"))


def channel_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily average order value for paid and redeemed orders."""
    return daily.channel_aov(read_table(spark, data_dir, "voucher_order"))


def refund_rate_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily refund rate separately for redeemed and unredeemed vouchers."""
    return daily.refund_rate_structure(read_table(spark, data_dir, "voucher_order"))


def channel_shop_gmv_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's daily GMV share and rank within each channel."""
    return contribution.channel_shop_gmv_contribution(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def channel_top_n_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each channel's daily GMV that comes from its top ten shops."""
    return contribution.channel_top_n_share(
        read_table(spark, data_dir, "voucher_order")
    )


def shop_fulfillment_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shops into quadrants by 30-day GMV and redemption rate, sorted by priority."""
    return _run_ledger_report(tiers.shop_fulfillment_quadrant, spark, data_dir)


def q2_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redemption delays and refunds for shops with high GMV and a low redemption rate."""
    return tiers.q2_root_cause(*read_tables(spark, data_dir, "voucher_order", "shop"))


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 30-day funnel from exposure to payment per channel and account type."""
    return conversion.channel_funnel(
        *read_tables(spark, data_dir, "traffic_daily", "voucher_order")
    )


def sku_pricing_activity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, redemption rate and refund rate by SKU price band and promotion flag."""
    return conversion.sku_pricing_activity_effect(
        *read_tables(spark, data_dir, "voucher_order", "sku")
    )


def agreement_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settlement, rebates and take rate between shops with and without an agreement."""
    return _run_ledger_report(settlement.agreement_settlement, spark, data_dir)


def chain_vs_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chain and independent shops over the last 30 days."""
    return _run_ledger_report(settlement.chain_vs_single, spark, data_dir)


def settlement_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each shop's 30-day GMV into redemptions, refunds, fees, rebates and net settlement."""
    return _run_ledger_report(settlement.settlement_quality, spark, data_dir)
