"""Fulfilment and refund queries that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.fulfillment import actions, redemptions, refunds, tier_history
from voucherbook.sources.tables import read_table


def rolling_shop_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily tier over a trailing 30-day window."""
    return tier_history.rolling_shop_quadrant(
        read_table(spark, data_dir, "voucher_order")
    )


def fulfillment_alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of high sales and low redemption that warrant an alert or a traffic limit."""
    return tier_history.fulfillment_alert_streaks(
        read_table(spark, data_dir, "voucher_order")
    )


def quadrant_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions between the last two 30-day periods, including new and churned shops."""
    return tier_history.quadrant_migration(read_table(spark, data_dir, "voucher_order"))


def subsidy_by_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount and subsidy spend with redeemed GMV for each tier."""
    return tier_history.subsidy_by_quadrant(
        read_table(spark, data_dir, "voucher_order")
    )


def writeoff_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each shop's orders by days until redemption."""
    return redemptions.writeoff_delay_distribution(
        read_table(spark, data_dir, "voucher_order")
    )


def approx_writeoff_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the maximum of redemption delay per shop and channel."""
    return redemptions.approx_writeoff_delay_quantiles(
        read_table(spark, data_dir, "voucher_order")
    )


def redemption_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative redemption and refund rates by order age, per weekly cohort and channel."""
    return redemptions.redemption_cohort_curve(
        read_table(spark, data_dir, "voucher_order")
    )


def open_voucher_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily backlog of open vouchers; a growing backlog indicates overselling."""
    return redemptions.open_voucher_backlog(
        read_table(spark, data_dir, "voucher_order")
    )


def t7_unredeemed_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each channel's daily orders refunded unredeemed within seven days."""
    return refunds.t7_unredeemed_refund_rate(
        read_table(spark, data_dir, "voucher_order")
    )


def refund_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's refund reasons by frequency, before and after redemption."""
    return refunds.refund_reason_breakdown(read_table(spark, data_dir, "voucher_order"))


def refund_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users and shops connected by repeated refunds, for review by the risk team."""
    return refunds.refund_rings(read_table(spark, data_dir, "voucher_order"))


def traffic_limit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-sales, low-redemption shops for a traffic limit if oversold, or for inspection otherwise."""
    return actions.traffic_limit_list(read_table(spark, data_dir, "voucher_order"))


def recoverable_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's losses to impulse-purchase refunds, benchmarked against the same shops' search sales."""
    return actions.recoverable_refunds(read_table(spark, data_dir, "voucher_order"))
