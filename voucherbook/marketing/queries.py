"""Marketing query entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.marketing import buyers, deals, funnels, promotions, trials
from voucherbook.reports.inputs import read_recent_ledger
from voucherbook.sources.tables import read_table, read_tables


def shop_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure-to-redemption conversion funnel per shop and channel."""
    return funnels.shop_channel_funnel(
        *read_tables(spark, data_dir, "traffic_daily", "voucher_order")
    )


def creator_level_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reach, conversion and redemptions across creator levels."""
    return funnels.creator_level_performance(
        *read_tables(spark, data_dir, "traffic_daily", "voucher_order")
    )


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly buyer retention cohorts by acquisition channel."""
    return buyers.buyer_retention_cohorts(read_table(spark, data_dir, "voucher_order"))


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling monthly active buyers per district and day using sketches."""
    return buyers.approx_rolling_buyers(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def approx_best_selling_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals with at least 0.5% of a channel's orders using a sketch."""
    return deals.approx_best_selling_skus(read_table(spark, data_dir, "voucher_order"))


def approx_sku_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each deal with sales to a quadrant, split at the approximate medians of sales and redemption."""
    return deals.approx_sku_quadrant(read_table(spark, data_dir, "voucher_order"))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order lift of sale days over regular days and its subsidy cost."""
    return promotions.promotion_lift(
        *read_tables(spark, data_dir, "voucher_order", "sku")
    )


def subsidy_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each district's 30-day subsidy budget in proportion to redemptions."""
    return promotions.subsidy_budget_allocation(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def subsidy_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate half- and full-subsidy treatment effects with standard errors, overall and per shop tier."""
    trial, shop = read_tables(spark, data_dir, "subsidy_trial", "shop")
    return trials.subsidy_trial_readout(
        trial, trials.shop_tiers(shop, *read_recent_ledger(spark, data_dir))
    )
