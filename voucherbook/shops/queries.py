"""Shop queries that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.shops import growth, markets, rankings, trends
from voucherbook.sources.tables import read_table, read_tables


def next_day_shop_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's metrics for the latest pay date and the number of days since its last sale."""
    return trends.next_day_shop_review(
        *read_tables(spark, data_dir, "shop", "voucher_order", "traffic_daily")
    )


def shop_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's rolling metrics over seven calendar days, including days without orders."""
    return trends.shop_calendar_trend(read_table(spark, data_dir, "voucher_order"))


def shop_gmv_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a shop's GMV was an outlier relative to its previous four weeks."""
    return trends.shop_gmv_anomalies(read_table(spark, data_dir, "voucher_order"))


def agreement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales leads: independent shops with a high redemption rate and no agreement yet."""
    return rankings.agreement_candidates(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def shop_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's 30-day GMV and redemption rate with shops of the same district and cuisine."""
    return rankings.shop_peer_benchmark(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def top_skus_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top three SKUs by GMV, with their redemption and refund rates."""
    return rankings.top_skus_per_shop(
        *read_tables(spark, data_dir, "voucher_order", "sku")
    )


def district_cuisine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market size for every combination and subtotal of district, cuisine and channel."""
    return markets.district_cuisine_totals(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def shop_growth_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each shop's 30-day change to exposure, conversion, order value and redemption."""
    return growth.shop_growth_breakdown(
        *read_tables(spark, data_dir, "voucher_order", "traffic_daily")
    )
