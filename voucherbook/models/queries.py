"""Model query entry points over a data directory. Predictions cover the latest days so they can be backtested."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.fulfillment.refunds import REFUND_HORIZON_DAYS
from voucherbook.models import (
    deal_choice,
    effects,
    forecasts,
    refund_risk,
    segments,
    uplift,
)
from voucherbook.operators.periods import (
    fetch_latest_pay_date,
    filter_by_pay_date,
    pay_date,
)
from voucherbook.sources.tables import read_table, read_tables
from voucherbook.sources.warehouse import Warehouse

# Nearly all redemptions happen within this period after payment.
REDEMPTION_PERIOD = timedelta(days=15)


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the refund model, then score the last 30 days; ``label`` is null until it is final."""
    orders, shop = read_tables(spark, data_dir, "voucher_order", "shop")
    latest_date = fetch_latest_pay_date(orders)
    horizon = timedelta(days=REFUND_HORIZON_DAYS)
    scoring_start = latest_date - timedelta(days=29)
    # Avoid label leakage: all training outcomes must be known before the scoring period starts.
    training_orders = filter_by_pay_date(
        orders, None, scoring_start - horizon - timedelta(days=1)
    )
    warehouse = Warehouse.temporary(spark)
    refund_risk.train_refund_model(warehouse, training_orders, shop)
    scored = refund_risk.score_refund_risk(
        warehouse, filter_by_pay_date(orders, scoring_start, latest_date), shop
    )
    is_final = pay_date(orders) <= F.lit(latest_date - horizon)
    return scored.select(
        "order_id", F.when(is_final, refund_risk.label()).alias("label"), "risk"
    )


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into four segments as an alternative to the median-based quadrants."""
    return segments.shop_segments(read_table(spark, data_dir, "voucher_order"))


def shop_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each shop's daily GMV forecast against actuals for the latest week."""
    orders = read_table(spark, data_dir, "voucher_order")
    return forecasts.shop_gmv_forecast(
        orders, fetch_latest_pay_date(orders) - timedelta(weeks=1)
    )


def redemption_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each shop's forecast of open-voucher redemptions against actuals for the latest week."""
    orders = read_table(spark, data_dir, "voucher_order")
    return forecasts.redemption_load_forecast(
        orders, fetch_latest_pay_date(orders) - timedelta(weeks=1)
    )


def shop_adjusted_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shop's redemptions, adjusted for channel mix (such as live sales) and order recency."""
    return effects.shop_adjusted_redemption(
        read_table(spark, data_dir, "voucher_order")
    )


def promotion_exposure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sale-day and boost-day exposure multipliers for each channel."""
    return effects.promotion_exposure_model(
        read_table(spark, data_dir, "traffic_daily")
    )


def subsidy_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental redeemed GMV, cost and return of a full subsidy for each shop."""
    orders, shop, sku, traffic = read_tables(
        spark, data_dir, "voucher_order", "shop", "sku", "traffic_daily"
    )
    return uplift.subsidy_uplift(
        orders, shop, sku, traffic, fetch_latest_pay_date(orders) - REDEMPTION_PERIOD
    )


def deal_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how price, discount, exclusivity and promotion affect buyers' choice among a shop's deals."""
    return deal_choice.deal_choice_model(
        *read_tables(spark, data_dir, "voucher_order", "sku")
    )
