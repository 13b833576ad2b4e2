"""Entry points that run the settlement queries on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherbook.settlement import agreements, cash, ledger
from voucherbook.sources.tables import load_table, read_table, read_tables
from voucherbook.sources.warehouse import Warehouse


def shop_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid, redeemed and refunded amounts per pay date and shop, as input to the ledger."""
    return ledger.shop_daily_rollup(read_table(spark, data_dir, "voucher_order"))


def platform_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily commission and payment fee before rounding."""
    return ledger.platform_fees(shop_daily_rollup(spark, data_dir))


def settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger of fees, rebates and settlements, and store it as ``shop_metric``."""
    ledger_df = ledger.settlement_ledger(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )
    return load_table(ledger_df, "shop_metric", Warehouse.temporary(spark)).drop(
        "created_at"
    )


def agreement_rebate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agreement's rebate date and amount, or the redeemed GMV still needed to reach its target."""
    return agreements.agreement_rebate(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def agreement_quarter_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agreement's redemption target attainment by quarter."""
    return agreements.agreement_quarter_attainment(
        *read_tables(spark, data_dir, "voucher_order", "shop")
    )


def event_date_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute settlements by redemption and refund event date rather than pay date."""
    return cash.event_date_settlement(read_table(spark, data_dir, "voucher_order"))


def payout_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily payout, net of debt carried forward from negative settlements."""
    return cash.payout_carry_forward(
        ledger.settlement_ledger(*read_tables(spark, data_dir, "voucher_order", "shop"))
    )


def shop_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's monthly statement of sales, fees, settlements and payouts."""
    return cash.shop_monthly_statement(
        ledger.settlement_ledger(*read_tables(spark, data_dir, "voucher_order", "shop"))
    )
