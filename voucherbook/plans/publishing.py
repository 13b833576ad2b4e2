"""Publish the standard reports as tables and as CSV snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.money import money_sum_or_zero
from voucherbook.operators.ordered import POSITION, with_row_number
from voucherbook.plans.concurrency import run_concurrently
from voucherbook.reports import contribution, conversion, daily, settlement, tiers
from voucherbook.reports.inputs import read_recent_ledger
from voucherbook.sources.csv_files import read_csv
from voucherbook.sources.scratch import materialize
from voucherbook.sources.tables import read_table
from voucherbook.sources.warehouse import Warehouse, warehouse_job

REPORT_LEDGER = "report_ledger"

# Maps each report name to its function and input tables.
STANDARD_REPORTS = {
    report.__name__: (report, inputs)
    for report, *inputs in (
        (daily.shop_daily_gmv_quality, "voucher_order", "shop"),
        (daily.channel_writeoff_rate, "voucher_order"),
        (daily.channel_aov, "voucher_order"),
        (daily.refund_rate_structure, "voucher_order"),
        (contribution.channel_shop_gmv_contribution, "voucher_order", "shop"),
        (tiers.shop_fulfillment_quadrant, REPORT_LEDGER, "shop"),
        (tiers.q2_root_cause, "voucher_order", "shop"),
        (conversion.channel_funnel, "traffic_daily", "voucher_order"),
        (conversion.sku_pricing_activity_effect, "voucher_order", "sku"),
        (settlement.agreement_settlement, REPORT_LEDGER, "shop"),
        (settlement.chain_vs_single, REPORT_LEDGER, "shop"),
        (settlement.settlement_quality, REPORT_LEDGER, "shop"),
    )
}
SNAPSHOT_REPORTS = (tiers.shop_fulfillment_quadrant, settlement.settlement_quality)


@warehouse_job
def run_report_suite(
    target: Warehouse, source_dir: str, run_id: str, names: Sequence[str] = ()
) -> list[str]:
    """Publish the named reports (all twelve by default) as tables and return the names built by this call.

    Rerunning with the same ``run_id`` skips reports that the run has already published. The ledger
    is published as part of the run, so the four reports that read it stay consistent across a restart.
    """
    if unknown := set(names) - STANDARD_REPORTS.keys():
        raise ValueError(
            f"Unknown reports {sorted(unknown)}; choose from {list(STANDARD_REPORTS)}"
        )
    spark = target.spark
    pending = [
        name
        for name in dict.fromkeys(names or STANDARD_REPORTS)
        if target.progress(name) != run_id
    ]

    def publish(name: str, df: DataFrame) -> None:
        with target.load() as load:
            load.replace(name, df)
            load.record(name, run_id)

    def read_input(table: str) -> DataFrame:
        return (
            target.read(table)
            if table == REPORT_LEDGER
            else read_table(spark, source_dir, table)
        )

    def build_report(name: str) -> None:
        report, inputs = STANDARD_REPORTS[name]
        publish(name, report(*map(read_input, inputs)))

    if target.progress(REPORT_LEDGER) != run_id and any(
        REPORT_LEDGER in STANDARD_REPORTS[name][1] for name in pending
    ):
        ledger, _ = read_recent_ledger(spark, source_dir)
        publish(REPORT_LEDGER, ledger)
    run_concurrently(spark, [partial(build_report, name) for name in pending])
    return pending


def report_totals(target: Warehouse, names: Sequence[str] = ()) -> DataFrame:
    """Return the row count and total GMV of each published report, for reconciliation across reports."""

    def compute_totals(name: str) -> DataFrame:
        df = target.read(name)
        gmv_col = next(
            column
            for column in ("pay_gmv", "shop_pay_gmv", "pay_gmv_30d")
            if column in df.columns
        )
        return df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            money_sum_or_zero(gmv_col).alias("pay_gmv_total"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, names or STANDARD_REPORTS))


def snapshot_name(report_name: str) -> str:
    """Return the name under which a report's CSV snapshot is published."""
    return f"{report_name}_csv"


@warehouse_job
def export_snapshots(target: Warehouse, source_dir: str) -> dict[str, str]:
    """Overwrite the shop tier and settlement quality CSV snapshots and return their directories by report name."""
    recent_ledger, _ = read_recent_ledger(target.spark, source_dir)
    ledger = materialize(recent_ledger)
    shop = read_table(target.spark, source_dir, "shop")
    with target.load() as load:
        return {
            report.__name__: load.replace_csv(
                snapshot_name(report.__name__), report(ledger, shop)
            )
            for report in SNAPSHOT_REPORTS
        }


def read_snapshot_records(
    target: Warehouse, snapshot_dirs: Mapping[str, str]
) -> DataFrame:
    """Read the snapshots' main fields as a downstream consumer would: as strings, numbered in file order."""

    def read_snapshot(report_name: str, snapshot_dir: str) -> DataFrame:
        string_schema = ", ".join(
            f"{name} string" for name in target.read(snapshot_name(report_name)).columns
        )
        records = read_csv(target.spark, snapshot_dir, string_schema).select(
            F.col("_metadata.file_name").alias("file"),
            # Multiline CSV files are not splittable, so this ID increases in record order within each file.
            F.monotonically_increasing_id().alias("line"),
            F.col("shop_id").cast("bigint"),
            "shop_name",
            F.col("pay_gmv_30d").alias("pay_gmv_text"),
            F.col("writeoff_rate_30d").alias("writeoff_rate_text"),
            F.col("settlement_amount_30d").alias("settlement_text"),
        )
        return with_row_number(records, ["file", "line"]).select(
            F.lit(report_name).alias("report"),
            F.col(POSITION).alias("record_no"),
            *records.columns[2:],
        )

    dfs = run_concurrently(
        target.spark,
        [partial(read_snapshot, *snapshot) for snapshot in snapshot_dirs.items()],
    )
    return reduce(DataFrame.unionByName, dfs)
