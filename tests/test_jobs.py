"""Tests for warehouse jobs: idempotent reruns, recovery from interruptions and out-of-order feeds."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    sample_dir,
    stopped_after,
    table,
    collect_as_strings,
    write_tables,
)
from voucherbook.ingest.intake import ACCEPTED_MESSAGES_TABLE
from voucherbook.operators.periods import filter_by_pay_date
from voucherbook.plans import (
    closing,
    expiry,
    nightly,
    orders,
    publishing,
    refresh,
    upserts,
)
from voucherbook.reports.inputs import read_recent_ledger
from voucherbook.settlement.ledger import settlement_ledger
from voucherbook.sources.namespace import create_warehouse
from voucherbook.sources.schemas import TABLES, WAREHOUSE_TABLES
from voucherbook.sources.scratch import scratch_path
from voucherbook.sources.tables import load_table, read_table, read_tables
from voucherbook.sources.warehouse import Warehouse
from voucherbook.sql_text import expand_sql, load_sql

AGREEMENT = {
    "has_agreement": 1,
    "agreement_target": 150,
    "agreement_rebate_rate": "0.2",
}


def populate_warehouse(warehouse: Warehouse, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        load_table(table(warehouse.spark, name, *rows), name, warehouse)


def redeemed_on(day: int, **columns) -> dict:
    return {"pay_time": f"2025-01-0{day} 12:00", "writeoff_gmv": 100} | columns


def close_day_and_assert_matches_rebuild(warehouse: Warehouse, day: int) -> None:
    """Run the daily close and assert that the ledger and shop state match a full rebuild from the stored orders."""
    orders_df = warehouse.read("voucher_order")
    shop_df = warehouse.read("shop")
    close_date = date(2025, 1, day)
    closing.close_day(warehouse, orders_df, shop_df, close_date)
    expected = settlement_ledger(
        filter_by_pay_date(orders_df, None, close_date), shop_df
    )
    assert_same_rows(
        warehouse.read("shop_metric").drop("created_at").collect(), expected.collect()
    )
    rebuilt = Warehouse.temporary(warehouse.spark)
    closing.open_books(rebuilt, orders_df, shop_df, close_date)
    assert_same_rows(
        warehouse.read(closing.SHOP_STATE).collect(),
        rebuilt.read(closing.SHOP_STATE).collect(),
    )


def test_refresh_quarantines_invalid_rows_and_overwrites_existing_data(
    warehouse, tmp_path
):
    populate_warehouse(warehouse, voucher_order=[{"order_id": 99}])
    order_rows = [{}, {"shop_id": 2}, {"sku_id": 2}, {"pay_time": None}]
    source_dir = write_tables(
        tmp_path / "source",
        shop=[{}],
        sku=[{}, {"shop_id": 2}],
        voucher_order=order_rows,
    )
    with stopped_after(0):
        refresh.refresh_warehouse(warehouse, source_dir)
    assert collect_as_strings(warehouse.read("voucher_order"), "order_id") == ["99"]

    refresh.refresh_warehouse(warehouse, source_dir)
    assert collect_as_strings(warehouse.read("voucher_order"), "order_id") == ["1"]
    assert collect_as_strings(warehouse.read("shop_metric"), "pay_gmv") == ["100.00"]
    rejected = dict(
        collect_as_strings(
            warehouse.read("voucher_order_quarantine"), "order_id", "rejection"
        )
    )
    assert rejected == {"2": "unknown_shop", "3": "unknown_sku", "4": "missing_value"}


def test_refresh_publishes_nothing_on_duplicate_key(warehouse, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", shop=[{}], sku=[{"sku_id": 1}, {"sku_id": 1}]
    )
    with pytest.raises(refresh.DuplicateKeyError, match="sku"):
        refresh.refresh_warehouse(warehouse, source_dir)
    assert warehouse.read("shop").isEmpty()


def test_order_load_appends_or_quarantines_each_message_exactly_once(spark, warehouse):
    populate_warehouse(warehouse, shop=[{}], sku=[{}], voucher_order=[{}])
    intake = table(
        spark,
        "order_intake",
        {"order_id": 1},
        {"order_id": 2},
        {"order_id": 3, "shop_id": 9},
    )
    events = table(
        spark,
        "voucher_event",
        {"order_id": 2, "event_type": "writeoff", "event_time": "2025-01-11 09:00"},
    )
    with stopped_after(0):
        orders.load_orders(warehouse, intake, events)

    (appended,) = orders.load_orders(warehouse, intake, events).collect()
    assert (appended.order_id, appended.writeoff_gmv, appended.refund_status) == (
        2,
        100,
        0,
    )
    assert appended.created_at is not None

    assert orders.load_orders(warehouse, intake, events).isEmpty()
    assert sorted(collect_as_strings(warehouse.read("voucher_order"), "order_id")) == [
        "1",
        "2",
    ]
    assert collect_as_strings(warehouse.read(ACCEPTED_MESSAGES_TABLE), "intake_id") == [
        "2"
    ]
    quarantined = collect_as_strings(
        warehouse.read("order_intake_quarantine"), "intake_id", "verdict"
    )
    assert sorted(quarantined) == [("1", "already_stored"), ("3", "unknown_shop")]


def test_notice_stays_pending_until_order_is_loaded(spark, warehouse):
    populate_warehouse(warehouse, voucher_order=[{}])
    refund = {"event_type": "refund", "event_time": "2025-01-11 09:00"}
    events = table(
        spark, "voucher_event", refund | {"order_id": 1}, refund | {"order_id": 2}
    )
    orders.merge_notices(warehouse, events)
    folders_after_merge = warehouse.folders("voucher_order")
    orders.merge_notices(warehouse, events)
    assert warehouse.folders("voucher_order") == folders_after_merge
    assert collect_as_strings(warehouse.read(orders.PENDING_EVENTS), "order_id") == [
        "2"
    ]

    load_table(
        table(spark, "voucher_order", {"order_id": 2}),
        "voucher_order",
        warehouse,
        "append",
    )
    orders.merge_notices(warehouse, table(spark, "voucher_event"))
    assert (
        collect_as_strings(warehouse.read("voucher_order"), "refund_amount", "changed")
        == [("100.00", "true")] * 2
    )
    assert warehouse.read(orders.PENDING_EVENTS).isEmpty()


def test_order_load_applies_pending_notice_to_new_order(spark, warehouse):
    populate_warehouse(warehouse, shop=[{}], sku=[{}])
    refund = {"order_id": 1, "event_type": "refund"}
    orders.merge_notices(
        warehouse,
        table(spark, "voucher_event", refund | {"event_time": "2025-01-11 09:00"}),
    )
    later_events = table(
        spark,
        "voucher_event",
        refund | {"event_id": 2, "event_time": "2025-01-12 09:00"},
    )
    appended = orders.load_orders(
        warehouse, table(spark, "order_intake", {"order_id": 1}), later_events
    )
    assert collect_as_strings(appended, "refund_time") == ["2025-01-11 09:00:00"]


@pytest.mark.parametrize(
    ("job", "target", "feed", "statement"),
    [
        (upserts.upsert_shops, "shop", "shop_update", "shop_upsert"),
        (upserts.upsert_skus, "sku", "sku_upload", "sku_catalog_upsert"),
        (upserts.upsert_traffic, "traffic_daily", "traffic_feed", "traffic_upsert"),
    ],
)
def test_upsert_is_idempotent_and_independent_of_arrival_order(
    spark, warehouse, odd_dir, job, target, feed, statement
):
    for name in {"shop", target}:
        load_table(read_table(spark, odd_dir, name), name, warehouse)
    messages = read_table(spark, odd_dir, feed)
    is_late = F.col(TABLES[feed].key[0]) < 120
    job(warehouse, messages.filter(~is_late))
    job(warehouse, messages.filter(is_late))
    merged_df = upserts.read_merged_rows(warehouse, TABLES[target]).drop("action")
    assert_matches_sql(
        merged_df,
        f"SELECT {', '.join(merged_df.columns)} FROM ({load_sql(statement)})",
        odd_dir,
    )

    folders = warehouse.folders(target)
    quarantined = warehouse.read(f"{feed}_quarantine").collect()
    job(warehouse, messages)
    assert warehouse.folders(target) == folders
    assert quarantined
    assert_same_rows(warehouse.read(f"{feed}_quarantine").collect(), quarantined)


def test_daily_close_resumes_and_matches_full_ledger(spark, warehouse, tmp_path):
    order_rows = [
        {"pay_time": f"2025-01-0{day} 12:00", "writeoff_gmv": 100} for day in (1, 2, 4)
    ]
    source_dir = write_tables(
        tmp_path / "source",
        shop=[
            AGREEMENT,
            AGREEMENT | {"agreement_target": 50},
            AGREEMENT | {"agreement_target": 100},
        ],
        voucher_order=[
            *order_rows,
            *[row | {"shop_id": 2} for row in order_rows],
            order_rows[2] | {"shop_id": 3},
        ],
    )
    inputs = read_tables(spark, source_dir, "voucher_order", "shop")
    closing.close_day(warehouse, *inputs, date(2025, 1, 1))
    with stopped_after(1):
        closing.close_day(warehouse, *inputs, date(2025, 1, 4))
    reopened = Warehouse(spark, warehouse.location)
    assert closing.get_last_closed_date(reopened) == date(2025, 1, 2)

    for day in (4, 4, 2):
        closing.close_day(reopened, *inputs, date(2025, 1, day))
    assert_matches_sql(
        reopened.read("shop_metric").drop("created_at"),
        load_sql("settlement_ledger"),
        source_dir,
    )
    assert_matches_sql(
        reopened.read(closing.SHOP_STATE), load_sql("ledger_daily_close"), source_dir
    )


def test_daily_close_restates_only_late_orders_and_changed_terms(spark, warehouse):
    populate_warehouse(
        warehouse,
        shop=[AGREEMENT, {}],
        voucher_order=[*map(redeemed_on, (2, 4)), redeemed_on(3, shop_id=2)],
    )
    close_day_and_assert_matches_rebuild(warehouse, 4)
    (unaffected_partition,) = [
        folder
        for folder in warehouse.folders("shop_metric")
        if folder.endswith("01-03")
    ]

    late_orders = table(
        spark, "voucher_order", redeemed_on(1, order_id=7), redeemed_on(5, order_id=8)
    )
    load_table(late_orders, "voucher_order", warehouse, "append")
    close_day_and_assert_matches_rebuild(warehouse, 5)
    assert unaffected_partition in warehouse.folders("shop_metric")
    adjustments = warehouse.read(closing.ADJUSTMENTS).orderBy("stat_date")
    assert collect_as_strings(adjustments, "shop_id", "adjustment") == [
        ("1", "96.90"),
        ("1", "1.00"),
        ("1", "-1.00"),
    ]

    populate_warehouse(warehouse, shop=[{}, AGREEMENT | {"agreement_target": 100}])
    close_day_and_assert_matches_rebuild(warehouse, 5)
    assert collect_as_strings(
        warehouse.read("shop_metric").filter("rebate_amount > 0"), "shop_id"
    ) == ["2"]


def test_reports_never_read_stale_ledger(spark, warehouse):
    def get_gmv_and_uses_stored_ledger() -> tuple:
        ledger, _ = read_recent_ledger(spark, warehouse.location)
        return ledger.agg(F.sum("pay_gmv")).first()[0], all(
            "shop_metric" in file for file in ledger.inputFiles()
        )

    populate_warehouse(
        warehouse, shop=[{}], voucher_order=[redeemed_on(1), redeemed_on(2)]
    )
    closing.close_day(
        warehouse,
        warehouse.read("voucher_order"),
        warehouse.read("shop"),
        date(2025, 1, 2),
    )
    assert get_gmv_and_uses_stored_ledger() == (200, True)
    load_table(
        table(spark, "voucher_order", redeemed_on(1, order_id=3)),
        "voucher_order",
        warehouse,
        "append",
    )
    assert get_gmv_and_uses_stored_ledger() == (300, False)
    closing.close_day(
        warehouse,
        warehouse.read("voucher_order"),
        warehouse.read("shop"),
        date(2025, 1, 2),
    )
    assert get_gmv_and_uses_stored_ledger() == (300, True)


def test_recreating_warehouse_resets_daily_close_state(warehouse):
    tables = {"shop": [AGREEMENT], "voucher_order": list(map(redeemed_on, (1, 2, 3)))}
    populate_warehouse(warehouse, **tables)
    closing.close_day(
        warehouse,
        warehouse.read("voucher_order"),
        warehouse.read("shop"),
        date(2025, 1, 2),
    )
    create_warehouse(warehouse, "reopened")
    assert closing.get_last_closed_date(warehouse) is None
    populate_warehouse(warehouse, **tables)
    close_day_and_assert_matches_rebuild(warehouse, 3)


def test_completed_job_cleans_up_intermediate_tables(spark, warehouse, odd_dir):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    refresh.refresh_warehouse(warehouse, odd_dir)
    assert set(scratch_dir.iterdir()) == paths_before


def test_restatement_moves_rebate_date_and_posts_adjustments_once(spark, warehouse):
    order_rows = [
        {"pay_time": f"2025-01-0{day} 12:00", "writeoff_gmv": 100}
        for day in (1, 2, 3, 4)
    ]
    shop = table(spark, "shop", AGREEMENT)
    restated_orders = table(spark, "voucher_order", *order_rows)
    original_orders = table(
        spark, "voucher_order", order_rows[0] | {"writeoff_gmv": 0}, *order_rows[1:]
    )
    closing.open_books(warehouse, original_orders, shop, date(2025, 1, 3))
    with stopped_after(0):
        closing.restate_ledger(warehouse, restated_orders, shop)

    closing.restate_ledger(warehouse, restated_orders, shop)
    assert closing.restate_ledger(warehouse, restated_orders, shop).isEmpty()
    adjustments = warehouse.read(closing.ADJUSTMENTS).orderBy("stat_date")
    assert collect_as_strings(adjustments, "new_rebate_amount") == [
        "0.00",
        "1.00",
        "0.00",
    ]
    assert collect_as_strings(adjustments, "adjustment") == ["96.90", "1.00", "-1.00"]
    assert collect_as_strings(
        warehouse.read(closing.SHOP_STATE), "last_date", "rebate_date"
    ) == [("2025-01-03", "2025-01-02")]


def test_nightly_run_resumes_and_is_idempotent(warehouse, tmp_path):
    populate_warehouse(
        warehouse, shop=[{}], sku=[{}], voucher_order=[redeemed_on(1), redeemed_on(2)]
    )
    closing.close_day(
        warehouse,
        warehouse.read("voucher_order"),
        warehouse.read("shop"),
        date(2025, 1, 2),
    )
    # One nightly batch holds an agreement for shop 1, plus new shop 2 with its SKU, an order and the redemption.
    feeds_dir = write_tables(
        tmp_path / "feeds",
        shop_update=[
            AGREEMENT | {"effective_at": "2025-01-03"},
            {"shop_id": 2, "effective_at": "2025-01-03"},
        ],
        sku_upload=[{"csv_line": "7,2,new,tea,50,40,0,0,0,0"}, {"csv_line": "cut off"}],
        order_intake=[{"order_id": 9, "shop_id": 2, "sku_id": 7}],
        voucher_event=[
            {"order_id": 9, "event_type": "writeoff", "event_time": "2025-01-11 09:00"}
        ],
    )
    with stopped_after(4):
        nightly.update_warehouse(warehouse, feeds_dir)
    assert warehouse.folders("settlement_quality") == []

    nightly.update_warehouse(warehouse, feeds_dir)
    report = warehouse.read("settlement_quality").orderBy("shop_id")
    assert collect_as_strings(report, "rebate_amount_30d", "settlement_amount_30d") == [
        ("1.00", "194.80"),
        ("0.00", "38.76"),
    ]
    assert collect_as_strings(warehouse.read("sku_upload_quarantine"), "status") == [
        "malformed"
    ]

    table_names = [*WAREHOUSE_TABLES, *publishing.STANDARD_REPORTS]
    folders = list(map(warehouse.folders, table_names))
    nightly.update_warehouse(warehouse, feeds_dir)
    assert list(map(warehouse.folders, table_names)) == folders
    close_day_and_assert_matches_rebuild(warehouse, 10)


def test_interrupted_expiry_job_refunds_once_and_updates_ledger(spark, warehouse):
    unredeemed_orders = [
        {"pay_time": f"2025-01-{day} 23:59"} for day in ("01", "01", "02", "17")
    ]
    populate_warehouse(
        warehouse, shop=[{}], voucher_order=[*unredeemed_orders, redeemed_on(1)]
    )
    closing.open_books(
        warehouse, warehouse.read("voucher_order"), warehouse.read("shop")
    )
    events = table(
        spark,
        "voucher_event",
        {"order_id": 2, "event_type": "writeoff", "event_time": "2025-01-30 09:00"},
    )
    with stopped_after(1):
        expiry.refund_expired(warehouse, events)
    folders_after_refund = warehouse.folders("voucher_order")

    expiry.refund_expired(warehouse, events)
    assert warehouse.folders("voucher_order") == folders_after_refund
    assert collect_as_strings(
        expiry.expiry_report(warehouse).orderBy("order_id"),
        "action",
        "refund_time",
        "day_settlement",
    ) == [
        ("refunded", "2025-01-17 00:00:00", "-3.10"),
        ("held", None, "-3.10"),
    ]


def test_restarted_suite_builds_only_missing_reports(warehouse, odd_dir):
    with stopped_after(6):
        publishing.run_report_suite(warehouse, odd_dir, "monday")
    ledger_folders = warehouse.folders(publishing.REPORT_LEDGER)
    assert len(publishing.run_report_suite(warehouse, odd_dir, "monday")) == 7
    assert warehouse.folders(publishing.REPORT_LEDGER) == ledger_folders
    for name in publishing.STANDARD_REPORTS:
        assert_matches_sql(warehouse.read(name), load_sql(name), odd_dir)

    assert publishing.run_report_suite(warehouse, odd_dir, "monday") == []
    assert publishing.run_report_suite(
        warehouse, odd_dir, "tuesday", ["channel_aov"]
    ) == ["channel_aov"]
    with pytest.raises(ValueError, match="Unknown reports"):
        publishing.run_report_suite(warehouse, odd_dir, "tuesday", ["horoscope"])


def test_snapshot_overwrites_previous_and_preserves_row_order_across_files(
    warehouse, odd_dir, configure
):
    publishing.export_snapshots(warehouse, sample_dir("sf0.001"))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folders = publishing.export_snapshots(warehouse, odd_dir)
    assert_matches_sql(
        publishing.read_snapshot_records(warehouse, folders),
        load_sql("report_snapshot_export"),
        odd_dir,
    )
    for report, folder in folders.items():
        assert len(list(Path(folder.removeprefix("file:")).glob("*.csv"))) > 1
        assert_matches_sql(
            warehouse.read(publishing.snapshot_name(report)), load_sql(report), odd_dir
        )


def test_edge_case_tables_cover_every_intake_verdict(odd_dir):
    _, verdicts = run_sql(
        expand_sql("SELECT DISTINCT verdict FROM ${order_intake_screen}"), odd_dir
    )
    assert len(verdicts) == 8
