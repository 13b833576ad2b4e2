"""Tests for the streaming jobs with out-of-order data, multiple micro-batches, failures and replays."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    stopped_after,
    table,
    collect_as_strings,
)
from voucherbook.cli import STREAMS
from voucherbook.sources.files import Folder
from voucherbook.sources.tables import load_table, read_tables, stream_table
from voucherbook.sources.warehouse import Warehouse, group_by_partition
from voucherbook.sql_text import load_sql
from voucherbook.streaming import bursts, ledger, sales, sinks, vouchers
from voucherbook.streaming.sinks import (
    KeyedTable,
    run_available_now,
    start_with_interval,
)

RESULT_READERS = {
    "order_pricing": sales.priced_totals,
    "channel_gmv": sales.CHANNEL_HOURLY.read,
    "settlement_ledger": ledger.LIVE_LEDGER.read,
    "purchase_bursts": bursts.current_bursts,
    "voucher_state": vouchers.VOUCHER_STATES.read,
    "refund_alerts": vouchers.REFUND_ALERTS.read,
    "redemption_match": vouchers.REDEMPTION_MATCHES.read,
}


class StreamInputDir:
    """An input directory for writing Parquet files and reading them back as a stream."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def receive(self, name: str, *rows: dict, days_old: int = 0) -> None:
        self.files += 1
        (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it atomically, since a stream may be watching the directory.
        pq.write_table(build_arrow_table(name, rows), self.folder / "arriving")
        os.utime(self.folder / "arriving", (time.time() - days_old * 86_400,) * 2)
        (self.folder / "arriving").rename(
            self.folder / f"{name}.parquet" / f"{self.files}.parquet"
        )

    def stream(self, name: str):
        return stream_table(self.spark, str(self.folder), name, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path, configure) -> StreamInputDir:
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def scanned():
    """Record the partitions passed to Spark for scanning, by table name. Clear the mapping to reset it."""
    partitions_by_table = defaultdict(set)
    original_scan = Warehouse._scan

    def scan_spy(warehouse, name, columns, folders):
        partitions_by_table[name] |= group_by_partition(folders).keys()
        return original_scan(warehouse, name, columns, folders)

    with patch.object(Warehouse, "_scan", scan_spy):
        yield partitions_by_table


@pytest.mark.parametrize("name", RESULT_READERS)
def test_result_is_independent_of_batching_restarts_and_file_mtimes(
    spark, warehouse, inbox, odd_dir, name
):
    job, stream_sources, lookup_tables = STREAMS[name]
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(6).shuffle(rows)

    def write_chunk(chunk_index: int, days_old: int = 0) -> None:
        for source in stream_sources:
            inbox.receive(source, *tables[source][chunk_index::3], days_old=days_old)

    def run_stream() -> None:
        reopened = Warehouse(spark, warehouse.location)
        run_available_now(
            job(
                reopened,
                *map(inbox.stream, stream_sources),
                *read_tables(spark, odd_dir, *lookup_tables),
            )
        )

    write_chunk(0)
    write_chunk(1)
    with stopped_after(1):
        run_stream()
    write_chunk(2, days_old=30)
    run_stream()
    assert_matches_sql(
        RESULT_READERS[name](warehouse), load_sql(f"stream_{name}"), odd_dir
    )


def test_batch_committed_before_failure_is_not_duplicated_on_replay(
    spark, warehouse, inbox
):
    original_create_text = Folder.create_text

    def commit_then_fail(*args) -> None:
        original_create_text(*args)
        raise OSError("stopped by the test")

    def run_stream() -> None:
        run_available_now(
            sales.order_pricing(
                warehouse, inbox.stream("order_intake"), table(spark, "sku", {})
            )
        )

    messages = [{}, {"quantity": 0}, {"sku_id": 9}, {"pay_time": None}]
    inbox.receive("order_intake", *messages)
    with patch.object(Folder, "create_text", commit_then_fail), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    inbox.receive("order_intake", *messages, {})
    run_stream()
    assert sorted(
        collect_as_strings(warehouse.read(sales.PRICED_MESSAGES), "intake_id")
    ) == ["1", "5"]
    rejected_df = warehouse.read(sales.UNPRICED_MESSAGES).orderBy("intake_id")
    assert collect_as_strings(rejected_df, "status") == [
        "unpriceable",
        "unknown_sku",
        "missing_value",
    ]


def test_stream_fails_to_start_when_checkpoint_is_missing(warehouse, inbox):
    inbox.receive("voucher_order", {})
    with warehouse.load() as load:
        load.record("channel_gmv", 0)
    with pytest.raises(RuntimeError, match="checkpoint is missing"):
        sales.channel_gmv(warehouse, inbox.stream("voucher_order"))


def test_running_stream_picks_up_new_files(warehouse, inbox):
    inbox.receive("voucher_order", {})
    query = start_with_interval(
        sales.channel_gmv(warehouse, inbox.stream("voucher_order")), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        inbox.receive("voucher_order", {"order_id": 2})
        # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_as_strings(sales.CHANNEL_HOURLY.read(warehouse), "pay_orders") == [
        "2"
    ]


def test_late_order_updates_rebate_date_and_amount(spark, warehouse, inbox):
    shop = table(
        spark,
        "shop",
        {"has_agreement": 1, "agreement_target": 150, "agreement_rebate_rate": "0.2"},
    )

    def ingest_and_get_rebates(*days: int) -> list[tuple]:
        inbox.receive(
            "voucher_order",
            *[
                {"pay_time": f"2025-01-0{day} 12:00", "writeoff_gmv": 100}
                for day in days
            ],
        )
        run_available_now(
            ledger.settlement_ledger(warehouse, inbox.stream("voucher_order"), shop)
        )
        return collect_as_strings(
            ledger.LIVE_LEDGER.read(warehouse).filter("rebate_amount <> 0"),
            "stat_date",
            "rebate_amount",
        )

    assert ingest_and_get_rebates(2) == []
    assert ingest_and_get_rebates(4) == [("2025-01-04", "1.00")]
    assert ingest_and_get_rebates(5, 6) == [("2025-01-04", "1.00")]
    assert ingest_and_get_rebates(4) == [("2025-01-04", "1.50")]
    assert ingest_and_get_rebates(1) == [("2025-01-02", "1.00")]


def test_late_orders_write_only_changed_ledger_rows(spark, warehouse, inbox, scanned):
    agreement = {"has_agreement": 1, "agreement_rebate_rate": "0.2"}
    shop = table(
        spark,
        "shop",
        agreement | {"agreement_target": 800},
        agreement | {"agreement_target": 100},
    )
    load_table(table(spark, "shop_metric", {}), "shop_metric", warehouse)
    batch_ledger_dirs = warehouse.folders("shop_metric")

    def ingest_and_count_written_rows(*orders: tuple[int, int]) -> int:
        scanned.clear()
        rows = [
            {"shop_id": n, "pay_time": f"2025-01-0{day} 12:00", "writeoff_gmv": 100}
            for n, day in orders
        ]
        inbox.receive("voucher_order", *rows)
        run_available_now(
            ledger.settlement_ledger(warehouse, inbox.stream("voucher_order"), shop)
        )
        return spark.read.parquet(
            f"{warehouse.location}/{ledger.LIVE_LEDGER.name}"
        ).count()

    assert (
        ingest_and_count_written_rows(
            *[(shop_id, day) for shop_id in range(1, 51) for day in range(1, 10)]
        )
        == 450
    )
    # Expect ten updated shop-day rows, plus the row that previously held shop 1's rebate.
    assert (
        ingest_and_count_written_rows(
            (1, 7), *[(shop_id, 2) for shop_id in range(2, 11)]
        )
        == 450 + 11
    )
    assert scanned[ledger.LIVE_LEDGER.name] == {
        f"2025-01-0{day}" for day in (2, 7, 8, 9)
    }
    assert warehouse.folders("shop_metric") == batch_ledger_dirs


def test_stream_table_rejects_warehouse_or_missing_source(spark, warehouse, tmp_path):
    load_table(table(spark, "voucher_order", {}), "voucher_order", warehouse)
    with pytest.raises(FileNotFoundError, match="not a warehouse"):
        stream_table(spark, warehouse.location, "voucher_order")
    with pytest.raises(FileNotFoundError, match="holds no voucher_order.parquet"):
        stream_table(spark, str(tmp_path / "mistyped"), "voucher_order")


def test_redemption_match_scans_only_partitions_within_match_window(
    warehouse, inbox, scanned
):
    def run_batch(
        first_id: int, pay_times: list[str], redemption_times: list[str]
    ) -> None:
        scanned.clear()
        payments = [
            {"intake_id": n, "order_id": 1, "pay_time": ts}
            for n, ts in enumerate(pay_times, first_id)
        ]
        events = [
            {"event_id": n, "order_id": 1, "event_time": ts}
            for n, ts in enumerate(redemption_times, first_id)
        ]
        inbox.receive("order_intake", *payments)
        inbox.receive(
            "voucher_event", *[event | {"event_type": "writeoff"} for event in events]
        )
        run_available_now(
            vouchers.redemption_match(
                warehouse, inbox.stream("order_intake"), inbox.stream("voucher_event")
            )
        )

    run_batch(
        1,
        ["2025-01-01", "2025-03-01", "2025-05-01"],
        ["2025-02-01", "2025-04-01", "2025-06-01"],
    )
    run_batch(11, ["2025-01-17", "2025-05-31"], ["2025-01-16", "2025-05-02"])
    assert scanned[vouchers.SEEN_PAYMENTS] == {
        "2025-01-01",
        "2025-05-01",
        "2025-01-17",
        "2025-05-31",
    }
    assert scanned[vouchers.SEEN_REDEMPTIONS] == {
        "2025-02-01",
        "2025-06-01",
        "2025-01-16",
        "2025-05-02",
    }
    matches = dict(
        collect_as_strings(
            vouchers.REDEMPTION_MATCHES.read(warehouse), "intake_id", "event_id"
        )
    )
    assert matches == {"1": "11", "2": None, "3": "12", "11": "1", "12": "3"}


def test_purchase_bursts_prunes_partitions_but_finds_multi_day_burst(
    warehouse, inbox, scanned
):
    def run_batch(*times: str) -> None:
        scanned.clear()
        inbox.receive(
            "voucher_order",
            *[{"user_id": 1, "pay_time": f"2025-01-{time}"} for time in times],
        )
        run_available_now(
            bursts.purchase_bursts(warehouse, inbox.stream("voucher_order"))
        )

    run_batch(
        "01 12:00",
        "30 12:00",
        *[
            f"{day} {n // 2:02}:{n % 2 * 30:02}"
            for day in (10, 11, 12)
            for n in range(48)
        ],
    )
    run_batch("13 00:00")
    assert scanned[bursts.BURSTS.name] == {"2025-01-10"}
    assert collect_as_strings(bursts.current_bursts(warehouse), "pay_orders") == ["145"]


def test_priced_message_directory_count_is_bounded_across_batches(
    spark, warehouse, inbox
):
    for intake_id in range(7):
        inbox.receive("order_intake", {"intake_id": intake_id})
    with patch.object(sinks, "MAX_FOLDERS", 2):
        run_available_now(
            sales.order_pricing(
                warehouse, inbox.stream("order_intake"), table(spark, "sku", {})
            )
        )
    assert len(warehouse.folders(sales.PRICED_MESSAGES)) <= 2
    assert warehouse.folders(sales.UNPRICED_MESSAGES) == []
    assert collect_as_strings(sales.priced_totals(warehouse), "messages") == ["7"]


def test_each_batch_compacts_only_a_subset_of_partitions(spark, warehouse):
    scores = KeyedTable(
        "score",
        {"id": "bigint", "points": "int"},
        key=("id",),
        partition="id % 5",
        compact_every=3,
    )
    for points in range(8):
        with warehouse.load() as load:
            scores.apply(load, spark.range(20).selectExpr("id", f"{points} AS points"))
        dir_counts = [
            len(dirs)
            for dirs in group_by_partition(warehouse.folders("score")).values()
        ]
        assert max(dir_counts) <= 5 and (points == 0 or dir_counts.count(1) <= 2)
    assert sorted(scores.read(warehouse).collect()) == [(key, 7) for key in range(20)]
    scores.compact(warehouse)
    assert len(warehouse.folders("score")) == 5
    assert sorted(scores.read(warehouse).collect()) == [(key, 7) for key in range(20)]


def test_late_order_merges_two_bursts(warehouse, inbox):
    def ingest_and_get_burst_sizes(*times: str) -> list[str]:
        inbox.receive(
            "voucher_order",
            *[{"user_id": 1, "pay_time": f"2025-01-10 {time}"} for time in times],
        )
        run_available_now(
            bursts.purchase_bursts(warehouse, inbox.stream("voucher_order"))
        )
        return collect_as_strings(bursts.current_bursts(warehouse), "pay_orders")

    assert ingest_and_get_burst_sizes(
        "10:00", "10:30", "11:30", "11:31", "12:01:01"
    ) == ["2", "2"]
    assert ingest_and_get_burst_sizes("11:00") == ["5"]


def test_late_redemptions_retract_refund_alerts(warehouse, inbox):
    def ingest_and_count_alerts(event_type: str, *event_ids: int) -> int:
        base_event = {"event_type": event_type, "event_time": "2025-01-10 07:00"}
        inbox.receive(
            "voucher_event",
            *[base_event | {"event_id": event_id} for event_id in event_ids],
        )
        run_available_now(
            vouchers.refund_alerts(warehouse, inbox.stream("voucher_event"))
        )
        return vouchers.REFUND_ALERTS.read(warehouse).count()

    assert ingest_and_count_alerts("refund", 1, 2, 2, 3) == 4
    assert ingest_and_count_alerts("writeoff", 4, 5, 6) == 0


def test_compaction_preserves_current_rows(spark, warehouse):
    scores = KeyedTable(
        "score", {"id": "int", "points": "int"}, key=("id",), compact_every=2
    )
    expected = {}
    # Each batch upserts points by id; None marks the id as deleted.
    for batch in (
        {1: 1, 2: 2},
        {1: 10, 3: 3},
        {2: None},
        {2: 20, 3: None},
        {4: 4},
        {1: None},
    ):
        changes = [(key, points, points is None) for key, points in batch.items()]
        with warehouse.load() as load:
            scores.apply(
                load,
                spark.createDataFrame(changes, "id int, points int, withdrawn boolean"),
            )
        expected = {
            key: points
            for key, points in (expected | batch).items()
            if points is not None
        }
        assert sorted(scores.read(warehouse).collect()) == sorted(expected.items())
        assert len(warehouse.folders("score")) <= 2
