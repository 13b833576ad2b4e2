"""End-to-end tests for the daily warehouse workflow through the CLI."""

from __future__ import annotations

import pytest

from tests.support import collect_as_strings, write_tables
from voucherbook.catalog import all_queries
from voucherbook.cli import main
from voucherbook.plans import closing


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "horoscope", "--data", "nowhere"])


def test_reconcile_fails_on_missing_warehouse(warehouse, capsys):
    with pytest.raises(SystemExit):
        main(["reconcile", "--warehouse", warehouse.location])
    assert "there is no warehouse" in capsys.readouterr().err


def test_load_close_restate_and_report(warehouse, tmp_path, capsys):
    source_dir = write_tables(
        tmp_path / "source",
        shop=[{}],
        sku=[{}],
        voucher_order=[{}],
        order_intake=[{"order_id": 2, "pay_time": "2025-01-11 12:00"}],
        voucher_event=[
            {"order_id": 1, "event_type": "writeoff", "event_time": "2025-01-12 19:00"}
        ],
    )
    warehouse_args = ["--warehouse", warehouse.location]
    main(["refresh", *warehouse_args, "--data", source_dir])
    main(["load-orders", *warehouse_args, "--data", source_dir])
    main(["close-day", *warehouse_args, "--day", "2025-01-11"])
    main(["merge", "voucher_event", *warehouse_args, "--data", source_dir])
    main(["repair-outcomes", *warehouse_args])
    capsys.readouterr()
    with pytest.raises(SystemExit, match="1 mismatches"):
        main(["reconcile", *warehouse_args])
    assert "writeoff_gmv" in capsys.readouterr().out

    main(["restate", *warehouse_args])
    assert collect_as_strings(
        warehouse.read(closing.ADJUSTMENTS), "stat_date", "adjustment"
    ) == [("2025-01-10", "96.90")]
    main(["reconcile", *warehouse_args])

    main(
        [
            "reports",
            "settlement_quality",
            *warehouse_args,
            "--data",
            warehouse.location,
            "--run-id",
            "1",
        ]
    )
    assert collect_as_strings(
        warehouse.read("settlement_quality"), "pay_gmv_30d", "writeoff_rate_30d"
    ) == [("200.00", "0.5000")]

    main(["stream", "voucher_state", *warehouse_args, "--data", source_dir])
    main(["compact", "voucher_state", *warehouse_args])
    main(["show", "voucher_state", *warehouse_args])
    assert "|redeemed|" in capsys.readouterr().out

    main(
        [
            "query",
            "chain_vs_single",
            "--data",
            warehouse.location,
            "--output",
            str(tmp_path / "out"),
            "--csv",
        ]
    )
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text().splitlines()[1].startswith(",1,200.00,0.5000,")
