"""Command-line interface for running queries and warehouse maintenance jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from voucherbook.catalog import all_queries
from voucherbook.plans import (
    closing,
    expiry,
    nightly,
    orders,
    publishing,
    refresh,
    upserts,
)
from voucherbook.session import build_session
from voucherbook.sources.csv_files import export_report_csv
from voucherbook.sources.namespace import (
    create_warehouse,
    describe_tables,
    register_tables,
)
from voucherbook.sources.scratch import materialize
from voucherbook.sources.tables import read_table, read_tables, stream_table
from voucherbook.sources.warehouse import Warehouse
from voucherbook.streaming import bursts, ledger, sales, vouchers
from voucherbook.streaming.sinks import run_available_now, start_with_interval

UPSERTS = {
    "shop_update": upserts.upsert_shops,
    "sku_upload": upserts.upsert_skus,
    "traffic_feed": upserts.upsert_traffic,
    "voucher_event": orders.merge_notices,
}

# Maps each stream name to (job, streaming source tables, static lookup tables).
STREAMS = {
    "order_pricing": (sales.order_pricing, ["order_intake"], ["sku"]),
    "channel_gmv": (sales.channel_gmv, ["voucher_order"], []),
    "settlement_ledger": (ledger.settlement_ledger, ["voucher_order"], ["shop"]),
    "purchase_bursts": (bursts.purchase_bursts, ["voucher_order"], []),
    "voucher_state": (vouchers.voucher_state, ["voucher_event"], []),
    "refund_alerts": (vouchers.refund_alerts, ["voucher_event"], []),
    "redemption_match": (
        vouchers.redemption_match,
        ["order_intake", "voucher_event"],
        [],
    ),
}

# Tables that streaming jobs upsert by key.
KEYED_TABLES = {
    table.name: table
    for table in (
        sales.CHANNEL_HOURLY,
        ledger.LIVE_LEDGER,
        ledger.REBATE_PROGRESS,
        bursts.BURSTS,
        vouchers.VOUCHER_STATES,
        vouchers.REFUND_ALERTS,
        vouchers.REDEMPTION_MATCHES,
    )
}

# Maps each command parameter to its argparse argument name and options.
PARAMETERS = {
    "query": (
        "query",
        {
            "choices": all_queries(),
            "metavar": "QUERY",
            "help": "a name from the list command",
        },
    ),
    "feed": ("feed", {"choices": UPSERTS}),
    "table": ("table", {"help": "the name of a stored table"}),
    "stream": ("stream", {"choices": STREAMS}),
    "reports": (
        "reports",
        {"nargs": "*", "metavar": "REPORT", "help": "default: all twelve"},
    ),
    "data": (
        "--data",
        {"required": True, "help": "a folder of NAME.parquet tables, or a warehouse"},
    ),
    "warehouse": (
        "--warehouse",
        {"required": True, "help": "the folder of the warehouse to work on"},
    ),
    "namespace": (
        "--namespace",
        {"required": True, "help": "a namespace of the Spark catalog"},
    ),
    "day": (
        "--day",
        {"required": True, "type": date.fromisoformat, "help": "yyyy-MM-dd"},
    ),
    "run_id": (
        "--run-id",
        {"required": True, "help": "repeat an id to resume that run"},
    ),
    "every": ("--every", {"help": "keep running at this interval, such as '1 minute'"}),
    "output": (
        "--output",
        {"help": "a new folder for the whole result; default: print its first rows"},
    ),
    "csv": ("--csv", {"action": "store_true", "help": "write CSV instead of Parquet"}),
}


def _print_rows(df: DataFrame) -> None:
    df.show(100, truncate=40)


def _list_queries() -> None:
    """List the available queries."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _run_query(query: str, data: str, output: str | None, csv: bool) -> None:
    """Run a query and print or write its result."""
    result = all_queries()[query](build_session(), data)
    if output is None:
        _print_rows(result)
    elif csv:
        export_report_csv(result, output)
    else:
        result.write.parquet(output)


def _create_tables(warehouse: Warehouse, namespace: str) -> None:
    """Create five empty warehouse tables, replacing any existing versions."""
    create_warehouse(warehouse, namespace)
    _print_rows(describe_tables(warehouse.spark, namespace))


def _register_tables(warehouse: Warehouse, namespace: str) -> None:
    """Register the warehouse's current table data in the Spark catalog."""
    register_tables(warehouse, namespace)


def _refresh_tables(warehouse: Warehouse, data: str) -> None:
    """Reload all base tables and rebuild the ledger."""
    refresh.refresh_warehouse(warehouse, data)
    _print_rows(refresh.control_totals(warehouse))


def _load_orders(warehouse: Warehouse, data: str) -> None:
    """Validate, price and append incoming orders."""
    appended = orders.load_orders(
        warehouse, *read_tables(warehouse.spark, data, "order_intake", "voucher_event")
    )
    print(f"{appended.count()} orders appended")


def _merge_feed(feed: str, warehouse: Warehouse, data: str) -> None:
    """Merge a feed of updates or voucher events into its target table."""
    UPSERTS[feed](warehouse, read_table(warehouse.spark, data, feed))


def _run_nightly(warehouse: Warehouse, data: str) -> None:
    """Apply all five feeds, update the ledger and republish the standard reports."""
    nightly.update_warehouse(warehouse, data)
    _print_rows(publishing.report_totals(warehouse))


def _refund_expired(warehouse: Warehouse, data: str) -> None:
    """Refund expired, unredeemed vouchers, except those with an event in the feed."""
    expiry.refund_expired(warehouse, read_table(warehouse.spark, data, "voucher_event"))
    _print_rows(expiry.expiry_report(warehouse).groupBy("action").count())


def _repair_outcomes(warehouse: Warehouse) -> None:
    """Recompute the stored orders' outcome flags and amounts from their timestamps."""
    orders.repair_outcomes(warehouse)


def _close_day(warehouse: Warehouse, day: date) -> None:
    """Restate changes to closed days, then close the ledger up to and including the given day."""
    closing.close_day(
        warehouse, warehouse.read("voucher_order"), warehouse.read("shop"), day
    )


def _restate_ledger(warehouse: Warehouse) -> None:
    """Restate the ledger from the stored orders and post the adjustments."""
    _print_rows(
        closing.restate_ledger(
            warehouse, warehouse.read("voucher_order"), warehouse.read("shop")
        )
    )


def _reconcile_ledger(warehouse: Warehouse) -> None:
    """Reconcile the stored ledger with the stored orders; print any mismatches and exit with an error."""
    mismatches = materialize(closing.reconcile_stored_ledger(warehouse))
    if not mismatches.isEmpty():
        _print_rows(mismatches)
        raise SystemExit(f"{mismatches.count()} mismatches")
    print("The ledger agrees with the orders")


def _publish_reports(
    reports: Sequence[str], warehouse: Warehouse, data: str, run_id: str
) -> None:
    """Publish the standard reports as tables."""
    publishing.run_report_suite(warehouse, data, run_id, reports)
    _print_rows(publishing.report_totals(warehouse, reports))


def _export_snapshots(warehouse: Warehouse, data: str) -> None:
    """Export CSV snapshots of the shop tier and settlement quality reports."""
    for report, path in publishing.export_snapshots(warehouse, data).items():
        print(f"{report}: {path}")


def _stream(stream: str, warehouse: Warehouse, data: str, every: str | None) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job, source_tables, lookup_tables = STREAMS[stream]
    streams = [stream_table(warehouse.spark, data, name) for name in source_tables]
    writer = job(
        warehouse, *streams, *read_tables(warehouse.spark, data, *lookup_tables)
    )
    if every:
        start_with_interval(writer, every).awaitTermination()
    else:
        run_available_now(writer)


def _show_table(table: str, warehouse: Warehouse) -> None:
    """Print the first rows of a stored table, such as a quarantine table or streaming output."""
    _print_rows(
        KEYED_TABLES[table].read(warehouse)
        if table in KEYED_TABLES
        else warehouse.read(table)
    )


def _compact_table(table: str, warehouse: Warehouse) -> None:
    """Compact a table's small files."""
    if table in KEYED_TABLES:
        KEYED_TABLES[table].compact(warehouse)
    else:
        warehouse.compact(table)


def _list_superseded(warehouse: Warehouse) -> None:
    """List the directories and log files that no current table references."""
    for path in warehouse.superseded():
        print(path)


COMMANDS = {
    "list": _list_queries,
    "query": _run_query,
    "create": _create_tables,
    "register": _register_tables,
    "refresh": _refresh_tables,
    "load-orders": _load_orders,
    "merge": _merge_feed,
    "nightly": _run_nightly,
    "refund-expired": _refund_expired,
    "repair-outcomes": _repair_outcomes,
    "close-day": _close_day,
    "restate": _restate_ledger,
    "reconcile": _reconcile_ledger,
    "reports": _publish_reports,
    "export": _export_snapshots,
    "stream": _stream,
    "show": _show_table,
    "compact": _compact_table,
    "superseded": _list_superseded,
}
# Commands that may create a new warehouse. All others treat a missing warehouse as a mistyped path.
BOOTSTRAP_COMMANDS = ("create", "refresh", "reports", "export", "stream")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = argparse.ArgumentParser(prog="voucherbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters:
            arg_name, arg_options = PARAMETERS[parameter]
            subparser.add_argument(arg_name, **arg_options)

    arguments = vars(parser.parse_args(argv))
    name = arguments.pop("command")
    if "warehouse" in arguments:
        warehouse = arguments["warehouse"] = Warehouse(
            build_session(), arguments["warehouse"]
        )
        if name not in BOOTSTRAP_COMMANDS and not warehouse.exists():
            parser.error(f"there is no warehouse at {warehouse.location}")
    COMMANDS[name](**arguments)
