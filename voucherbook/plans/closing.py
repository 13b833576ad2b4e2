"""Incremental daily close of the ledger, and restatement when closed days change.

A daily close reads only that day's orders and one state row per shop, never the full history. Late
orders and notices also require the orders for the affected pay dates and the ledger rows of the affected shops.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.money import money_sum_or_zero
from voucherbook.operators.periods import filter_by_pay_date, pay_date
from voucherbook.settlement.ledger import (
    LEDGER_KEY,
    get_rebate_agreements,
    with_rebates,
    settle_daily_totals,
    settlement_ledger,
    shop_daily_rollup,
)
from voucherbook.settlement.reconcile import ledger_adjustments, reconcile_settlement
from voucherbook.sources.ledger_status import (
    CLOSED_THROUGH,
    TERMS_SOURCE,
    get_last_closed_date,
    mark_rebuilt,
    mark_settled,
    get_unsettled_sources,
)
from voucherbook.sources.schemas import SHOP_METRIC
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import (
    Load,
    Warehouse,
    collect_distinct_dates,
    warehouse_job,
)

LEDGER = SHOP_METRIC.name
SHOP_STATE = "shop_ledger_state"
ADJUSTMENTS = "ledger_adjustment"


def _write_shop_state(
    load: Load,
    ledger: DataFrame,
    shop: DataFrame,
    day: date,
    opening: DataFrame | None = None,
) -> None:
    """Write each shop's cumulative totals after adding the ``ledger`` rows to its ``opening`` state."""
    daily_amounts = ledger.select(
        *LEDGER_KEY,
        "writeoff_gmv",
        F.col("rebate_amount").alias("rebate_total"),
        F.col("settlement_amount").alias("settlement_total"),
    )
    increments = with_rebates(daily_amounts, shop, opening=opening).select(
        "shop_id",
        F.col("stat_date").alias("last_date"),
        F.lit(1).alias("ledger_days"),
        F.col("writeoff_gmv").alias("cum_writeoff_gmv"),
        "rebate_total",
        "settlement_total",
        F.when(F.col("reaches_target"), F.col("stat_date")).alias("rebate_date"),
    )
    state = (
        (increments if opening is None else increments.unionByName(opening))
        .groupBy("shop_id")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("ledger_days").alias("ledger_days"),
            *[
                money_sum_or_zero(name).alias(name)
                for name in ("cum_writeoff_gmv", "rebate_total", "settlement_total")
            ],
            F.min("rebate_date").alias("rebate_date"),
        )
    )
    load.replace(SHOP_STATE, state)
    load.record(CLOSED_THROUGH, day.isoformat())


def _rebuild_ledger(
    load: Load, orders: DataFrame, shop: DataFrame, through: date | None
) -> DataFrame:
    ledger = load.replace(
        LEDGER,
        settlement_ledger(
            filter_by_pay_date(orders, None, through) if through else orders, shop
        ),
    )
    mark_rebuilt(load, through)
    if through:
        _write_shop_state(load, ledger, shop, through)
    return ledger


def _post_adjustments(
    load: Load, old_ledger: DataFrame, new_ledger: DataFrame
) -> DataFrame:
    adjustments = ledger_adjustments(old_ledger, new_ledger).withColumn(
        "posted_at", F.localtimestamp()
    )
    return load.append(ADJUSTMENTS, adjustments).drop("posted_at")


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows found in only one input, compared on ``new_df``'s columns. Inputs must have no duplicates."""
    return (
        old_df.select(new_df.columns)
        .union(new_df)
        .groupBy(new_df.columns)
        .count()
        .filter("count = 1")
    )


@warehouse_job
def open_books(
    warehouse: Warehouse,
    orders: DataFrame,
    shop: DataFrame,
    through: date | None = None,
) -> None:
    """Build the full ledger, or build it up to ``through`` and save the shop state for later daily closes."""
    with warehouse.load() as load:
        _rebuild_ledger(load, orders, shop, through)


@warehouse_job
def close_day(
    warehouse: Warehouse, orders: DataFrame, shop: DataFrame, day: date
) -> None:
    """Close ``day``, after restating changes to closed days and closing any days an interrupted run left open.

    Each day's ledger rows and resulting shop state are committed atomically. The first call initializes the ledger.
    """
    last_closed = get_last_closed_date(warehouse)
    if last_closed is None:
        open_books(warehouse, orders, shop, day)
        return
    restate_changes(warehouse, orders, shop)
    while last_closed < day:
        last_closed += timedelta(days=1)
        opening = warehouse.read(SHOP_STATE)
        ledger_rows = settle_daily_totals(
            shop_daily_rollup(filter_by_pay_date(orders, last_closed, last_closed)),
            shop,
            opening=opening,
        )
        with warehouse.load() as load:
            _write_shop_state(
                load, load.append(LEDGER, ledger_rows), shop, last_closed, opening
            )
            mark_settled(load, [last_closed.isoformat()])


@warehouse_job
def restate_changes(
    warehouse: Warehouse, orders: DataFrame, shop: DataFrame, all_days: bool = False
) -> None:
    """Incrementally update the ledger with unsettled changes to the warehouse's ``orders`` and ``shop`` tables.

    Changed pay dates are re-aggregated. Shops whose totals or terms may have changed are settled again from the
    ledger's own daily totals, since their rebate date can move. Only days with a changed row are rewritten.
    If the ledger is closed daily, days that are not yet closed are skipped unless ``all_days`` is set.
    """
    last_closed = get_last_closed_date(warehouse)
    changed_sources = get_unsettled_sources(
        warehouse, None if all_days else last_closed
    )
    if not changed_sources:
        return
    changed_dates = sorted(changed_sources - {TERMS_SOURCE})
    stored_ledger = warehouse.read(LEDGER).drop("created_at")
    is_changed = F.col("stat_date").isin(changed_dates)
    new_totals = materialize(
        shop_daily_rollup(orders.filter(pay_date(orders).isin(changed_dates)))
    )

    changed_keys = materialize(
        _symmetric_difference(stored_ledger.filter(is_changed), new_totals).select(
            LEDGER_KEY
        )
    )
    affected_shops = changed_keys.select("shop_id")
    if TERMS_SOURCE in changed_sources:
        rebate_rows = stored_ledger.filter("rebate_amount <> 0")
        rebated_shops = (
            warehouse.read(SHOP_STATE).filter("rebate_date IS NOT NULL")
            if last_closed
            else rebate_rows
        )
        affected_shops = affected_shops.union(
            get_rebate_agreements(shop).select("shop_id")
        ).union(rebated_shops.select("shop_id"))
    affected_shops = materialize(affected_shops.distinct())

    def filter_by_shops(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(affected_shops, "shop_id", how)

    daily_totals = (
        stored_ledger.filter(~is_changed).select(new_totals.columns).union(new_totals)
    )
    old_rows = filter_by_shops(stored_ledger)
    new_rows = materialize(settle_daily_totals(filter_by_shops(daily_totals), shop))
    # Days with changed totals are rewritten anyway, so compare full rows only for the remaining days.
    rewrite_dates = collect_distinct_dates(changed_keys, "stat_date")
    needs_diff = ~F.col("stat_date").isin([day for day in rewrite_dates if day])
    rewrite_dates += collect_distinct_dates(
        _symmetric_difference(old_rows.filter(needs_diff), new_rows.filter(needs_diff)),
        "stat_date",
    )
    with warehouse.load() as load:
        if rewrite_dates:
            merged = filter_by_shops(stored_ledger, "left_anti").unionByName(new_rows)
            load.replace_days(
                LEDGER,
                rewrite_dates,
                merged.filter(F.col("stat_date").isin(rewrite_dates)),
            )
            _post_adjustments(load, old_rows, new_rows)
        if last_closed:
            unaffected_state = filter_by_shops(warehouse.read(SHOP_STATE), "left_anti")
            _write_shop_state(
                load,
                new_rows,
                shop,
                max([last_closed, *map(date.fromisoformat, changed_dates)]),
                opening=unaffected_state,
            )
        mark_settled(load, changed_sources)


@warehouse_job
def restate_ledger(
    warehouse: Warehouse, orders: DataFrame, shop: DataFrame
) -> DataFrame:
    """Recompute the entire stored ledger from ``orders``, then post and return the adjustments.

    Unlike :func:`restate_changes`, this also works for orders stored outside the warehouse.
    The ledger and adjustments are committed atomically; a rerun finds no differences and posts nothing.
    If the ledger is closed daily, only closed days are restated and the shop state is updated to match.
    """
    stored_ledger = warehouse.read(LEDGER)
    with warehouse.load() as load:
        return _post_adjustments(
            load,
            stored_ledger,
            _rebuild_ledger(load, orders, shop, get_last_closed_date(warehouse)),
        )


def reconcile_stored_ledger(warehouse: Warehouse) -> DataFrame:
    """Return discrepancies between the stored ledger and the stored orders, excluding days not yet closed."""
    orders = warehouse.read("voucher_order")
    last_closed = get_last_closed_date(warehouse)
    return reconcile_settlement(
        warehouse.read(LEDGER),
        filter_by_pay_date(orders, None, last_closed) if last_closed else orders,
    )
