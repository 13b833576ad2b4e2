"""Maintain the settlement ledger incrementally from a stream of orders.

Spark's state store holds exact totals per shop and date and emits those that a micro-batch changes. Only those
rows are written, unless the change can affect a rebate. In that case the shop's progress towards its target is
rolled back to that shop's earliest changed date and replayed from there; earlier dates are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from voucherbook.functions.money import MONEY_TYPE, money_sum_or_zero
from voucherbook.settlement.ledger import (
    LEDGER_KEY,
    get_rebate_agreements,
    with_rebates,
    settle_daily_totals,
    shop_daily_rollup,
)
from voucherbook.sources.schemas import SHOP_METRIC
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import (
    Load,
    Warehouse,
    group_by_partition,
    collect_distinct_dates,
)
from voucherbook.streaming.sinks import KeyedTable, warehouse_sink

# Stored separately from the daily batch ledger so that the two jobs do not conflict.
LIVE_LEDGER = KeyedTable(
    "shop_metric_live",
    {
        name: data_type
        for name, data_type in SHOP_METRIC.columns.items()
        if name != "created_at"
    },
    key=SHOP_METRIC.key,
    partition="stat_date",
)
# Progress is tracked for every shop, since any shop may sign a rebate agreement between runs.
REBATE_PROGRESS = KeyedTable(
    "live_rebate_progress",
    {"shop_id": "bigint", "cum_writeoff_gmv": MONEY_TYPE, "rebate_date": "date"},
    key=("shop_id",),
)


def _advance_rebate_progress(
    progress_df: DataFrame,
    daily_df: DataFrame,
    redeemed_gmv: Column,
    rebate_date: Column,
) -> DataFrame:
    """Add ``redeemed_gmv`` from ``daily_df`` to each shop's progress, keeping the earliest ``rebate_date``."""
    return (
        progress_df.select(*REBATE_PROGRESS.columns)
        .union(daily_df.select("shop_id", redeemed_gmv, rebate_date))
        .groupBy("shop_id")
        .agg(
            money_sum_or_zero("cum_writeoff_gmv").alias("cum_writeoff_gmv"),
            F.min("rebate_date").alias("rebate_date"),
        )
    )


def _get_affected_shops(
    warehouse: Warehouse, changes_df: DataFrame, shop: DataFrame
) -> DataFrame:
    """Return each changed shop's progress, with a ``replay_from`` date if its rebate is unearned or may change."""
    first_change_df = changes_df.groupBy("shop_id").agg(
        F.min("stat_date").alias("first_day")
    )
    progress_df = REBATE_PROGRESS.read(
        warehouse, lambda df: df.join(first_change_df, "shop_id", "left_semi")
    )
    needs_replay = F.col("agreement_target").isNotNull() & F.col("rebate_date").isNull()
    return (
        first_change_df.join(progress_df, "shop_id", "left")
        .join(get_rebate_agreements(shop), "shop_id", "left")
        .withColumn(
            "rebate_date",
            F.when(F.col("rebate_date") < F.col("first_day"), F.col("rebate_date")),
        )
        .select(
            *REBATE_PROGRESS.columns,
            F.when(needs_replay, F.col("first_day")).alias("replay_from"),
        )
    )


def _update_live_ledger(load: Load, changes_df: DataFrame, shop: DataFrame) -> None:
    """Apply the changed daily totals to the live ledger and the rebate progress table."""
    warehouse = load.warehouse
    affected_shops_df = materialize(_get_affected_shops(warehouse, changes_df, shop))
    days = []
    if stored_days := group_by_partition(warehouse.folders(LIVE_LEDGER.name)):
        replay_start = affected_shops_df.agg(
            F.min("replay_from").cast("string")
        ).first()[0]
        days = collect_distinct_dates(changes_df, "stat_date") + [
            day for day in stored_days if replay_start and day >= replay_start
        ]
    existing_df = LIVE_LEDGER.read(
        warehouse, lambda df: df.join(affected_shops_df, "shop_id", "left_semi"), days
    )

    replaced_df = existing_df.join(changes_df, LEDGER_KEY, "left_semi")
    unchanged_df = existing_df.join(changes_df, LEDGER_KEY, "left_anti").join(
        affected_shops_df, "shop_id"
    )
    replay_df = unchanged_df.filter(F.col("stat_date") >= F.col("replay_from")).select(
        existing_df.columns
    )
    opening_df = materialize(
        _advance_rebate_progress(
            affected_shops_df,
            replaced_df.unionByName(replay_df),
            -F.col("writeoff_gmv"),
            F.lit(None),
        )
    )

    daily_df = changes_df.unionByName(replay_df.select(changes_df.columns))
    compare_columns = [*LEDGER_KEY, "rebate_amount", "settlement_amount"]
    LIVE_LEDGER.apply(
        load,
        settle_daily_totals(daily_df, shop, opening=opening_df).join(
            replay_df, compare_columns, "left_anti"
        ),
    )

    rebates_df = with_rebates(daily_df, shop, opening=opening_df)
    target_reached_date = F.when(F.col("reaches_target"), F.col("stat_date"))
    REBATE_PROGRESS.apply(
        load,
        _advance_rebate_progress(
            opening_df, rebates_df, F.col("writeoff_gmv"), target_reached_date
        ),
    )


def settlement_ledger(
    warehouse: Warehouse, orders: DataFrame, shop: DataFrame
) -> DataStreamWriter:
    """Maintain ``LIVE_LEDGER`` as the settlement ledger of all orders processed so far."""

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        _update_live_ledger(load, materialize(batch_df, warehouse.spark), shop)

    return warehouse_sink(
        shop_daily_rollup(orders), warehouse, "live_ledger", "update", write_batch
    )
