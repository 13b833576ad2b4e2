"""Sessionize each user's orders into purchase bursts, with exact results however late the data arrives.

Spark's session windows require a watermark. Instead, each micro-batch merges its orders with the stored
bursts for the same users and dates, so a late order can extend a burst or merge two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from voucherbook.functions.columns import folded, is_flag_set
from voucherbook.functions.dates import days_between
from voucherbook.functions.money import MONEY_TYPE, money_sum_or_zero
from voucherbook.sources.schemas import TIMESTAMP
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import Load, Warehouse
from voucherbook.streaming.sinks import (
    TOMBSTONE,
    KeyedTable,
    collect_surrounding_dates,
    warehouse_sink,
)

# Includes single orders, since later arrivals may extend any of them into a burst.
BURSTS = KeyedTable(
    "purchase_burst",
    {
        "user_id": "bigint",
        "burst_start": TIMESTAMP,
        "burst_end": TIMESTAMP,
        "first_order_id": "bigint",
        "first_channel": "string",
        "pay_orders": "bigint",
        "pay_gmv": MONEY_TYPE,
        "refund_orders": "bigint",
    },
    key=("user_id", "burst_start"),
    partition="to_date(burst_start)",
)
# Progress key for the most date boundaries any burst has crossed, which bounds the lookback for stored bursts.
_MAX_BURST_DAYS_KEY = "purchase_burst_days"


def _burst_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several bursts into one."""
    first_order = F.min(F.struct("burst_start", "first_order_id", "first_channel"))
    return [
        *[
            first_order[name].alias(name)
            for name in ("burst_start", "first_order_id", "first_channel")
        ],
        F.max("burst_end").alias("burst_end"),
        F.sum("pay_orders").alias("pay_orders"),
        money_sum_or_zero("pay_gmv").alias("pay_gmv"),
        F.sum("refund_orders").alias("refund_orders"),
    ]


def _build_burst_fragments(orders: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each user's orders into ``gap_minutes`` buckets; orders in one bucket always share a burst.

    This limits skew: a user has at most one row per time bucket, regardless of their order count.
    """
    time_bucket = F.floor(
        (60 * F.hour("burst_start") + F.minute("burst_start")) / gap_minutes
    )
    order_bursts_df = orders.select(
        "user_id",
        F.col("pay_time").alias("burst_start"),
        F.col("pay_time").alias("burst_end"),
        F.col("order_id").alias("first_order_id"),
        folded("channel").alias("first_channel"),
        F.lit(1).alias("pay_orders"),
        F.col("user_pay").alias("pay_gmv"),
        is_flag_set("refund_status").cast("int").alias("refund_orders"),
    )
    return (
        order_bursts_df.groupBy("user_id", F.to_date("burst_start"), time_bucket)
        .agg(*_burst_aggregates())
        .select(*BURSTS.columns)
    )


def _compute_burst_changes(
    fragments_df: DataFrame, existing_df: DataFrame, gap: Column
) -> DataFrame:
    """Return the bursts that contain a new fragment, plus tombstones for the existing bursts merged into them."""
    user_window = Window.partitionBy("user_id").orderBy("burst_start", "first_order_id")
    max_previous_end = F.max("burst_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    combined_df = fragments_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )
    return (
        combined_df.withColumn("opens", F.col("burst_start") > max_previous_end + gap)
        .withColumn("burst", F.count_if("opens").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            *_burst_aggregates(),
            F.bool_or("is_new").alias("grew"),
            F.collect_list(F.when(~F.col("is_new"), F.col("burst_start"))).alias(
                "stored_starts"
            ),
        )
        .filter("grew")
        .withColumn(
            "start", F.explode(F.array_union(F.array("burst_start"), "stored_starts"))
        )
        .withColumns(
            {
                TOMBSTONE: F.col("start") != F.col("burst_start"),
                "burst_start": F.col("start"),
            }
        )
    )


def purchase_bursts(
    warehouse: Warehouse, orders: DataFrame, gap_minutes: int = 30
) -> DataStreamWriter:
    """Maintain ``BURSTS``: each user's sessions of consecutive orders at most ``gap_minutes`` apart."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        fragments_df = materialize(
            _build_burst_fragments(batch_df, gap_minutes), warehouse.spark
        )
        max_burst_days = warehouse.progress(_MAX_BURST_DAYS_KEY) or 0
        gap_days = gap_minutes // (24 * 60) + 1
        days = collect_surrounding_dates(
            fragments_df,
            "burst_start",
            before=max_burst_days + gap_days,
            after=gap_days,
        )
        existing_df = BURSTS.read(
            warehouse, lambda df: df.join(fragments_df, "user_id", "left_semi"), days
        )
        written_df = BURSTS.apply(
            load, _compute_burst_changes(fragments_df, existing_df, gap)
        )
        load.record(
            _MAX_BURST_DAYS_KEY,
            max(
                max_burst_days,
                written_df.agg(F.max(days_between("burst_start", "burst_end"))).first()[
                    0
                ]
                or 0,
            ),
        )

    purchases_df = orders.filter(F.col("user_id").isNotNull()).select(
        "user_id", "pay_time", "order_id", "channel", "user_pay", "refund_status"
    )
    return warehouse_sink(
        purchases_df, warehouse, "purchase_bursts", "append", write_batch
    )


def current_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the stored bursts that have at least two orders."""
    return (
        BURSTS.read(warehouse).filter(F.col("pay_orders") >= 2).drop("first_order_id")
    )
