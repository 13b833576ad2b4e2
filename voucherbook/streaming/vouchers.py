"""Streaming queries over notices: voucher state, refund alerts, and payment-to-redemption matching."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from voucherbook.functions.dates import seconds_between
from voucherbook.functions.ratios import float_ratio
from voucherbook.ingest.notices import REFUND, WRITEOFF, is_outcome_notice
from voucherbook.operators.lookup import salted_join
from voucherbook.sources.schemas import TIMESTAMP
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import Load, Warehouse
from voucherbook.streaming.sinks import (
    TOMBSTONE,
    KeyedTable,
    append_by_day,
    collect_surrounding_dates,
    deduplicate_messages,
    warehouse_sink,
)

VOUCHER_STATES = KeyedTable(
    "voucher_state",
    {
        "order_id": "bigint",
        "state": "string",
        "writeoff_time": TIMESTAMP,
        "refund_time": TIMESTAMP,
        "writeoff_notices": "bigint",
        "refund_notices": "bigint",
    },
    key=("order_id",),
    # A voucher has no stable date to partition by. Hash buckets limit a batch's compaction to part of the table.
    partition="pmod(hash(order_id), 15)",
)

REFUND_ALERTS = KeyedTable(
    "refund_alert",
    {
        "shop_id": "bigint",
        "period_start": TIMESTAMP,
        "period_end": TIMESTAMP,
        "refunds": "bigint",
        "writeoffs": "bigint",
        "refund_share": "double",
    },
    key=("shop_id", "period_start"),
    partition="trunc(to_date(period_start), 'week')",
)

REDEMPTION_MATCHES = KeyedTable(
    "redemption_match",
    {
        "intake_id": "bigint",
        "event_id": "bigint",
        "order_id": "bigint",
        "pay_time": TIMESTAMP,
        "event_time": TIMESTAMP,
        "delay_seconds": "bigint",
    },
    key=("intake_id", "event_id"),
    partition="to_date(pay_time)",
)

SEEN_PAYMENTS = "redemption_match_payment"
SEEN_REDEMPTIONS = "redemption_match_notice"
_PAYMENT_COLUMNS = {"intake_id": "bigint", "order_id": "bigint", "pay_time": TIMESTAMP}
_REDEMPTION_COLUMNS = {
    "event_id": "bigint",
    "order_id": "bigint",
    "event_time": TIMESTAMP,
}


def _deduplicate_valid_events(events: DataFrame, key_column: str) -> DataFrame:
    valid_events = events.filter(is_outcome_notice() & F.col(key_column).isNotNull())
    return deduplicate_messages(
        valid_events.select("event_id", key_column, "event_type", "event_time"),
        "event_id",
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def voucher_state(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Upsert each voucher's state, earliest redemption and refund times, and notice counts into ``VOUCHER_STATES``."""
    writeoff_time = F.col("writeoff_time")
    refund_time = F.col("refund_time")
    state = (
        F.when(refund_time.isNull(), "redeemed")
        .when(writeoff_time.isNull(), "refunded")
        .when(refund_time >= writeoff_time, "refunded_after_writeoff")
        .otherwise("writeoff_after_refund")
    )
    vouchers = (
        _deduplicate_valid_events(events, "order_id")
        .groupBy("order_id")
        .agg(
            *[
                F.min(F.when(_is_event_type(event_type), F.col("event_time"))).alias(
                    f"{event_type}_time"
                )
                for event_type in (WRITEOFF, REFUND)
            ],
            *[
                F.count_if(_is_event_type(event_type)).alias(f"{event_type}_notices")
                for event_type in (WRITEOFF, REFUND)
            ],
        )
        .withColumn("state", state)
    )
    return warehouse_sink(
        vouchers, warehouse, "voucher_state", "update", VOUCHER_STATES.apply
    )


def refund_alerts(
    warehouse: Warehouse, events: DataFrame, min_refunds: int = 3
) -> DataStreamWriter:
    """Upsert into ``REFUND_ALERTS`` the 24-hour sliding windows in which a shop had more refunds than redemptions.

    Late-arriving redemptions can invalidate an alert, which is then deleted with a tombstone. Counts never
    decrease, so windows below ``min_refunds`` have never raised an alert and do not need to be written.
    """
    refunds = F.col("refunds")
    writeoffs = F.col("writeoffs")
    windowed_counts = (
        _deduplicate_valid_events(events, "shop_id")
        .groupBy("shop_id", F.window("event_time", "24 hours", "6 hours"))
        .agg(
            F.count_if(_is_event_type(REFUND)).alias("refunds"),
            F.count_if(_is_event_type(WRITEOFF)).alias("writeoffs"),
        )
        .filter(refunds >= min_refunds)
        .withColumns(
            {
                "period_start": F.col("window.start"),
                "period_end": F.col("window.end"),
                "refund_share": float_ratio(refunds, refunds + writeoffs),
                TOMBSTONE: refunds <= writeoffs,
            }
        )
    )
    return warehouse_sink(
        windowed_counts, warehouse, "refund_alerts", "update", REFUND_ALERTS.apply
    )


def _hours_to_days(hours: int) -> int:
    return max(math.ceil(hours / 24), 1)


def match_redemptions(
    payments: DataFrame, redemptions: DataFrame, within_hours: int
) -> DataFrame:
    """Join each payment to the redemptions of the same order that occur up to ``within_hours`` after it.

    This range join uses time buckets at least ``within_hours`` long, so a payment is only compared with
    redemptions in its own bucket and the next. Salting spreads orders that are skewed on either side across tasks.
    """

    def time_bucket(time_column: str) -> Column:
        return F.floor(
            F.unix_date(F.to_date(time_column)) / _hours_to_days(within_hours)
        )

    bucketed_payments = payments.withColumn(
        "slot", F.explode(F.array(time_bucket("pay_time"), time_bucket("pay_time") + 1))
    )
    bucketed_redemptions = redemptions.withColumn("slot", time_bucket("event_time"))
    deadline = F.col("pay_time") + F.make_dt_interval(hours=F.lit(within_hours))
    candidate_pairs = salted_join(
        bucketed_payments,
        bucketed_redemptions,
        ["order_id", "slot"],
        "intake_id",
        "event_id",
    )
    return candidate_pairs.filter(
        F.col("event_time").between(F.col("pay_time"), deadline)
    ).drop("slot")


def redemption_match(
    warehouse: Warehouse, intake: DataFrame, events: DataFrame, within_hours: int = 360
) -> DataStreamWriter:
    """Left join payments to redemptions up to ``within_hours`` later and upsert the result into ``REDEMPTION_MATCHES``.

    Spark's stream-stream outer join requires a watermark, and its inner join would keep both streams in
    state indefinitely. Instead, both sides are stored as date-partitioned tables, and each micro-batch
    joins its new rows only to the partitions of the other side that can contain a match.
    """
    window_days = _hours_to_days(within_hours)
    pay_time = F.col("pay_time")
    event_time = F.col("event_time")

    def write_batch(load: Load, batch: DataFrame) -> None:
        materialized_batch = materialize(batch, warehouse.spark)
        payments = materialized_batch.filter(pay_time.isNotNull()).select(
            *_PAYMENT_COLUMNS
        )
        redemptions = materialized_batch.filter(event_time.isNotNull()).select(
            *_REDEMPTION_COLUMNS
        )
        payment_dates = collect_surrounding_dates(
            redemptions, "event_time", before=window_days, after=0
        )
        redemption_dates = collect_surrounding_dates(
            payments, "pay_time", before=0, after=window_days
        )
        stored_payments = warehouse.read(
            SEEN_PAYMENTS, _PAYMENT_COLUMNS, payment_dates
        ).select(*_PAYMENT_COLUMNS)
        stored_redemptions = warehouse.read(
            SEEN_REDEMPTIONS, _REDEMPTION_COLUMNS, redemption_dates
        ).select(*_REDEMPTION_COLUMNS)
        append_by_day(load, SEEN_PAYMENTS, payments, "pay_time")
        append_by_day(load, SEEN_REDEMPTIONS, redemptions, "event_time")

        new_payment_matches = match_redemptions(
            payments, redemptions.unionByName(stored_redemptions), within_hours
        )
        stored_payment_matches = match_redemptions(
            stored_payments, redemptions, within_hours
        )
        unmatched_payments = payments.join(
            new_payment_matches.select("intake_id").distinct(), "intake_id", "left_anti"
        )
        tombstones = (
            stored_payment_matches.select("intake_id", "pay_time")
            .distinct()
            .withColumn(TOMBSTONE, F.lit(True))
        )
        changes = (
            new_payment_matches.unionByName(stored_payment_matches)
            .withColumn("delay_seconds", seconds_between(pay_time, event_time))
            .unionByName(unmatched_payments, allowMissingColumns=True)
            .withColumn(TOMBSTONE, F.lit(False))
            .unionByName(tombstones, allowMissingColumns=True)
        )
        REDEMPTION_MATCHES.apply(load, changes)

    combined_stream = deduplicate_messages(
        intake.select(*_PAYMENT_COLUMNS).dropna(), "intake_id"
    ).unionByName(
        deduplicate_messages(
            events.filter(_is_event_type(WRITEOFF))
            .select(*_REDEMPTION_COLUMNS)
            .dropna(),
            "event_id",
        ),
        allowMissingColumns=True,
    )
    return warehouse_sink(
        combined_stream, warehouse, "redemption_match", "append", write_batch
    )
