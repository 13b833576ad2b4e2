"""Validation and deduplication of incoming order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.ingest.quarantine import write_to_quarantine
from voucherbook.operators.lookup import lookup
from voucherbook.operators.sieve import split_by_key_membership
from voucherbook.pricing.prices import price_orders
from voucherbook.quality.constraints import any_null, any_too_long
from voucherbook.sources.schemas import ORDER_INTAKE
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import Load

ACCEPTED = "accepted"
ACCEPTED_MESSAGES_TABLE = "order_intake_accepted"


def validate_intake(
    intake: DataFrame, orders: DataFrame, shop: DataFrame, sku: DataFrame
) -> DataFrame:
    """Return one priced row per distinct message, with its number of ``copies`` and a ``verdict``.

    The verdict is the first validation error, if any, then ``already_stored`` if the order is in ``orders``.
    Otherwise the order's valid message with the lowest ``intake_id`` is accepted and the rest are ``repeated_order``.
    """
    validation_error = (
        F.when(any_null(ORDER_INTAKE.required), "missing_value")
        .when(any_too_long(intake.columns), "too_long")
        .when(F.col("_known_shop").isNull(), "unknown_shop")
        .when(F.col("sku_shop_id").isNull(), "unknown_sku")
        .when(F.col("user_pay").isNull(), "unpriceable")
    )
    priced = price_orders(
        intake.groupBy(*intake.columns).agg(F.count("*").alias("copies")),
        sku,
        source=intake,
    )
    known_shops = shop.select("shop_id", F.lit(True).alias("_known_shop"))
    enriched = lookup(
        priced, known_shops, ["shop_id"], spread_by=["intake_id"], source=intake
    )
    messages = materialize(
        enriched.withColumn("verdict", validation_error).drop(
            "_known_shop", "sku_shop_id"
        )
    )

    valid_keys = messages.filter(F.col("verdict").isNull()).select(
        "order_id", "intake_id"
    )
    existing_keys, _ = split_by_key_membership(
        orders.select("order_id", F.lit(True).alias("_taken")), valid_keys, ["order_id"]
    )
    order_stats = (
        valid_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("intake_id").alias("_first"),
            F.max("intake_id").alias("_last"),
            F.bool_or("_taken").alias("_taken"),
        )
    )
    # Few orders already exist or have multiple valid messages, and only their messages need another shuffle.
    conflict_keys = materialize(
        order_stats.filter("_first IS NOT NULL AND (_taken OR _first < _last)").drop(
            "_last"
        )
    )
    conflicting, non_conflicting = split_by_key_membership(
        messages, conflict_keys, ["order_id"]
    )
    dedup_verdict = (
        F.when(F.col("_taken"), "already_stored")
        .when(F.col("_first") < F.col("intake_id"), "repeated_order")
        .otherwise(ACCEPTED)
    )
    conflicting_with_stats = lookup(
        conflicting,
        conflict_keys,
        ["order_id"],
        spread_by=["intake_id"],
        source=messages,
    )
    combined = conflicting_with_stats.unionByName(
        non_conflicting, allowMissingColumns=True
    )
    return materialize(
        combined.withColumn("verdict", F.coalesce("verdict", dedup_verdict)).drop(
            "_first", "_taken"
        )
    )


def write_validation_results(load: Load, validated: DataFrame) -> None:
    """Log accepted messages and quarantine rejected ones, skipping any that were previously accepted."""
    is_accepted = F.col("verdict") == ACCEPTED
    previously_accepted = load.warehouse.read(
        ACCEPTED_MESSAGES_TABLE, ORDER_INTAKE.columns
    )
    rejected = validated.filter(~is_accepted).join(
        previously_accepted, "intake_id", "left_anti"
    )
    write_to_quarantine(load, ORDER_INTAKE.name, rejected, reason="verdict")
    load.append_new(
        ACCEPTED_MESSAGES_TABLE,
        validated.filter(is_accepted).select(*ORDER_INTAKE.columns),
        "intake_id",
    )
