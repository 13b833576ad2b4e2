"""SCD Type 2 history of agreement terms. The shop table holds each shop's initial version.

The data is skewed: one shop may account for a third of all updates and orders, so timelines are
processed with distributed running aggregates rather than a window partitioned by shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import is_flag_set
from voucherbook.functions.money import money_sum_or_zero
from voucherbook.functions.outcomes import order_amount_sums, order_count
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.keyed import latest_per_key
from voucherbook.operators.lookup import lookup
from voucherbook.operators.ordered import (
    RunningAggregate,
    running_last,
    with_row_number,
    with_running_aggregates,
)
from voucherbook.operators.periods import pay_date
from voucherbook.settlement.ledger import DAILY_AMOUNTS
from voucherbook.sources.scratch import materialize

TERM_COLUMNS = ("has_agreement", "agreement_target", "agreement_rebate_rate")


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(
        F.col("shop_id").isNotNull() & F.col("effective_at").isNotNull()
    )


def _build_terms_history(shop: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one version of the terms per shop and ``valid_from``, which is null for the initial version."""
    changes = _filter_valid_updates(updates).select(
        "shop_id", F.col("effective_at").alias("valid_from"), "update_id", *TERM_COLUMNS
    )
    latest_changes = latest_per_key(
        changes, ["shop_id", "valid_from"], ["update_id"]
    ).drop("update_id")
    return latest_changes.unionByName(
        shop.select("shop_id", *TERM_COLUMNS), allowMissingColumns=True
    )


def shop_terms_history(shop: DataFrame, updates: DataFrame) -> DataFrame:
    """Return contiguous ``[valid_from, valid_to)`` intervals of unchanged terms; a null bound is open-ended."""
    terms = F.struct(*TERM_COLUMNS)
    timeline = with_row_number(
        _build_terms_history(shop, updates), ["shop_id", "valid_from"]
    )
    changes = materialize(
        with_running_aggregates(
            timeline, ["shop_id"], {"previous": running_last(terms, lag=1)}
        )
        .filter(~terms.eqNullSafe(F.col("previous.value")))
        .drop("previous")
    )
    versions = with_running_aggregates(
        changes, ["shop_id"], {"version_no": RunningAggregate(F.sum, F.lit(1))}
    )
    end_times = versions.selectExpr(
        "shop_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["shop_id", "version_no"], "left").select(
        "shop_id",
        F.col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        *TERM_COLUMNS,
    )


def gmv_by_terms_at_payment(
    orders: DataFrame, shop: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate each shop's sales by its terms at payment time: ``agreement``, ``none`` or ``unknown``.

    This is an as-of join implemented as a union and forward fill, which avoids pairing orders with
    versions. Orders are pre-aggregated by shop and day, and split by timestamp only on days with an
    update. The aggregates are then sorted together with the versions, and each takes the preceding one.
    """
    update_days = materialize(
        _filter_valid_updates(updates)
        .groupBy("shop_id", F.to_date("effective_at").alias("dt"))
        .agg(
            F.min("effective_at").alias("first_update"),
            F.max("effective_at").alias("last_update"),
        )
    )
    as_of_time = F.when(
        F.col("pay_time") >= F.col("first_update"), F.least("pay_time", "last_update")
    ).otherwise(F.col("dt").cast("timestamp_ntz"))
    sales = (
        lookup(
            orders.withColumn("dt", pay_date(orders)),
            update_days,
            ["shop_id", "dt"],
            spread_by=["order_id"],
        )
        .groupBy("shop_id", as_of_time.alias("moment"))
        .agg(order_count(), *order_amount_sums())
    )
    label = F.when(is_flag_set("has_agreement"), "agreement").otherwise("none")
    versions = _build_terms_history(shop, updates).select(
        "shop_id", F.col("valid_from").alias("moment"), label.alias("label")
    )

    is_sale = F.col("label").isNull()
    timeline = with_row_number(
        sales.unionByName(versions, allowMissingColumns=True),
        ["shop_id", "moment", is_sale],
    )
    return (
        with_running_aggregates(
            timeline,
            ["shop_id"],
            {"in_force": running_last(F.col("label"), where=~is_sale)},
        )
        .filter(is_sale)
        .groupBy(
            "shop_id", F.coalesce("in_force.value", F.lit("unknown")).alias("terms")
        )
        .agg(
            F.sum("pay_orders").alias("pay_orders"),
            *[money_sum_or_zero(name).alias(name) for name in DAILY_AMOUNTS],
        )
        .withColumn("writeoff_rate", float_ratio("writeoff_gmv", "pay_gmv"))
    )
