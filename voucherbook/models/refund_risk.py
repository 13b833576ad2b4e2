"""Predict at payment time whether an order will be refunded unredeemed within a week.

The model is a logistic regression on order features available at payment time, plus the refund history
of the shop and the buyer. The weights and history are stored as tables and published together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.fulfillment.refunds import REFUND_HORIZON_DAYS
from voucherbook.functions.columns import folded, is_flag_set, total
from voucherbook.functions.dates import DEFAULT_SALE_CALENDAR
from voucherbook.functions.outcomes import is_refunded_unredeemed
from voucherbook.operators.lookup import lookup
from voucherbook.sources.schemas import CREATOR_LEVEL_RANGE, ALLOWED_VALUES
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import Warehouse, warehouse_job

WEIGHTS_TABLE = "refund_risk_weights"
HISTORY_TABLES = {
    "shop_id": "refund_risk_shop_record",
    "user_id": "refund_risk_user_record",
}

# Historical refund rates are smoothed with this many pseudo-orders at the base rate.
_PRIOR_ORDERS = {"shop_id": 20, "user_id": 5}
# Clipping the log odds keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


def label() -> Column:
    """Return 1 for an order that was refunded unredeemed within the horizon, otherwise 0."""
    return is_refunded_unredeemed(REFUND_HORIZON_DAYS).cast("int").alias("label")


def _join_shop_and_history(
    orders: DataFrame, shop: DataFrame, history: Mapping[str, DataFrame]
) -> DataFrame:
    shop_features = materialize(
        shop.select("shop_id", "is_chain").join(history["shop_id"], "shop_id", "full")
    )
    orders_with_shop = lookup(
        orders, shop_features, ["shop_id"], spread_by=["order_id"]
    )
    return lookup(
        orders_with_shop,
        history["user_id"],
        ["user_id"],
        spread_by=["order_id"],
        source=orders,
    )


def _feature_columns(base_rate: float, leave_out_own: bool) -> dict[str, Column]:
    """Return the feature expressions by name.

    Set ``leave_out_own`` in training to exclude each order's own outcome from the history features
    (leave-one-out encoding), which avoids target leakage.
    """
    creator_level = F.col("creator_level")
    hour = F.hour("pay_time")
    features = {
        **{
            value: folded(name) == value
            for name in ("channel", "account_type")
            for value in ALLOWED_VALUES[name]
        },
        "has_creator": creator_level.between(*CREATOR_LEVEL_RANGE),
        "creator_level": F.when(
            creator_level.between(*CREATOR_LEVEL_RANGE), creator_level
        ),
        "log_payment": F.log1p(
            F.greatest(F.col("user_pay").cast("double"), F.lit(0.0))
        ),
        "bulk_purchase": F.col("quantity") >= 3,
        "late_night": (hour >= 22) | (hour < 3),
        "sale_day": DEFAULT_SALE_CALENDAR.is_sale_day(F.to_date("pay_time")),
        "chain_shop": is_flag_set("is_chain"),
    }
    for key, prior_count in _PRIOR_ORDERS.items():
        orders = F.col(f"{key}_orders")
        refunds = F.col(f"{key}_refunds")
        if leave_out_own:
            orders = orders - 1
            refunds = refunds - F.col("label")
        features[f"{key}_record"] = F.log(
            (refunds + prior_count * base_rate) / (orders + prior_count) / base_rate
        )
    return {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in features.items()
    }


def _fit_model(
    training_df: DataFrame, features: Mapping[str, Column]
) -> LogisticRegressionModel:
    """Fit the logistic regression, materializing the exact feature values first so upstream joins run once."""
    features_df = materialize(
        training_df.select(
            "label", *[expr.alias(name) for name, expr in features.items()]
        )
    )
    vectors_df = features_df.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    return LogisticRegression(regParam=1e-3, tol=1e-5).fit(vectors_df)


@warehouse_job
def train_refund_model(
    warehouse: Warehouse, orders: DataFrame, shop: DataFrame
) -> None:
    """Train the model on ``orders``, whose outcomes must be final, and publish it."""
    labelled = orders.withColumn("label", label())
    with warehouse.load() as load:
        history = {
            key: load.replace(
                table,
                labelled.filter(F.col(key).isNotNull())
                .groupBy(key)
                .agg(
                    F.count("*").alias(f"{key}_orders"),
                    F.sum("label").alias(f"{key}_refunds"),
                ),
            )
            for key, table in HISTORY_TABLES.items()
        }
        order_count, refund_count = (
            history["shop_id"]
            .agg(total("shop_id_orders"), total("shop_id_refunds"))
            .first()
        )
        base_rate = (refund_count + 1) / (order_count + 2)
        features = _feature_columns(base_rate, leave_out_own=True)
        # Fall back to an intercept-only model at the base rate unless both classes are present.
        intercept, weights = math.log(base_rate / (1 - base_rate)), [0.0] * len(
            features
        )
        if 0 < refund_count < order_count:
            model = _fit_model(
                _join_shop_and_history(labelled, shop, history), features
            )
            intercept, weights = model.intercept, model.coefficients.tolist()
        parameters = {
            "base_rate": base_rate,
            "intercept": intercept,
            **dict(zip(features, weights)),
        }
        one_row = warehouse.spark.range(1, numPartitions=1)
        load.replace(
            WEIGHTS_TABLE,
            one_row.select(
                [F.lit(value).alias(name) for name, value in parameters.items()]
            ),
        )


def score_refund_risk(
    warehouse: Warehouse, orders: DataFrame, shop: DataFrame
) -> DataFrame:
    """Add ``risk``, the published model's refund probability. Does not use the outcome columns of ``orders``."""
    weights = warehouse.read(WEIGHTS_TABLE).first()
    features = _feature_columns(weights["base_rate"], leave_out_own=False)
    log_odds = sum(
        (weights[name] * expr for name, expr in features.items()),
        F.lit(weights["intercept"]),
    )
    clipped = F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    history = {key: warehouse.read(table) for key, table in HISTORY_TABLES.items()}
    return _join_shop_and_history(orders, shop, history).select(
        *orders.columns, (1 / (1 + F.exp(-clipped))).alias("risk")
    )
