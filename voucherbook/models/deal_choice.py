"""Conditional logit model of how buyers choose among a shop's deals.

Each order selects a deal from its shop's choice set with probability proportional to exp(weights x features).
Comparing deals only within a choice set controls for differences in overall demand between shops.
Orders are aggregated to per-deal counts once. Each iteration of Newton's method then aggregates those
counts, and only the log-likelihood, a 6-element gradient and a 6 x 6 matrix are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import is_flag_set, total
from voucherbook.functions.dates import DEFAULT_SALE_CALENDAR, SaleCalendar
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import pay_date
from voucherbook.sources.scratch import materialize

FEATURES = (
    "log_price",
    "discount",
    "exclusive",
    "lowest_price",
    "activity",
    "activity_on_sale",
)

# Each shop has separate choice sets for sale days and regular days.
_CHOICE_SET_KEYS = ["shop_id", "on_sale"]
_FEATURE_PAIRS = list(combinations_with_replacement(FEATURES, 2))
_MAX_ITERATIONS = 100
# The information matrix is treated as singular if, scaled by its initial diagonal, it has an eigenvalue below this.
_MIN_CURVATURE = 1e-10


def _feature_columns() -> list[Column]:
    is_promoted = is_flag_set("is_activity_sku")
    exprs = (
        F.log(F.col("deal_price").cast("double")),
        10 * F.coalesce("merchant_discount_rate", F.lit(0)),
        is_flag_set("exclusive_flag"),
        is_flag_set("lowest_price_flag"),
        is_promoted,
        is_promoted & F.col("on_sale"),
    )
    return [expr.cast("double").alias(name) for name, expr in zip(FEATURES, exprs)]


def _build_choice_sets(
    orders: DataFrame, sku: DataFrame, sale_calendar: SaleCalendar
) -> DataFrame:
    """Return each deal's order count (``picks``) and centred features, for every choice set with orders.

    Features are centred on the order-weighted mean of the choice set. This leaves the probabilities
    unchanged and keeps the softmax denominator at 1 or more.
    """
    order_counts = orders.groupBy(
        "sku_id",
        "shop_id",
        sale_calendar.is_sale_day(pay_date(orders)).alias("on_sale"),
    ).count()
    alternatives = sku.filter(F.col("deal_price") > 0).withColumn(
        "on_sale", F.explode(F.lit([False, True]))
    )
    deals = materialize(
        alternatives.join(order_counts, ["sku_id", *_CHOICE_SET_KEYS], "left").select(
            "sku_id",
            *_CHOICE_SET_KEYS,
            F.coalesce("count", F.lit(0)).alias("picks"),
            *_feature_columns(),
        )
    )
    mean_exprs = [
        (F.sum(F.col("picks") * F.col(name)) / F.sum("picks")).alias(f"mean_{name}")
        for name in FEATURES
    ]
    feature_means = materialize(
        deals.filter("picks > 0").groupBy(*_CHOICE_SET_KEYS).agg(*mean_exprs)
    )
    centred = [(F.col(name) - F.col(f"mean_{name}")).alias(name) for name in FEATURES]
    return materialize(
        lookup(
            deals, feature_means, _CHOICE_SET_KEYS, spread_by=["sku_id"], how="inner"
        ).select(*_CHOICE_SET_KEYS, "picks", *centred)
    )


def _evaluate_log_likelihood(
    choice_sets: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log-likelihood per order, its gradient and the information matrix (negative Hessian)."""
    exp_utility = F.exp(
        sum(weight * F.col(name) for name, weight in zip(FEATURES, weights.tolist()))
    )

    def expected_value(expr: Column) -> Column:
        return F.sum(F.col("appeal") * expr) / F.sum("appeal")

    def order_weighted_mean(expr: Column) -> Column:
        return F.sum(F.col("orders") * expr) / F.sum("orders")

    moments = (
        choice_sets.withColumn("appeal", exp_utility)
        .groupBy(*_CHOICE_SET_KEYS)
        .agg(
            F.sum("picks").alias("orders"),
            F.sum("appeal").alias("total_appeal"),
            *[expected_value(F.col(name)).alias(name) for name in FEATURES],
            *[
                expected_value(F.col(a) * F.col(b)).alias(f"{a}_by_{b}")
                for a, b in _FEATURE_PAIRS
            ],
        )
    )
    log_likelihood, gradient, covariances = moments.agg(
        order_weighted_mean(-F.log("total_appeal")),
        F.array(*[order_weighted_mean(-F.col(name)) for name in FEATURES]),
        F.array(
            *[
                order_weighted_mean(F.col(f"{a}_by_{b}") - F.col(a) * F.col(b))
                for a, b in _FEATURE_PAIRS
            ]
        ),
    ).first()
    upper_triangle = np.zeros((len(FEATURES), len(FEATURES)))
    upper_triangle[np.triu_indices(len(FEATURES))] = covariances
    return (
        log_likelihood,
        np.array(gradient),
        upper_triangle + np.triu(upper_triangle, 1).T,
    )


def _fit_weights(choice_sets: DataFrame) -> np.ndarray | None:
    """Return the maximum likelihood weights, or ``None`` if no unique finite solution is found.

    Uses Newton's method with step halving. Collinear features make the information matrix singular from
    the start. Under complete or quasi-complete separation, it becomes singular as the weights diverge.
    """
    weights = np.zeros(len(FEATURES))
    log_likelihood, gradient, information = _evaluate_log_likelihood(
        choice_sets, weights
    )
    if np.diag(information).min() < 1e-24:
        return None
    scale = np.sqrt(np.diag(information))
    for _ in range(_MAX_ITERATIONS):
        if (
            np.linalg.eigvalsh(information / np.outer(scale, scale)).min()
            < _MIN_CURVATURE
        ):
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step * scale).max() < 1e-6:
            return weights + step
        while (
            not (candidate := _evaluate_log_likelihood(choice_sets, weights + step))[0]
            >= log_likelihood - 1e-12
        ):
            step /= 2
        weights, (log_likelihood, gradient, information) = weights + step, candidate
    return None


def deal_choice_model(
    orders: DataFrame,
    sku: DataFrame,
    sale_calendar: SaleCalendar = DEFAULT_SALE_CALENDAR,
) -> DataFrame:
    """Fit the conditional logit and return the ``odds_ratio`` for a one-unit increase in each ``feature``.

    One unit of ``discount`` is ten percentage points. A shop's choice set contains all its deals with a
    positive price, including unsold ones, and ``order_cnt`` counts the orders for those deals. All odds
    ratios are null if the weights cannot be identified from the orders.
    """
    choice_sets = _build_choice_sets(orders, sku, sale_calendar)
    order_count = choice_sets.agg(total("picks")).first()[0]
    weights = _fit_weights(choice_sets) if order_count else None
    odds_ratios = (
        [None] * len(FEATURES) if weights is None else np.exp(weights).tolist()
    )
    rows = [
        (feature, order_count, ratio) for feature, ratio in zip(FEATURES, odds_ratios)
    ]
    return orders.sparkSession.createDataFrame(
        rows, "feature string, order_cnt bigint, odds_ratio double"
    )
