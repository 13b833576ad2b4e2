"""Analysis of the randomised subsidy trial.

Offers were randomly assigned to arms, so the difference between an arm's mean and the control mean
estimates the causal effect of the subsidy. Means are computed over all offers (intention to treat).
Restricting them to buyers would introduce selection bias, because the subsidy changes who buys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import is_flag_set, total
from voucherbook.functions.money import to_cents
from voucherbook.reports.settlement import shop_window_totals
from voucherbook.reports.tiers import assign_shop_tiers

CONTROL_GROUP = "control"
TRIAL_ARMS = (CONTROL_GROUP, "half", "full")

_MEAN_ALIASES = {
    "writeoff_gmv": "mean_writeoff",
    "refund_amount": "mean_refund",
    "platform_subsidy": "mean_subsidy",
}


def shop_tiers(
    shop: DataFrame, ledger: DataFrame, end_date: Column | None = None, days: int = 30
) -> DataFrame:
    """Return each known shop's quadrant over the trailing ``days`` as a ``segment`` from ``Q1`` to ``Q4``."""
    tiers = assign_shop_tiers(shop_window_totals(ledger, days, end_date)).join(
        shop, "shop_id", "left_semi"
    )
    return tiers.select("shop_id", F.concat(F.lit("Q"), "quadrant").alias("segment"))


def _variance_of_mean() -> Column:
    """Return the squared standard error of the mean redeemed GMV per offer, or null with fewer than two offers.

    The sum of squares is centred on an integer number of cents in exact arithmetic to avoid
    catastrophic cancellation.
    """
    offer_count = F.col("offers")
    redeemed_cents = F.col("writeoff_gmv").cast("decimal(19,0)")
    int_mean = F.expr("writeoff_gmv div offers").cast("decimal(12,0)")
    remainder = F.expr("writeoff_gmv % offers")
    sum_sq = (F.col("squares") - int_mean * (redeemed_cents + remainder)).cast(
        "double"
    ) - remainder**2 / offer_count
    return F.when(offer_count > 1, sum_sq / (offer_count - 1) / offer_count / 100**2)


def subsidy_trial_readout(trial: DataFrame, tiers: DataFrame) -> DataFrame:
    """Summarise each trial arm, overall (segment ``all``) and per shop segment.

    ``tiers`` maps ``shop_id`` to ``segment``; unmatched shops are reported as ``untiered``.

    ``gain`` is the difference from control in redeemed GMV per offer, and ``std_error`` is its standard
    error. Both require at least two offers in each of the two arms. ``split_chi2`` tests for sample
    ratio mismatch across a segment's three equally weighted arms: a value above about 14 (p < 0.001)
    suggests an assignment or logging problem.

    Duplicate offer records are counted once, and offers with an arm outside ``TRIAL_ARMS`` are dropped.
    """
    assigned = trial.filter(F.col("arm").isin(*TRIAL_ARMS))
    offers = assigned.select(
        "offer_id", "shop_id", "arm", "pay_status", *_MEAN_ALIASES
    ).distinct()
    redeemed_cents = to_cents("writeoff_gmv").cast("decimal(12,0)")
    shop_stats = offers.groupBy("shop_id", "arm").agg(
        F.count("*").alias("offers"),
        F.count_if(is_flag_set("pay_status")).alias("purchases"),
        total(redeemed_cents * redeemed_cents).alias("squares"),
        *[total(to_cents(name)).alias(name) for name in _MEAN_ALIASES],
    )
    arm_stats = (
        shop_stats.join(tiers, "shop_id", "left")
        .withColumn(
            "segment",
            F.explode(F.array(F.lit("all"), F.coalesce("segment", F.lit("untiered")))),
        )
        .groupBy("segment", "arm")
        .agg(*[F.sum(name).alias(name) for name in shop_stats.columns[2:]])
        .withColumns(
            {
                alias: F.col(name) / F.col("offers") / 100
                for name, alias in _MEAN_ALIASES.items()
            }
        )
        .withColumn("variance", _variance_of_mean())
    )

    window = Window.partitionBy("segment")
    is_control = F.col("arm") == CONTROL_GROUP

    def control_value(name: str) -> Column:
        return F.max(F.when(is_control, F.col(name))).over(window)

    std_error = F.when(
        ~is_control, F.sqrt(F.col("variance") + control_value("variance"))
    )
    expected = F.col("expected")
    missing_arms = len(TRIAL_ARMS) - F.count("*").over(window)
    return (
        arm_stats.withColumn("expected", F.sum("offers").over(window) / len(TRIAL_ARMS))
        .select(
            *("segment", "arm", "offers", "purchases", *_MEAN_ALIASES.values()),
            F.when(
                std_error.isNotNull(),
                F.col("mean_writeoff") - control_value("mean_writeoff"),
            ).alias("gain"),
            std_error.alias("std_error"),
            (
                F.sum((F.col("offers") - expected) ** 2).over(window) / expected
                + missing_arms * expected
            ).alias("split_chi2"),
        )
        .orderBy("segment", "arm")
    )
