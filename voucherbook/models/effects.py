"""Fixed-effects models that separate effects confounded in raw rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.functions.dates import (
    DEFAULT_SALE_CALENDAR,
    SaleCalendar,
    is_boost_day,
)
from voucherbook.functions.outcomes import order_count, writeoff_count
from voucherbook.functions.ratios import float_ratio
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import pay_date
from voucherbook.sources.scratch import materialize


def _fitted_factor(group_col: str, expected: Column) -> Column:
    """Return the ratio of actual to expected redemptions per group, or 0 if none are expected."""
    window = Window.partitionBy(group_col)
    return F.coalesce(
        float_ratio(
            F.sum("writeoff_orders").over(window), F.sum(expected).over(window)
        ),
        F.lit(0.0),
    )


def shop_adjusted_redemption(orders: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compare each shop's redemptions with the number expected from its channel mix and order dates.

    Redemption probability is modelled as channel factor x date factor x shop factor, and fitted by
    iterative proportional fitting. Counts are partitioned by shop once, so each iteration computes
    the shop factors within partitions and shuffles only the aggregates per channel and day.
    """
    factor_keys = ["channel", "dt"]
    counts = (
        orders.groupBy("shop_id", folded("channel"), pay_date(orders).alias("dt"))
        .agg(order_count(), writeoff_count())
        .repartition("shop_id")
        .sortWithinPartitions("shop_id")
        .persist()
    )
    expected = F.col("pay_orders") * F.col("channel_factor") * F.col("date_factor")
    try:
        fitted = counts.withColumns(
            dict.fromkeys(("channel_factor", "date_factor", "shop_factor"), F.lit(1.0))
        )
        for _ in range(num_iterations):
            factors = materialize(
                fitted.groupBy(*factor_keys)
                .agg(
                    F.sum("writeoff_orders").alias("writeoff_orders"),
                    F.sum(F.col("pay_orders") * F.col("shop_factor")).alias("weight"),
                    F.max("date_factor").alias("date_factor"),
                )
                .withColumn(
                    "channel_factor",
                    _fitted_factor("channel", F.col("weight") * F.col("date_factor")),
                )
                .withColumn(
                    "date_factor",
                    _fitted_factor("dt", F.col("weight") * F.col("channel_factor")),
                )
                .select(*factor_keys, "channel_factor", "date_factor")
            )
            with_factors = lookup(counts, factors, factor_keys, spread_by=["shop_id"])
            fitted = with_factors.withColumn(
                "shop_factor", _fitted_factor("shop_id", expected)
            )
        return materialize(
            fitted.groupBy("shop_id").agg(
                F.sum("pay_orders").alias("pay_orders"),
                F.sum("writeoff_orders").alias("writeoff_orders"),
                F.sum(expected).alias("expected_orders"),
                F.max("shop_factor").alias("shop_factor"),
            )
        )
    finally:
        counts.unpersist()


def promotion_exposure_model(
    traffic: DataFrame, sale_calendar: SaleCalendar = DEFAULT_SALE_CALENDAR
) -> DataFrame:
    """Estimate the sale-day and boost-day exposure multipliers for each channel.

    Fits least squares on log exposure with a fixed effect per shop and account type. Demeaning each
    series removes the fixed effects, which leaves two normal equations per channel.
    A multiplier is null if its indicator is constant within every series or collinear with the other
    indicator. This is checked exactly on the 0/1 values rather than by testing for a near-zero determinant.
    """
    sale = F.col("sale")
    boost = F.col("boost")
    log_exposure = F.col("level")
    observations = traffic.filter(F.col("exposure") > 0).select(
        folded("channel"),
        "shop_id",
        folded("account_type"),
        sale_calendar.is_sale_day("stat_date").cast("long").alias("sale"),
        is_boost_day("stat_date", folded("channel")).cast("long").alias("boost"),
        F.log("exposure").alias("level"),
    )
    cross_products = {
        "ss": (sale, sale),
        "bb": (boost, boost),
        "sb": (sale, boost),
        "sl": (sale, log_exposure),
        "bl": (boost, log_exposure),
    }
    contrasts = {
        "sale_varies": sale,
        "boost_varies": boost,
        "sum_varies": sale + boost,
        "gap_varies": sale - boost,
    }
    channel_stats = (
        observations.groupBy("channel", "shop_id", "account_type")
        .agg(
            F.count("*").alias("rows"),
            *[
                (F.sum(x * y) - F.sum(x) * F.avg(y)).alias(name)
                for name, (x, y) in cross_products.items()
            ],
            *[
                (F.min(expr) < F.max(expr)).alias(name)
                for name, expr in contrasts.items()
            ],
        )
        .groupBy("channel")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("series_cnt"),
            *[F.sum(name).alias(name) for name in cross_products],
            *[F.bool_or(name).alias(name) for name in contrasts],
        )
    )
    ss, bb, sb, sl, bl = map(F.col, cross_products)
    sale_varies, boost_varies, sum_varies, gap_varies = map(F.col, contrasts)
    is_full_rank = sale_varies & boost_varies & sum_varies & gap_varies
    determinant = ss * bb - sb * sb
    sale_effect = F.when(is_full_rank, (sl * bb - bl * sb) / determinant).when(
        sale_varies & ~boost_varies, sl / ss
    )
    boost_effect = F.when(is_full_rank, (bl * ss - sl * sb) / determinant).when(
        boost_varies & ~sale_varies, bl / bb
    )
    return channel_stats.select(
        "channel",
        "row_count",
        "series_cnt",
        F.exp(sale_effect).alias("sale_multiplier"),
        F.exp(boost_effect).alias("boost_multiplier"),
    )
