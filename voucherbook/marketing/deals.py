"""Approximate, sketch-based SKU reports over the whole catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.functions.money import MONEY_TYPE
from voucherbook.functions.outcomes import order_amount_sums
from voucherbook.functions.ratios import RATIO_TYPE, ratio_or_null
from voucherbook.operators.medians import quadrant
from voucherbook.operators.periods import recent_orders
from voucherbook.sources.scratch import materialize

# A frequent-items sketch tracking m items has an error of at most 2.7 / m of its input size.
_ITEMS_PER_INVERSE_SHARE = 30


def approx_best_selling_skus(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every SKU with at least ``min_share`` of its channel's orders, and possibly some just below it.

    One frequent-items sketch per channel avoids shuffling all SKUs. Its error is under 10% of
    ``min_share``, and the cutoff is set to 80% of ``min_share`` so that there are no false negatives.
    """
    cutoff = 0.8 * min_share
    max_results = int(1 / cutoff) + 1
    max_items_tracked = int(_ITEMS_PER_INVERSE_SHARE / min_share)
    top_skus = F.call_function(
        "approx_top_k",
        F.col("sku_id"),
        F.lit(2 * max_results),
        F.lit(max_items_tracked),
    )
    return (
        orders.groupBy(folded("channel"))
        .agg(top_skus.alias("leaders"), F.count("*").alias("channel_orders"))
        .select(
            "channel",
            F.inline("leaders").alias("sku_id", "order_estimate"),
            "channel_orders",
        )
        .filter(F.col("order_estimate") >= cutoff * F.col("channel_orders"))
    )


def approx_sku_quadrant(
    orders: DataFrame, days: int = 30, accuracy: int = 1000
) -> DataFrame:
    """Classify SKUs with positive recent GMV into quadrants, split at medians with rank error ``1 / accuracy``."""
    gmv = F.col("pay_gmv_30d")
    writeoff_rate = F.col("writeoff_rate_30d")
    sku_metrics = materialize(
        recent_orders(orders, days)
        .groupBy("sku_id")
        .agg(*order_amount_sums("_30d"))
        .filter(gmv > 0)
        .select(
            "sku_id",
            gmv,
            ratio_or_null("writeoff_gmv_30d", gmv).alias("writeoff_rate_30d"),
        )
    )
    # The estimates depend on sketch merge order, so collect them once and use the same values for all rows.
    gmv_median, rate_median = sku_metrics.agg(
        *[F.percentile_approx(x, 0.5, accuracy) for x in (gmv, writeoff_rate)]
    ).first()
    return sku_metrics.withColumns(
        {
            "gmv_threshold": F.lit(gmv_median).cast(MONEY_TYPE),
            "rate_threshold": F.lit(rate_median).cast(RATIO_TYPE),
        }
    ).withColumn(
        "quadrant",
        quadrant(
            gmv >= F.col("gmv_threshold"), writeoff_rate >= F.col("rate_threshold")
        ),
    )
