"""Exact medians without a full sort or a single task holding all values, and median-based quadrants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.sources.scratch import materialize

# A bucket's width is about 0.4% of its value. Fewer than 22,000 buckets cover the value type's range,
# and each holds a bounded number of distinct values because decimals have a fixed scale.
_BUCKETS_PER_LOG_UNIT = 256
_VALUE_TYPE = "decimal(24,6)"


def _contains_median(preceding_count: Column) -> Column:
    return F.col("_total").between(
        2 * preceding_count, 2 * (preceding_count + F.col("count"))
    )


def exact_medians(
    df: DataFrame, measures: Sequence[str], period_col: str | None = None
) -> DataFrame:
    """Compute ``MEASURE_median`` for decimal columns, ignoring nulls and averaging the two middle values.

    Returns one row, or one row per value of the calendar column ``period_col``. The first pass builds a
    histogram of order-preserving buckets to locate the median; the second counts rows per distinct value
    in the median buckets only. Both aggregate before the shuffle, so duplicate values do not cause skew.
    """
    period_cols = [period_col] if period_col else []
    group_cols = [*period_cols, "_measure"]
    double_value = F.col("_value").cast("double")
    values = (
        df.unpivot(
            period_cols,
            [F.col(name).cast(_VALUE_TYPE).alias(name) for name in measures],
            "_measure",
            "_value",
        )
        .filter(F.col("_value").isNotNull())
        .withColumn(
            "_bucket",
            F.floor(
                F.signum(double_value)
                * F.log1p(F.abs(double_value))
                * _BUCKETS_PER_LOG_UNIT
            ),
        )
    )

    group_window = Window.partitionBy(*group_cols)
    median_buckets = (
        values.groupBy(*group_cols, "_bucket")
        .count()
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_bucket")) - F.col("count"),
        )
        .filter(_contains_median(F.col("_before")))
        .drop("count")
    )

    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy("_value")
    middle_values = (
        # At most two buckets per measure and period are broadcast.
        values.join(F.broadcast(median_buckets), [*group_cols, "_bucket"])
        .groupBy(*median_buckets.columns, "_value")
        .count()
        .withColumn(
            "_before",
            F.col("_before") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .filter(_contains_median(F.col("_before")))
    )
    if not period_col:
        # At most two buckets per measure remain, so coalesce to avoid another shuffle.
        middle_values = middle_values.coalesce(1)
    return middle_values.groupBy(*period_cols).agg(
        *[
            F.avg(F.when(F.col("_measure") == name, F.col("_value"))).alias(
                f"{name}_median"
            )
            for name in measures
        ]
    )


def quadrant(is_high_sales: Column, is_high_rate: Column) -> Column:
    """Return 1 if both are high, 2 if only sales are, 3 if only the rate is, else 4. Null counts as low."""
    return (
        F.when(is_high_sales & is_high_rate, 1)
        .when(is_high_sales, 2)
        .when(is_high_rate, 3)
        .otherwise(4)
    )


def with_median_quadrant(
    df: DataFrame, sales_col: str, rate_col: str, period_col: str | None = None
) -> DataFrame:
    """Add both medians (per ``period_col``, if given) and ``quadrant``; high means at or above the median."""
    df = materialize(df)
    medians = exact_medians(df, [sales_col, rate_col], period_col)
    if period_col:
        # Safe to broadcast: one row per calendar period.
        df = df.join(F.broadcast(medians), period_col)
    else:
        median_row = medians.first()
        df = df.withColumns(
            {
                name: F.lit(median_row[name]).cast(data_type)
                for name, data_type in medians.dtypes
            }
        )
    is_high_sales, is_high_rate = (
        F.col(name) >= F.col(f"{name}_median") for name in (sales_col, rate_col)
    )
    return df.withColumn("quadrant", quadrant(is_high_sales, is_high_rate))
