"""Trailing date ranges and daily time series.

Windows here are partitioned by series and hold one row per day, so the number of days bounds their size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName, as_column
from voucherbook.functions.money import MONEY_TYPE


def pay_date(orders: DataFrame) -> Column:
    """Return the date an order was paid; for stored orders this is the partition column."""
    return F.col("pay_date") if "pay_date" in orders.columns else F.to_date("pay_time")


def _pay_date_pushdown_column(orders: DataFrame) -> tuple[Column, str]:
    """Return the stored column, and its type, to filter on for partition pruning or row group skipping."""
    return (
        (F.col("pay_date"), "date")
        if "pay_date" in orders.columns
        else (F.col("pay_time"), "timestamp_ntz")
    )


def filter_by_pay_date(
    orders: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Keep the orders paid from ``start_date``, if given, to ``end_date``, inclusive."""
    pay_col, data_type = _pay_date_pushdown_column(orders)
    filtered = orders.filter(pay_col < F.date_add(F.lit(end_date), 1).cast(data_type))
    return (
        filtered
        if start_date is None
        else filtered.filter(pay_col >= F.lit(start_date).cast(data_type))
    )


def fetch_latest_pay_date(orders: DataFrame) -> date:
    """Collect the latest pay date for use in multi-step jobs, or return a placeholder if there are no orders."""
    return orders.agg(F.max(pay_date(orders))).first()[0] or date(1970, 1, 1)


def latest_date(df: DataFrame, date_col: ColumnOrName, days_back: int = 0) -> Column:
    """Return the latest date in ``df``, minus ``days_back``, as a scalar subquery."""
    return df.agg(F.date_sub(F.max(date_col), days_back)).scalar()


def latest_pay_date(orders: DataFrame, days_back: int = 0) -> Column:
    """Return the latest pay date. Reports end on this date rather than today, so reruns are reproducible."""
    return latest_date(orders, pay_date(orders), days_back)


def filter_trailing_days(
    df: DataFrame, date_col: ColumnOrName, days: int = 30, end: Column | None = None
) -> DataFrame:
    """Keep the rows in the ``days`` days ending at ``end``, which defaults to the latest date in ``df``."""
    if end is None:
        return df.filter(as_column(date_col) >= latest_date(df, date_col, days - 1))
    return df.filter(as_column(date_col).between(F.date_sub(end, days - 1), end))


def recent_orders(
    orders: DataFrame, days: int = 30, calendar: DataFrame | None = None
) -> DataFrame:
    """Keep the orders paid in the ``days`` days ending at the latest pay date.

    If ``calendar``, a DataFrame with a single date column, is given, the period ends at its latest date instead.
    """
    dates = orders.select(pay_date(orders)) if calendar is None else calendar
    end = dates.toDF("day").agg(F.max("day").alias("day"))
    pay_col, data_type = _pay_date_pushdown_column(orders)
    recent = orders.filter(
        pay_col >= end.select(F.date_sub("day", days - 1).cast(data_type)).scalar()
    )
    return (
        recent if calendar is None else recent.filter(pay_date(orders) <= end.scalar())
    )


def series_window(keys: Sequence[str], date_col: str = "dt") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(date_col)


def cumulative_window(keys: Sequence[str], date_col: str = "dt") -> WindowSpec:
    """Return a window from the start of each series through the current row."""
    return series_window(keys, date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_moving_averages(
    daily_df: DataFrame, keys: Sequence[str], columns: Sequence[str], window_size: int
) -> DataFrame:
    """Add ``COLUMN_maN``, the average of the last ``window_size`` rows by ``dt``; date gaps are not filled.

    Each average has four more decimal places than its source column.
    """
    window = series_window(keys).rowsBetween(1 - window_size, Window.currentRow)
    dtypes = dict(daily_df.dtypes)

    def moving_average(name: str) -> Column:
        average = F.avg(name).over(window)
        return average.cast("decimal(20,6)") if dtypes[name] == MONEY_TYPE else average

    return daily_df.withColumns(
        {f"{name}_ma{window_size}": moving_average(name) for name in columns}
    )


def is_first_crossing(
    running_total: Column, threshold: Column, keys: Sequence[str], date_col: str
) -> Column:
    """Return true for the first row of each series whose running total reaches the threshold, else false.

    A total that drops below the threshold and reaches it again is not flagged a second time.
    """
    reached = F.coalesce(running_total >= threshold, F.lit(False))
    return reached & (F.count_if(reached).over(cumulative_window(keys, date_col)) == 1)


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Add a zero-filled row for every missing ``dt`` from the start of each series through ``end_date``.

    ``end_date`` may depend on ``dt``, to fill only a limited range after each active day.
    """
    range_end = F.least(F.date_sub(F.lead("dt").over(series_window(keys)), 1), end_date)
    date_ranges = daily_df.withColumn("_last", range_end).filter(
        F.col("dt") <= F.col("_last")
    )
    exploded = date_ranges.withColumn("_day", F.explode(F.sequence("dt", "_last")))
    is_active = F.col("_day") == F.col("dt")
    measures = [name for name in daily_df.columns if name not in (*keys, "dt")]
    return exploded.select(
        *keys,
        F.col("_day").alias("dt"),
        *[F.when(is_active, F.col(name)).otherwise(0).alias(name) for name in measures],
    )
