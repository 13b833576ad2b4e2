"""Top-N and latest-record selection per key. Each task applies the limit before the shuffle, avoiding key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str = "_place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``output_col``.

    Spark applies the limit before the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols`` values."""
    return top_n_per_key(df, keys, [F.desc(name) for name in version_cols], 1).drop(
        "_place"
    )
