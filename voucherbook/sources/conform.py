"""Helpers that conform DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.sources.schemas import ALIASES, DEFAULTS, TABLES


def conform_table(
    df: DataFrame, table_name: str, keep_extra: bool = False
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``table_name``.

    A missing column takes its default (the load time for ``created_at``, null if it has no default),
    while an explicit null stays null. Undeclared columns are dropped unless ``keep_extra`` is set.
    """
    declared_columns = TABLES[table_name].columns
    df = df.withColumnsRenamed(
        {
            alias: column
            for column, alias in ALIASES.items()
            if column in declared_columns.keys() - df.columns
        }
    )
    input_columns = df.columns

    def column_or_default(column: str) -> Column:
        if column in input_columns:
            return F.col(column)
        return (
            F.localtimestamp()
            if column == "created_at"
            else F.lit(DEFAULTS.get(column))
        )

    return df.select(
        *[
            column_or_default(column).cast(data_type).alias(column)
            for column, data_type in declared_columns.items()
        ],
        *[
            column
            for column in input_columns
            if keep_extra and column not in declared_columns
        ],
    )


def with_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any of ``columns`` that are missing from ``df`` as typed nulls."""
    input_columns = df.columns
    return df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in columns.items()
            if name not in input_columns
        }
    )


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return with_missing_columns(spark.range(0).limit(0).select(), columns)
