"""Set-based key, not-null and domain constraint checks. Exact duplicate rows are counted individually."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.operators.lookup import lookup
from voucherbook.sources.schemas import (
    CREATOR_LEVEL_RANGE,
    ALLOWED_VALUES,
    MAX_LENGTH,
    TABLES,
)
from voucherbook.sources.scratch import materialize


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, [F.col(name).isNull() for name in columns], F.lit(False))


def any_too_long(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any column exceeds its maximum length; treat a null result as false."""
    return reduce(
        or_,
        [F.length(name) > MAX_LENGTH[name] for name in columns if name in MAX_LENGTH],
        F.lit(False),
    )


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, comparing strings ignoring case and trailing spaces.

    ``distinct_rows`` distinguishes harmless redeliveries from conflicts. A first pass shuffles only a
    hash of each key to find candidate violations; only the candidate rows are then compared in full.
    """
    dtypes = dict(df.dtypes)
    normalized_keys = {
        name: F.coalesce(
            folded(name) if dtypes[name] == "string" else F.col(name).cast("string"),
            F.lit("NULL"),
        )
        for name in key_cols
    }
    string_key = F.concat_ws(
        "|", *[normalized_keys[name] for name in key_cols if dtypes[name] == "string"]
    )
    hashed = df.withColumn(
        "_hash",
        F.xxhash64(
            string_key, *[name for name in key_cols if dtypes[name] != "string"]
        ),
    )
    candidate_hashes = materialize(
        hashed.groupBy("_hash")
        .agg(((F.count("*") > 1) | F.bool_or(any_null(key_cols))).alias("suspect"))
        .filter("suspect")
    )
    # Exact duplicates have no distinguishing column, so salt hot keys with the input partition ID.
    salted = hashed.withColumn("_task", F.spark_partition_id())
    return (
        lookup(salted, candidate_hashes, ["_hash"], spread_by=["_task"], how="inner")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.concat_ws("|", *normalized_keys.values()).alias("key_text"))
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.bool_or(any_null(key_cols)).alias("has_null"),
        )
        .filter("row_count > 1 OR has_null")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key_col: str) -> DataFrame:
    """Return non-null ``key_col`` values that are missing from ``parent``, as ``missing_id``, with their row counts."""
    child_counts = (
        child.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = parent.select(key_col).distinct().withColumn("known", F.lit(True))
    # Use a left join: Spark may push an anti join below the aggregation, where a hot key would overload one task.
    return (
        child_counts.join(parent_keys, key_col, "left")
        .filter("known IS NULL")
        .select(F.col(key_col).alias("missing_id"), "row_count")
    )


def check_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Count the rows checked and the nulls found for each required column, in a single pass."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.col(name).isNull()).alias("violations"),
        )
        for name in required_cols
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def check_domains(df: DataFrame, table: str) -> DataFrame:
    """Count the violations of each domain rule that applies to a column of ``df``, in a single pass.

    An ``error`` is a value that cannot be stored or priced; a ``warning`` is merely unexpected.
    Columns whose type differs from the schema of ``table`` are also checked for values that would fail the cast.
    """
    dtypes = dict(df.dtypes)
    cast_failures = {
        name: F.col(name).isNotNull() & F.col(name).try_cast(data_type).isNull()
        for name, data_type in TABLES[table].columns.items()
        if dtypes.get(name) != data_type
    }
    rules = [
        *[
            (name, "fits_type", "error", is_violation)
            for name, is_violation in cast_failures.items()
        ],
        *[
            (name, "max_length", "error", F.length(name) > limit)
            for name, limit in MAX_LENGTH.items()
        ],
        *[
            (name, "listed_value", "warning", ~F.col(name).isin(*values))
            for name, values in ALLOWED_VALUES.items()
        ],
        (
            "creator_level",
            "range",
            "warning",
            ~F.col("creator_level").between(*CREATOR_LEVEL_RANGE),
        ),
        ("quantity", "range", "error", F.col("quantity") < 1),
    ]
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.lit(severity).alias("severity"),
            F.count_if(is_violation).alias("violations"),
        )
        for name, rule, severity, is_violation in rules
        if name in dtypes
    ]
    if not counts:
        raise ValueError(f"No domain rule concerns any of {list(dtypes)}")
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
