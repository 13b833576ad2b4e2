"""Skew-aware joins for large tables with hot keys, using broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_HOT_KEYS = 200


def is_broadcastable(table: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column, num_partitions: int) -> list[int]:
    """Return the hashes of the most frequent keys that would each fill over half a shuffle partition."""
    top_k = F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    candidates, row_count = rows.agg(top_k, F.count("*")).first()
    return [key for key, count in candidates if 2 * count * num_partitions > row_count]


def _find_hot_keys_from_counts(
    table: DataFrame, key_hash: Column, num_partitions: int, counts: str
) -> list[int]:
    """Find hot keys like :func:`_find_hot_keys`, using the per-key row counts in the ``counts`` column."""
    hot_keys_df = table.filter(
        2 * F.col(counts) * num_partitions > table.agg(F.sum(counts)).scalar()
    )
    return [
        row[0]
        for row in hot_keys_df.orderBy(F.desc(counts))
        .select(key_hash)
        .take(_MAX_HOT_KEYS)
    ]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Join ``rows`` (``left`` or ``inner``) to a lookup ``table`` that has one or a few rows per key.

    A small table is broadcast. Otherwise a top-k sketch of the join keys finds the hot keys, including
    null. Their rows are salted across all partitions by a hash of the ``spread_by`` columns, and only
    the matching lookup rows are replicated. To make the sketch cheaper, set ``source`` to the stored
    table that ``rows`` is derived from. To skip it, set ``counts`` to a column of ``table`` that holds
    each key's row count. Both options affect only performance, never the result.
    """
    keys = list(keys)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)

    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*[F.col(name).try_cast(dtypes[name]) for name in keys])
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if counts:
        hot_keys = _find_hot_keys_from_counts(table, key_hash, num_partitions, counts)
    else:
        hot_keys = _find_hot_keys(
            rows if source is None else source, key_hash, num_partitions
        )
    if not hot_keys:
        return rows.join(table, keys, how)

    is_hot = key_hash.isin(hot_keys)
    salted = rows.withColumn(
        "_lane",
        F.when(is_hot, F.pmod(F.hash(*spread_by), F.lit(num_partitions))).otherwise(0),
    )
    replicated = table.withColumn(
        "_lane",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
        ),
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join on ``keys``, handling skew on either or both sides. The key types must match.

    A hot key's rows are salted by a hash of their id, and the other side's matching rows are replicated
    for every salt value. A key that is hot on both sides uses a square grid of left and right salts.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    if is_broadcastable(left):
        return F.broadcast(left).join(right, list(keys))
    if is_broadcastable(right):
        return left.join(F.broadcast(right), list(keys))
    is_hot_left, is_hot_right = (
        key_hash.isin(_find_hot_keys(side, key_hash, num_partitions))
        for side in (left, right)
    )

    def get_salt_count(is_hot: Column) -> Column:
        return (
            F.when(is_hot_left & is_hot_right, isqrt(num_partitions - 1) + 1)
            .when(is_hot, num_partitions)
            .otherwise(1)
        )

    def add_salts(
        rows: DataFrame,
        id_col: str,
        salt: tuple[str, Column],
        other_salt: tuple[str, Column],
    ) -> DataFrame:
        salted = rows.withColumn(salt[0], F.pmod(F.hash(id_col), salt[1]))
        return salted.withColumn(
            other_salt[0], F.explode(F.sequence(F.lit(0), other_salt[1] - 1))
        )

    left_salt = ("_left_lane", get_salt_count(is_hot_left))
    right_salt = ("_right_lane", get_salt_count(is_hot_right))
    salt_cols = [left_salt[0], right_salt[0]]
    joined = add_salts(left, left_id, left_salt, right_salt).join(
        add_salts(right, right_id, right_salt, left_salt), [*keys, *salt_cols]
    )
    return joined.drop(*salt_cols)
