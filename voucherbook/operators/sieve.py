"""Shuffle-free prefiltering of a large table by another table's keys, using a broadcast key set or Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.operators.lookup import is_broadcastable

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20


def _bloom_word_and_mask(
    keys: Sequence[Column], num_words: int
) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and the mask of the three bits it sets."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    return F.shiftrightunsigned(key_hash, 18) % num_words, mask


def split_by_key_membership(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``table`` and rows whose keys definitely do not.

    A small table's keys are broadcast. For a large table, a Bloom filter of at most a million words is broadcast
    instead. Its false positive rate is about 1%, and higher beyond four million keys, so apply an exact join to
    the first result. Matching is null-safe. ``table`` is read more than once and should be materialized.
    """
    dtypes = dict(df.dtypes)
    left_keys = [F.col(name) for name in keys]
    keys_df = table.select(
        *[F.col(name).try_cast(dtypes[name]).alias(f"_named_{name}") for name in keys]
    )
    right_keys = [F.col(name) for name in keys_df.columns]
    if is_broadcastable(table):
        filter_df = keys_df
        conditions = [
            left.eqNullSafe(right) for left, right in zip(left_keys, right_keys)
        ]
    else:
        num_words = min(table.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, mask = _bloom_word_and_mask(right_keys, num_words)
        filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        word_index, mask = _bloom_word_and_mask(left_keys, num_words)
        conditions = [
            word_index == F.col("_word"),
            F.col("_bits").bitwiseAND(mask) == mask,
        ]
    filter_df = F.broadcast(filter_df)
    return df.join(filter_df, conditions, "left_semi"), df.join(
        filter_df, conditions, "left_anti"
    )
