"""Find hash keys that occur in multiple documents, when each document has a large number of keys.

Entries are shuffled as packed arrays, which takes a fraction of the time and space of one row per
entry. Each task pre-aggregates its entries map-side and sends only one document per key to that key's
reducer, so even a hot key shared by a third of all documents causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voucherbook.llm.batches import (
    rebatch_arrays,
    map_partitions,
    run_starts,
    get_shuffle_partitions,
    text_slices,
)
from voucherbook.llm.words import mix64

# Number of entries a task groups at a time, on either side of the shuffle.
_MAX_BUFFERED_ENTRIES = 1 << 20
# Smaller shards balance the reducers better, but each must be large enough to amortize a Python call.
_SHARDS_PER_TASK, _MIN_SHARD_ENTRIES = 16, 1 << 12
_SQL_TYPES = {np.dtype(np.int32): "int", np.dtype(np.int64): "long"}


def _flag_duplicate_keys(
    entries: np.ndarray, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key occurs under a smaller ``doc_id``, and under any other ``doc_id``."""
    order = np.argsort(entries[keys[0]])
    columns = [entries[key][order] for key in keys]
    starts = run_starts(*columns)
    if len(starts) != len(run_starts(columns[0])):
        # Fall back to the slower full sort only in the rare case that distinct keys collide on the first field.
        order = np.lexsort([entries[key] for key in keys])
        starts = run_starts(*[entries[key][order] for key in keys])
    ids = entries["doc_id"][order]
    sizes = np.diff(starts, append=len(order))
    min_ids = np.minimum.reduceat(ids, starts)
    max_ids = np.maximum.reduceat(ids, starts)
    is_duplicate, is_shared = np.empty((2, len(order)), bool)
    is_duplicate[order] = ids > np.repeat(min_ids, sizes)
    is_shared[order] = np.repeat(min_ids < max_ids, sizes)
    return is_duplicate, is_shared


def _pack_by_shard(
    entries: np.ndarray, shard_keys: np.ndarray, num_shards: int, settled: bool
) -> Sequence:
    """Pack the entries by shard, preserving their order so that ids and positions compress well."""
    shard = (shard_keys.view(np.uint64) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard, kind="stable")
    starts = run_starts(shard[order])
    offsets = (np.append(starts, len(entries)) * entries.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(entries.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return shard[order[starts]].astype(np.int64), np.full(len(starts), settled), packed


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    entry_dtype: np.dtype,
    keys: Sequence[str],
    expected_entries: int,
    with_first: bool,
) -> DataFrame:
    """Return entries whose ``keys`` also occur under a smaller ``doc_id``, or any other if ``with_first`` is set.

    ``extract_entries`` converts a batch of ``df`` to a record array of ``entry_dtype``, whose fields become
    the output columns. The keys must be uniformly distributed 64-bit integers. ``expected_entries`` is an
    estimate of the total entry count and only affects the number of shards.

    Each partition of ``df`` must have a deterministic row order, such as that of a scan or a sort, so that
    a retried task routes its entries to the same shards.
    """
    balanced_shards = min(
        _SHARDS_PER_TASK * get_shuffle_partitions(df),
        expected_entries // _MIN_SHARD_ENTRIES,
    )
    num_shards = max(expected_entries // _MAX_BUFFERED_ENTRIES, balanced_shards) + 1
    slice_batches = text_slices if "text" in df.columns else iter

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for entries in rebatch_arrays(
            map(extract_entries, slice_batches(batches)), _MAX_BUFFERED_ENTRIES
        ):
            is_duplicate, is_shared = _flag_duplicate_keys(entries, keys)
            unique = entries[~is_shared]
            first = entries[is_shared & ~is_duplicate]
            duplicates = entries[is_duplicate]
            yield _pack_by_shard(unique, unique[keys[0]], num_shards, settled=False)
            yield _pack_by_shard(first, first[keys[0]], num_shards, settled=with_first)
            # These are already confirmed duplicates, so any reducer can emit them.
            yield _pack_by_shard(
                duplicates,
                mix64(duplicates["doc_id"].view(np.uint64)),
                num_shards,
                settled=True,
            )

    def reduce_shard(shard_table: pa.Table) -> pa.Table:
        packed = shard_table["entries"].to_pylist()
        entries = np.frombuffer(b"".join(packed), entry_dtype)
        settled = np.repeat(
            shard_table["settled"].to_numpy(),
            [len(chunk) // entry_dtype.itemsize for chunk in packed],
        )
        is_duplicate, is_shared = _flag_duplicate_keys(entries, keys)
        duplicates = entries[settled | (is_shared if with_first else is_duplicate)]
        return pa.table({name: duplicates[name] for name in entry_dtype.names})

    schema = ", ".join(
        f"{name} {_SQL_TYPES[entry_dtype[name]]}" for name in entry_dtype.names
    )
    packed_df = map_partitions(
        df, pack_partition, "shard long, settled boolean, entries binary"
    )
    return packed_df.groupBy("shard").applyInArrow(reduce_shard, schema)
