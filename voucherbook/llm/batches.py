"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 1 << 19


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Spark's default suits narrow rows; with long texts it uses several hundred megabytes per worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type or schema string to the Arrow type that tasks must return."""
    return to_arrow_type(DataType.fromDDL(ddl))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield lists of columns (arrays or lists) in ``schema`` order."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = pa.schema(ddl_to_arrow_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice from :func:`text_slices`. It must return a list of columns in ``schema`` order."""
    return map_partitions(df, lambda batches: map(func, text_slices(batches)), schema)


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, so that arrays derived from a slice's ``text`` fit in the CPU cache."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*run_starts(byte_offsets // _SLICE_BYTES), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``min_size``. The last may be smaller, but not empty."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index at which any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_binary_lists(lists: pa.ListArray, values: pa.Array) -> pa.Array:
    """Concatenate binary ``values``, one per element of ``lists``, into one value per list. Null lists stay null."""
    joined = pc.binary_join(
        to_list_array(values, pc.list_value_length(lists).fill_null(0).to_numpy()), b""
    )
    return pc.if_else(lists.is_valid(), joined, None)
