"""A count-min sketch stored as a DataFrame, so that it scales with the data.

A single collected and broadcast sketch saturates at a few billion keys and then reports every key as a
duplicate. This one is partitioned into small sketches, called tiles. Each key hashes to one tile and has a
counter in each of that tile's rows. Counters are two bits wide and saturate at 3, which is enough to tell
duplicate keys from unique ones. See Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.batches import (
    rebatch_arrays,
    to_list_array,
    map_partitions,
    run_starts,
)
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize

MAX_COUNT = 3
_DEPTH, _WIDTH = 3, 4096
_TILE_CELLS = _DEPTH * _WIDTH
# With four columns per key, about 1% of unique keys are falsely reported as duplicates.
_KEYS_PER_TILE = _WIDTH // 4
_MAX_BUFFERED_CELLS = 1 << 22


def _tile(key: str, num_tiles: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_tiles))


def _cell_indices(key: str) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(row)), F.lit(_WIDTH)).cast("int") + row * _WIDTH
        for row in range(_DEPTH)
    ]


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Count a partition's cells, emitting each tile's non-zero cells as 16-bit ``4 * cell + count`` entries."""
    for cell_ids in rebatch_arrays(
        (batch["cells"].flatten().to_numpy() for batch in batches), _MAX_BUFFERED_CELLS
    ):
        unique_cell_ids, counts = np.unique(cell_ids, return_counts=True)
        tiles, cells = np.divmod(unique_cell_ids, _TILE_CELLS)
        starts = run_starts(tiles)
        entries = (
            (4 * cells + np.minimum(counts, MAX_COUNT)).astype(np.uint16).view(np.int16)
        )
        yield tiles[starts], to_list_array(entries, np.diff(starts, append=len(tiles)))


def _merge_tile(
    key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the per-partition counts of one tile and pack 32 counters into each integer."""
    counts = np.zeros(_TILE_CELLS)
    for part in parts:
        entries = part["entries"].flatten().to_numpy().view(np.uint16)
        counts += np.bincount(entries >> 2, entries & 3, _TILE_CELLS)
    counters = np.minimum(counts, MAX_COUNT).astype(np.int64).reshape(
        -1, 32
    ) << np.arange(0, 64, 2)
    packed = np.bitwise_or.reduce(counters, axis=1)
    yield pa.record_batch(
        {
            "_tile": [key[0].as_py()],
            "_counters": to_list_array(packed, np.array([len(packed)])),
        }
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Upper bounds on the frequency of each key in a column, capped at ``MAX_COUNT``."""

    table: DataFrame
    tiles: int

    @classmethod
    def of(cls, df: DataFrame, key: str, expected_keys: int) -> CountMinSketch:
        """Build a sketch per partition and merge the sketches by tile.

        Cells are pre-aggregated before the shuffle, so hot keys do not cause skew. Underestimating
        ``expected_keys`` only loosens the bounds.
        """
        num_tiles = expected_keys // _KEYS_PER_TILE + 1
        cells = F.array(
            *[_tile(key, num_tiles) * _TILE_CELLS + cell for cell in _cell_indices(key)]
        )
        partial_sketches = map_partitions(
            df.select(cells.alias("cells")),
            _sketch_partition,
            "tile long, entries array<short>",
        )
        merged = partial_sketches.groupBy("tile").applyInArrow(
            _merge_tile, "_tile long, _counters array<long>"
        )
        return cls(materialize(merged), num_tiles)

    def with_estimate(
        self, df: DataFrame, key: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``estimate``, the minimum of the key's counters. Rows of a hot tile are salted by ``spread_by``."""
        joined = lookup(
            df.withColumn("_tile", _tile(key, self.tiles)),
            self.table,
            ["_tile"],
            spread_by,
        )
        counts = [
            F.call_function(
                "shiftright", F.get("_counters", F.shiftright(cell, 5)), 2 * (cell % 32)
            ).bitwiseAND(3)
            for cell in _cell_indices(key)
        ]
        return joined.select(
            *df.columns, F.coalesce(F.least(*counts), F.lit(0)).alias("estimate")
        )
