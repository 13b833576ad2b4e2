"""Row numbers, ranks and running aggregates over groups too large for one task.

A standard window sends each group to a single task, which fails for groups such as "all shops of a
channel". These operators number the rows with a range-partitioned sort instead. Windows then run on
equal-sized blocks of consecutive rows, one per task, each seeded with a one-row aggregate of the
preceding blocks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName
from voucherbook.sources.scratch import materialize

POSITION = "_position"
TASK, _SERIAL = "_task", "_serial"


@dataclass(frozen=True)
class RunningAggregate:
    """A ``sum``, ``min`` or ``max`` of ``value`` from the group's first row to ``lag`` rows before the current one."""

    aggregate: Callable[[ColumnOrName], Column]
    value: Column
    lag: int = 0


def running_last(
    value: Column, where: Column | None = None, lag: int = 0
) -> RunningAggregate:
    """Build a running aggregate that returns the last row matching ``where``, as a struct with a ``value`` field."""
    entry = F.struct(F.col(POSITION), value.alias("value"))
    return RunningAggregate(
        F.max, entry if where is None else F.when(where, entry), lag
    )


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize rows to shared storage, adding the partition id (``TASK``) and an increasing row id.

    End ``order_by`` with a unique column so that long runs of equal values can be split across partitions.
    """
    id_cols = {TASK: F.spark_partition_id(), _SERIAL: F.monotonically_increasing_id()}
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def task_extent_aggregates() -> list[Column]:
    """Return the first row id and row count aggregates that :func:`number_sorted_rows` uses to compute offsets."""
    return [F.min(_SERIAL).alias("_first"), F.count("*").alias("_rows")]


def _lookup_by_task(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col(TASK)]


def number_sorted_rows(sorted_df: DataFrame, extents: DataFrame) -> DataFrame:
    """Number the output of :func:`sort_rows`, given its :func:`task_extent_aggregates` per ``TASK`` or finer group."""
    # Safe to collect: one row per sort task.
    task_stats = sorted(
        extents.groupBy(TASK).agg(F.min("_first"), F.sum("_rows")).collect()
    )
    offsets = [0] * (task_stats[-1][0] + 1 if task_stats else 1)
    total_rows = 0
    for task_id, first_row_id, row_count in task_stats:
        offsets[task_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    position = (F.col(_SERIAL) + _lookup_by_task(offsets)).alias(
        POSITION, metadata={"rows": total_rows, "tasks": len(offsets)}
    )
    return sorted_df.select("*", position).drop(TASK, _SERIAL)


def with_row_number(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``POSITION``, a global 1-based row number by ``order_by``. The result is cheap to read again.

    The new column's metadata records the number of ``rows`` and the number of sort ``tasks``.
    """
    sorted_df = sort_rows(df, order_by)
    return number_sorted_rows(
        sorted_df, sorted_df.groupBy(TASK).agg(*task_extent_aggregates())
    )


def with_running_aggregates(
    numbered_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group to rows that were numbered in a sort order starting with ``keys``.

    The result is range-partitioned by position, so sorting within partitions gives a global order.
    Rows may be filtered out after numbering, as long as no lag is greater than 1.
    """
    # A lagged frame can end in the previous block, so replicate that block's last rows into the next one.
    overlap = max(0, *(spec.lag - 1 for spec in aggregates.values()))
    metadata = numbered_df.schema[POSITION].metadata
    block_size = max(metadata["rows"] // metadata["tasks"], overlap) + 1
    primary_block = F.expr(f"int({POSITION} div {block_size})")
    last_block = F.expr(f"int(({POSITION} + {overlap}) div {block_size})")
    values_df = numbered_df.withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )

    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        values_df.groupBy(*keys, last_block.alias("_block"))
        .agg(*[spec.aggregate(name).alias(name) for name, spec in aggregates.items()])
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_blocks)
                for name, spec in aggregates.items()
            }
        )
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .filter("_continues")
        .drop("_continues")
    )

    block_window = Window.partitionBy("_block", *keys).orderBy(
        F.asc_nulls_first(POSITION)
    )
    running_cols = {
        name: spec.aggregate(name).over(
            block_window.rowsBetween(Window.unboundedPreceding, -spec.lag)
        )
        for name, spec in aggregates.items()
    }
    return (
        values_df.withColumn(
            "_block",
            (
                F.explode(F.sequence(primary_block, last_block))
                if overlap
                else primary_block
            ),
        )
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .repartitionById(metadata["tasks"], "_block")
        .withColumns(running_cols)
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )


def with_rank(
    numbered_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    also: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater ``value``.

    The rows must be numbered by ``keys`` and then by ``value`` descending. Running aggregates in
    ``also`` are computed in the same pass.
    """
    start_aggregates = {
        "_group_start": RunningAggregate(F.min, F.col(POSITION)),
        # The running minimum is the current value, so this finds the first row tied with it.
        "_tie_start": RunningAggregate(
            F.min, F.struct(value.alias("value"), F.col(POSITION))
        ),
    }
    running_df = with_running_aggregates(
        numbered_df, keys, {**start_aggregates, **(also or {})}
    )
    return running_df.withColumn(
        output_col, F.col("_tie_start")[POSITION] - F.col("_group_start") + 1
    ).drop(*start_aggregates)


def with_dense_rank(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    ties: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a global dense rank by ``order_by``, an ordering over ``columns``, and sort by rank and then ``ties``.

    A single sort serves both purposes. Each sort task's rows are ranked independently and then offset by the
    number of distinct values that precede them.
    """
    sorted_df = sort_rows(df, [*order_by, *ties])
    rank_key = F.struct(*columns)
    key_aggregates = (
        F.size(F.collect_set(rank_key)),
        F.min_by(rank_key, _SERIAL),
        F.max_by(rank_key, _SERIAL),
    )
    # Safe to collect: one row per sort task.
    task_stats = sorted(sorted_df.groupBy(TASK).agg(*key_aggregates).collect())
    offsets = [0] * (task_stats[-1][0] + 1 if task_stats else 1)
    rank = 0
    previous_key = None
    for task_id, distinct_count, first_key, last_key in task_stats:
        offsets[task_id] = rank - (first_key == previous_key)
        rank = offsets[task_id] + distinct_count
        previous_key = last_key
    local_rank = F.dense_rank().over(Window.partitionBy(TASK).orderBy(*order_by))
    ranked_df = sorted_df.repartitionById(len(offsets), TASK).withColumn(
        output_col, local_rank + _lookup_by_task(offsets)
    )
    return ranked_df.sortWithinPartitions(_SERIAL).drop(TASK, _SERIAL)
