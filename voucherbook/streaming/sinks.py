"""Exactly-once streaming sinks for the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voucherbook.operators.keyed import latest_per_key
from voucherbook.sources.files import Folder
from voucherbook.sources.scratch import scratch_scope
from voucherbook.sources.warehouse import Load, Warehouse, collect_distinct_dates

TOMBSTONE = "withdrawn"
# A partition that accumulates more folders than this is compacted into one.
MAX_FOLDERS = 16
_VERSION, _PART = "_version", "part"


def deduplicate_messages(feed: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate an at-least-once stream by message ID.

    Spark's streaming deduplication shuffles every row, so duplicates are first dropped within each
    Arrow batch. This keeps a message that is redelivered millions of times from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([id_column])


def warehouse_sink(
    rows: DataFrame,
    warehouse: Warehouse,
    job: str,
    output_mode: str,
    write_batch: Callable[[Load, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that publishes each micro-batch and its batch ID as one atomic load.

    Spark may replay the last batch after a restart; the stored batch ID makes the write idempotent. The
    checkpoint is kept inside the warehouse because the two must stay consistent.
    """
    checkpoint_root = Folder(warehouse.spark, f"{warehouse.location}/_streams")
    if warehouse.progress(job) is not None and not checkpoint_root.holds(job):
        raise RuntimeError(
            f"{job} has published rows, but its checkpoint is missing from {checkpoint_root.address}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.progress(job)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{job} is at batch {batch_id} but has published {last_batch_id}: its checkpoint is stale"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be computed, or Spark would not commit its state store updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.load() as load:
            write_batch(load, batch_df)
            load.record(job, batch_id)

    checkpoint_path = f"{checkpoint_root.address}/{job}"
    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def start_with_interval(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start the query with a processing-time trigger ``interval``, such as ``"1 minute"``."""
    return writer.trigger(processingTime=interval).start()


def append_by_day(
    load: Load, table_name: str, rows: DataFrame, time_column: str
) -> None:
    """Append rows to a table partitioned by the date of ``time_column``, compacting fragmented partitions."""
    partition_date = F.coalesce(F.to_date(time_column), F.current_date())
    load.append(table_name, rows.withColumn(_PART, partition_date), _PART)
    load.merge_crowded(table_name, MAX_FOLDERS)


def collect_surrounding_dates(
    rows: DataFrame, time_column: str, before: int, after: int
) -> list[str]:
    """Collect the distinct dates from ``before`` days before to ``after`` days after each ``time_column`` value."""
    dates_df = rows.select(F.to_date(time_column).alias("day")).distinct()
    surrounding_dates = F.explode(
        F.sequence(F.date_sub("day", before), F.date_add("day", after))
    )
    return collect_distinct_dates(
        dates_df.select(surrounding_dates.alias("day")), "day"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that a stream upserts into by key.

    Each micro-batch appends only its changed rows, and readers take the latest version of each key. The table
    is partitioned by the SQL expression ``partition``, whose value must never change for a key. A partition
    that more than ``compact_every`` batches have appended to is compacted, dropping superseded rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition: str | None = None
    compact_every: int = MAX_FOLDERS

    def read(
        self,
        warehouse: Warehouse,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to the given ``partitions``.

        ``prefilter`` is applied to the stored rows before deduplication to reduce the shuffle.
        If it keeps a row, it must also keep all later versions of that key.
        """
        changes_df = prefilter(
            warehouse.read(self.name, self._stored_columns, partitions)
        )
        has_multiple_versions = (warehouse.progress(self._version_record) or 0) > 1
        return (
            self._current(changes_df)
            if has_multiple_versions
            else changes_df.filter(~F.col(TOMBSTONE))
        ).select(*self.columns)

    def apply(self, load: Load, changes_df: DataFrame) -> DataFrame:
        """Upsert one row per key, or delete the key where the optional ``TOMBSTONE`` column is true.

        Returns the change rows as written.
        """
        version = (load.warehouse.progress(self._version_record) or 0) + 1
        load.record(self._version_record, version)
        is_deleted = (
            F.col(TOMBSTONE) if TOMBSTONE in changes_df.columns else F.lit(False)
        )
        versioned_df = changes_df.withColumns(
            {TOMBSTONE: is_deleted, _VERSION: F.lit(version)}
        )
        typed_df = versioned_df.select(
            [
                F.col(name).cast(data_type)
                for name, data_type in self._stored_columns.items()
            ]
        )
        if self.partition:
            typed_df = typed_df.withColumn(_PART, F.expr(self.partition))
        written_df = load.append(self.name, typed_df, self.partition and _PART)
        load.merge_crowded(self.name, self.compact_every, self._current)
        return written_df

    def compact(self, warehouse: Warehouse) -> None:
        """Rewrite the whole table without superseded rows or tombstones. Call only while its stream is stopped."""
        with warehouse.load() as load:
            current_df = self._current(warehouse.read(self.name))
            load.replace(
                self.name, current_df.hint("rebalance"), self.partition and _PART
            )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.key, [_VERSION]).filter(
            ~F.col(TOMBSTONE)
        )

    @property
    def _stored_columns(self) -> dict[str, str]:
        return {**self.columns, TOMBSTONE: "boolean", _VERSION: "bigint"}

    @property
    def _version_record(self) -> str:
        return f"{self.name}_version"
