"""A directory of Parquet tables with atomic commits: jobs write data files first, then publish a manifest.

Each load writes to its own folders, ``TABLE/load_id=ID/[PARTITION=VALUE]``, and commits by adding a
small numbered manifest to the ``_published`` log that lists the current folders. As a result:

* all tables in a load are updated atomically, and a job that fails midway changes nothing;
* a job can rewrite a table that it is reading, and concurrent readers are unaffected;
* nothing is overwritten or deleted; :meth:`Warehouse.superseded` lists the paths that are safe to clean up.

Only one application may write to a warehouse at a time; its threads and streams may load different tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.operators.lookup import is_broadcastable
from voucherbook.operators.sieve import split_by_key_membership
from voucherbook.sources.conform import conform_table, empty_dataframe
from voucherbook.sources.csv_files import export_report_csv, read_csv
from voucherbook.sources.files import Folder
from voucherbook.sources.schemas import VOUCHER_ORDER, WAREHOUSE_TABLES
from voucherbook.sources.scratch import materialize, scratch_path, scratch_scope

PUBLISHED = "_published"
LOAD_ID = "load_id"
_LOG_PREFIX = "load-"
_LOG_BITS = 28
_CODEC = "zstd"
# Roughly the most rows a task can sort in memory, and the fewest that justify a separate file.
_ROWS_PER_TASK = 1_500_000
_MIN_ROWS_PER_FILE = 10_000

_publish_lock = Lock()


class ConcurrentLoadError(RuntimeError):
    """Another load modified a table while this one was writing to it. The job is safe to retry."""


def get_partition_column(table_name: str) -> str | None:
    """Return the table's partition column, or ``None`` if it is unpartitioned or undeclared."""
    return WAREHOUSE_TABLES[table_name].day if table_name in WAREHOUSE_TABLES else None


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct dates as strings. The list is small, and filtering on it prunes partitions."""
    return [
        day
        for (day,) in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


def group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    """Group a table's folders by partition value, using an empty string for an unpartitioned table."""
    partitions = {}
    for folder in folders:
        partitions.setdefault(_parse_partition(folder)[1], []).append(folder)
    return partitions


def warehouse_job(job: Callable) -> Callable:
    """Decorate a job to release its intermediate tables on exit. Its first argument must be the warehouse."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with scratch_scope(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


class Warehouse:
    """The published tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, str(location)).address
        self._log = Folder(spark, f"{self.location}/{PUBLISHED}")
        self._number = (
            self._find_newest() if Folder(spark, self.location).holds(PUBLISHED) else 0
        )
        self._last_scans: dict[str, tuple[tuple, DataFrame]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, for trial runs of a job."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def exists(self) -> bool:
        """Return whether any load has been published to this warehouse."""
        return self._contents()["number"] > 0

    def read(
        self,
        table_name: str,
        columns: Mapping[str, str] | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot of a table. If ``partitions`` is given, only their files are listed and read.

        A table that was never loaded reads as empty if it is declared or ``columns`` provides its schema.
        """
        entry = self._contents()["tables"].get(table_name)
        if entry is not None:
            if partitions is not None:
                by_partition = group_by_partition(entry["folders"])
                entry["folders"] = [
                    folder
                    for value in sorted(set(partitions))
                    for folder in by_partition.get(value, [])
                ]
            return self._scan(table_name, **entry)
        if columns is None and table_name not in WAREHOUSE_TABLES:
            raise KeyError(
                f"No table {table_name!r} has been published in {self.location}"
            )
        return empty_dataframe(
            self.spark, columns or WAREHOUSE_TABLES[table_name].stored_columns
        )

    def folders(self, table_name: str) -> list[str]:
        """Return the table's current folders, relative to the table root."""
        return self._contents()["tables"].get(table_name, {}).get("folders", [])

    def progress(self, job: str) -> Any:
        """Return the value that the job last saved with :meth:`Load.record`, or ``None``."""
        return self._contents()["progress"].get(job)

    def superseded(self) -> list[str]:
        """List unreferenced paths: replaced or aborted loads, overwritten partitions, and old log files."""
        manifest, unused = self._contents(), []
        for table_name, entry in manifest["tables"].items():
            root, used = f"{self.location}/{table_name}", set(entry["folders"])
            used_loads = {folder.split("/")[0] for folder in used}
            for load in Folder(self.spark, root).names(f"{LOAD_ID}="):
                paths = [load]
                if load in used_loads:
                    paths = [
                        f"{load}/{child}"
                        for child in Folder(self.spark, f"{root}/{load}").names("")
                        if "=" in child
                    ]
                unused += [f"{root}/{path}" for path in paths if path not in used]
        retained_logs = {
            _log_file_name(manifest["number"] >> bit << bit) for bit in range(_LOG_BITS)
        }
        return unused + [
            f"{self._log.address}/{log}"
            for log in self._log.names(_LOG_PREFIX)
            if log not in retained_logs
        ]

    def compact(self, table_name: str) -> None:
        """Compact the small files of a Parquet table into a single load of well-sized files."""
        partition_column, _ = _parse_partition(next(iter(self.folders(table_name)), ""))
        with self.load() as load:
            load.replace(
                table_name, self.read(table_name).hint("rebalance"), partition_column
            )

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Publish all writes in the ``with`` block atomically on exit, or nothing if it raises."""
        load = Load(self, self._contents()["tables"])
        yield load
        if load.tables or load.progress:
            self._publish(load)

    def _find_newest(self) -> int:
        """Binary search for the latest log version, relying only on files that :meth:`superseded` never lists."""
        version = 0
        for bit in reversed(range(_LOG_BITS)):
            if self._log.holds(_log_file_name(version | 1 << bit)):
                version |= 1 << bit
        if version == 0 and (latest_log := self._log.last_name(_LOG_PREFIX)):
            return json.loads(self._log.read_text(latest_log))["number"]
        return version

    def _contents(self) -> dict[str, Any]:
        version = self._number
        while self._log.holds(_log_file_name(version + 1)):
            version += 1
        self._number = version
        if version == 0:
            return {"number": 0, "tables": {}, "progress": {}}
        return json.loads(self._log.read_text(_log_file_name(version)))

    def _publish(self, load: Load) -> None:
        with _publish_lock:
            current = self._contents()
            for table_name in load.tables:
                if current["tables"].get(table_name) != load.base.get(table_name):
                    raise ConcurrentLoadError(
                        f"{table_name} changed in {self.location} during this load"
                    )
            manifest = {
                "number": current["number"] + 1,
                "tables": current["tables"] | load.tables,
                "progress": current["progress"] | load.progress,
            }
            self._log.create_text(
                _log_file_name(manifest["number"]), json.dumps(manifest, indent=1)
            )

    def _scan(
        self,
        table_name: str,
        columns: Mapping[str, str],
        folders: list[str],
        is_csv: bool = False,
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, columns)
        root = f"{self.location}/{table_name}"
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in columns.items()
        )
        if is_csv:
            return read_csv(self.spark, f"{root}/{folders[0]}", schema)
        # Written folders are immutable, so cache the scan to avoid listing their files again.
        cache_key, df = self._last_scans.get(table_name, (None, None))
        if cache_key != (schema, folders):
            reader = self.spark.read.schema(f"{schema}, {LOAD_ID} string").option(
                "basePath", root
            )
            df = reader.parquet(*[f"{root}/{folder}" for folder in folders]).select(
                *columns
            )
            self._last_scans[table_name] = ((schema, folders), df)
        return df


class Load:
    """A job's write transaction. Rows for a declared table are conformed to its schema; extra columns are kept."""

    def __init__(self, warehouse: Warehouse, base_tables: Mapping[str, Any]):
        self.warehouse = warehouse
        self.base = base_tables
        self.tables: dict[str, Any] = {}
        self.progress: dict[str, Any] = {}

    def record(self, job: str, progress: Any) -> None:
        """Save a JSON value, such as a job's last completed date, to be published atomically with the data."""
        self.progress[job] = progress

    def folders(self, table_name: str) -> list[str]:
        """Return the table's folders, including this load's unpublished changes."""
        return self._entry(table_name)["folders"]

    def replace(
        self, table_name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.tables[table_name] = {"columns": {}, "folders": []}
        return self.append(table_name, df, partition_by)

    def copy(self, table_name: str, df: DataFrame) -> DataFrame:
        """:meth:`replace` a declared table with a DataFrame that is cheap to recompute, such as a file scan.

        The data is repartitioned by date only if the write would otherwise produce many small files.
        """
        self.tables[table_name] = {"columns": {}, "folders": []}
        column = get_partition_column(table_name)
        return self._add(
            table_name,
            _repartition_if_fragmented(_prepare_for_write(table_name, df), column),
            column,
        )

    def replace_csv(self, table_name: str, report_df: DataFrame) -> str:
        """Overwrite a CSV snapshot with a sorted report and return the output path."""
        folder, path = self._new_folder(table_name)
        export_report_csv(report_df, path)
        self.tables[table_name] = {
            "columns": dict(report_df.dtypes),
            "folders": [folder],
            "is_csv": True,
        }
        return path

    def truncate(self, table_name: str) -> None:
        """Remove all rows from a declared table."""
        self.tables[table_name] = {
            "columns": WAREHOUSE_TABLES[table_name].stored_columns,
            "folders": [],
        }

    def append(
        self, table_name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written rows. A declared table is partitioned by its date column."""
        column = partition_by or get_partition_column(table_name)
        return self._add(
            table_name,
            _repartition_for_write(_prepare_for_write(table_name, df), column),
            column,
        )

    def append_new(self, table_name: str, df: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose ``key`` is not already in the table, so reruns are idempotent."""
        return self.append(
            table_name,
            df.join(self._current(table_name, df), key, "left_anti").select(df.columns),
        )

    def replace_days(
        self,
        table_name: str,
        days: Iterable[str],
        df: DataFrame,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        self._drop_days(table_name, days)
        self.append(table_name, df, partition_by)

    def revise_days(
        self,
        table_name: str,
        days: Iterable[str],
        retained_df: DataFrame,
        updated_df: DataFrame,
    ) -> None:
        """Overwrite the given partitions of a declared table with the union of ``retained_df`` and ``updated_df``.

        ``retained_df`` is read directly from the table's files, which hold one date each, so it is written without
        a shuffle unless the table is small. Each call can add a file to a partition until it is compacted.
        """
        column = get_partition_column(table_name)
        retained_df = _prepare_for_write(table_name, retained_df)
        updated_df = _prepare_for_write(table_name, updated_df)
        if is_broadcastable(retained_df):
            df = _repartition_for_write(
                retained_df.unionByName(updated_df, allowMissingColumns=True), column
            )
        else:
            df = retained_df.unionByName(
                _repartition_for_write(updated_df, column), allowMissingColumns=True
            )
        self._drop_days(table_name, days)
        self._add(table_name, df, column)

    def merge_crowded(
        self,
        table_name: str,
        max_folders: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions that have more than ``max_folders`` folders into one folder each.

        Only enough partitions are compacted to offset the folders that this load added. This
        amortizes the cost across a stream's micro-batches and keeps the folder count from growing with them.
        """
        entry = self._entry(table_name)
        num_added = len(entry["folders"]) - len(
            self.base.get(table_name, {}).get("folders", [])
        )
        ranked_partitions = sorted(
            group_by_partition(entry["folders"]).items(), key=lambda item: -len(item[1])
        )
        to_compact = {
            value: paths
            for value, paths in ranked_partitions[: num_added // max_folders + 1]
            if len(paths) > max_folders
        }
        if folders := [folder for paths in to_compact.values() for folder in paths]:
            df = transform(self.warehouse._scan(table_name, entry["columns"], folders))
            self.replace_days(
                table_name,
                to_compact,
                df.hint("rebalance"),
                _parse_partition(folders[0])[0],
            )

    def upsert(self, table_name: str, changes_df: DataFrame) -> None:
        """Upsert rows into a declared table by key, rewriting only the affected partitions."""
        if not self._entry(table_name)["folders"]:
            self.append(table_name, changes_df)
            return
        table, changes_df = WAREHOUSE_TABLES[table_name], materialize(
            _prepare_for_write(table_name, changes_df)
        )
        existing_df = self._current(table_name, changes_df)

        def apply_changes(df: DataFrame) -> DataFrame:
            return df.join(changes_df, list(table.key), "left_anti").unionByName(
                changes_df, allowMissingColumns=True
            )

        if table.day is None:
            if not changes_df.isEmpty():
                self.replace(table_name, apply_changes(existing_df))
        elif days := collect_distinct_dates(changes_df, table.day):
            matched_df, unmatched_df = split_by_key_membership(
                existing_df.filter(F.col(table.day).isin(days)), changes_df, table.key
            )
            self.revise_days(
                table_name,
                days,
                unmatched_df,
                apply_changes(matched_df).filter(F.col(table.day).isin(days)),
            )

    def _entry(self, table_name: str) -> dict[str, Any]:
        return (
            self.tables.get(table_name)
            or self.base.get(table_name)
            or {"columns": {}, "folders": []}
        )

    def _current(self, table_name: str, template_df: DataFrame) -> DataFrame:
        entry = self._entry(table_name)
        return self.warehouse._scan(
            table_name, entry["columns"] or dict(template_df.dtypes), entry["folders"]
        )

    def _new_folder(self, table_name: str) -> tuple[str, str]:
        folder = f"{LOAD_ID}={uuid4().hex}"
        return folder, f"{self.warehouse.location}/{table_name}/{folder}"

    def _drop_days(self, table_name: str, days: Iterable[str]) -> None:
        dropped_days = set(days)
        entry = self._entry(table_name)
        retained_folders = [
            folder
            for folder in entry["folders"]
            if _parse_partition(folder)[1] not in dropped_days
        ]
        self.tables[table_name] = entry | {"folders": retained_folders}

    def _add(
        self, table_name: str, df: DataFrame, partition_column: str | None
    ) -> DataFrame:
        entry = self._entry(table_name)
        columns = dict(df.dtypes)
        folders = self._write(table_name, df, partition_column)
        self.tables[table_name] = {
            "columns": entry["columns"] | columns,
            "folders": entry["folders"] + folders,
        }
        return self.warehouse._scan(table_name, columns, folders)

    def _write(
        self, table_name: str, df: DataFrame, partition_column: str | None
    ) -> list[str]:
        folder, path = self._new_folder(table_name)
        if partition_column is None:
            df.write.parquet(path, compression=_CODEC)
            return [folder]
        df.write.partitionBy(partition_column).parquet(path, compression=_CODEC)
        return [
            f"{folder}/{entry}"
            for entry in Folder(self.warehouse.spark, path).names(
                f"{partition_column}="
            )
        ]


def _repartition_for_write(df: DataFrame, partition_column: str | None) -> DataFrame:
    """Rebalance by the partition column to write few files, splitting partitions too large for one task."""
    return df.hint("rebalance", partition_column) if partition_column else df


def _repartition_if_fragmented(
    df: DataFrame, partition_column: str | None
) -> DataFrame:
    """Apply :func:`_repartition_for_write`, unless ``df`` is large and coalescing alone avoids small files."""
    if partition_column and not is_broadcastable(df):
        row_count = df.count()
        coalesced_df = df.coalesce(
            max(
                row_count // _ROWS_PER_TASK + 1,
                df.sparkSession.sparkContext.defaultParallelism,
            )
        )
        if (
            row_count
            >= _MIN_ROWS_PER_FILE
            * coalesced_df.select(F.spark_partition_id(), partition_column)
            .distinct()
            .count()
        ):
            return coalesced_df
    return _repartition_for_write(df, partition_column)


def _parse_partition(folder: str) -> tuple[str, str]:
    """Return a folder's partition column and value, both empty if it is unpartitioned."""
    column, _, value = folder.partition("/")[2].partition("=")
    return column, value


def _log_file_name(version: int) -> str:
    return f"{_LOG_PREFIX}{version:010d}.json"


def _prepare_for_write(table_name: str, df: DataFrame) -> DataFrame:
    if table_name in WAREHOUSE_TABLES:
        df = conform_table(df, table_name, keep_extra=True)
    if table_name == VOUCHER_ORDER.name:
        df = df.withColumn(VOUCHER_ORDER.day, F.to_date("pay_time"))
    return df
