"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from voucherbook.session import build_session
from voucherbook.sources.files import Folder
from voucherbook.sources.schemas import TABLES

ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,4)": pa.decimal128(5, 4),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}

# Defaults for columns that a test row omits; columns not listed here default to null.
DEFAULT_VALUES = {
    "shop_id": 1,
    "shop_name": "shop",
    "district": "north",
    "biz_type": "noodles",
    "sku_id": 1,
    "sku_name": "deal",
    "category": "noodles",
    "original_price": 150,
    "deal_price": 100,
    "channel": "search",
    "account_type": "merchant_self",
    "quantity": 1,
    "user_pay": 100,
    "pay_time": "2025-01-10 12:00",
    "stat_date": "2025-01-10",
    "received_at": "2025-05-01 00:00",
}


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": temp_dir.as_uri(),
        "spark.sql.warehouse.dir": (temp_dir / "catalog").as_uri(),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    spark = build_session("voucherbook-tests", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def _typed(value, data_type: str):
    if value is None or isinstance(value, date):
        return value
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        data_type
    )
    return parse(value) if parse else value


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema; an omitted single-column key defaults to the 1-based row number."""
    table_spec, records = TABLES[name], []
    for row_number, row in enumerate(rows, 1):
        assert (
            row.keys() <= table_spec.columns.keys()
        ), f"{name} has no {row.keys() - table_spec.columns.keys()}"
        values = (
            DEFAULT_VALUES
            | ({table_spec.key[0]: row_number} if len(table_spec.key) == 1 else {})
            | dict(row)
        )
        records.append(
            {
                column: _typed(values.get(column), data_type)
                for column, data_type in table_spec.columns.items()
            }
        )
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in table_spec.columns.items()
        ]
    )
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from the given rows using the named table's schema."""
    return spark.createDataFrame(build_arrow_table(name, rows), TABLES[name].ddl)


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write the given rows to a Parquet data directory and return its path; omitted source tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() - {"shop_metric"}:
        pq.write_table(
            build_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"\n   got {got}\nwanted {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query over the same tables."""
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns, f"\n   got {result.columns}\nwanted {columns}"
    assert_same_rows(result.collect(), rows)


def collect_as_strings(rows: DataFrame, *columns: str) -> list:
    """Collect columns as strings, returning scalars for one column and tuples for several; nulls stay ``None``."""
    collected = [
        tuple(row)
        for row in rows.select(
            [rows[name].cast("string") for name in columns]
        ).collect()
    ]
    return [row[0] for row in collected] if len(columns) == 1 else collected


@contextmanager
def stopped_after(loads: int) -> Iterator[None]:
    """Allow ``loads`` loads to commit, then fail the next one after it writes its data but before it commits."""
    create_text = Folder.create_text
    commit_counter = count(1)

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) > loads:
            raise OSError("stopped by the test")
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle bytes its tasks write."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
