"""Typed reading and loading of the declared tables. No schema is ever inferred."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from voucherbook.sources.conform import conform_table
from voucherbook.sources.csv_files import read_csv
from voucherbook.sources.files import Folder
from voucherbook.sources.schemas import TABLES, WAREHOUSE_TABLES
from voucherbook.sources.warehouse import PUBLISHED, Warehouse

# By default Spark silently skips files that are more than a week older than the newest it has seen.
_MAX_FILE_AGE = "3650000d"


def scan_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    file_format: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Read Parquet, ORC, JSON or CSV files with the schema of ``table_name``, failing on a type mismatch.

    Disable ``multi_line`` if no CSV value contains a line break, so that large files can be split across tasks.
    """
    if file_format == "csv":
        return read_csv(spark, path, TABLES[table_name].ddl, multi_line)
    return spark.read.load(
        path, format=file_format, schema=TABLES[table_name].ddl, mode="FAILFAST"
    )


def scan_database(
    spark: SparkSession,
    table_name: str,
    url: str,
    source_table: str,
    bounds: tuple[Any, Any],
    partitions: int,
    **options: str,
) -> DataFrame:
    """Read ``source_table`` from a JDBC database, such as MySQL, and conform it to ``table_name``.

    The range ``bounds`` of the first key column is split across ``partitions`` connections; rows
    outside it are still read. ``options``, such as credentials, are passed to Spark's JDBC reader.
    """
    lower_bound, upper_bound = map(str, bounds)
    reader = spark.read.options(
        url=url, dbtable=source_table, preferTimestampNTZ=True, **options
    )
    partitioned_reader = reader.options(
        partitionColumn=TABLES[table_name].key[0],
        lowerBound=lower_bound,
        upperBound=upper_bound,
    )
    return conform_table(
        partitioned_reader.load(format="jdbc", numPartitions=partitions), table_name
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a warehouse, or from ``<table_name>.parquet`` in a plain directory."""
    if table_name in WAREHOUSE_TABLES and Folder(spark, str(data_dir)).holds(PUBLISHED):
        return Warehouse(spark, data_dir).read(table_name)
    return scan_table(spark, table_name, f"{data_dir}/{table_name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables with :func:`read_table`."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Stream ``<table_name>.parquet``, a single file or a directory of incoming files, in bounded micro-batches.

    Files are processed regardless of their modification time. A warehouse cannot be a streaming source,
    because its jobs rewrite rows that the stream would then count twice.
    """
    folder = Folder(spark, str(data_dir))
    if not folder.holds(f"{table_name}.parquet"):
        hint = (
            "; a stream follows arriving files, not a warehouse"
            if folder.holds(PUBLISHED)
            else ""
        )
        raise FileNotFoundError(f"{folder.address} holds no {table_name}.parquet{hint}")
    reader = spark.readStream.schema(TABLES[table_name].ddl).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file source accepts a single file only through a glob pattern; the braces match exactly this name.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def load_table(
    df: DataFrame, table_name: str, warehouse: Warehouse, mode: str = "replace"
) -> DataFrame:
    """Conform ``df``, write it to the table in ``replace`` or ``append`` mode, and return its rows as stored."""
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    with warehouse.load() as load:
        return (
            load.replace(table_name, df)
            if mode == "replace"
            else load.append(table_name, df)
        )
