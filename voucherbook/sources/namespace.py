"""Registers the warehouse tables in the Spark SQL catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.sources.files import Folder
from voucherbook.sources.ledger_status import mark_rebuilt
from voucherbook.sources.schemas import WAREHOUSE_TABLES, Table
from voucherbook.sources.warehouse import LOAD_ID, Warehouse


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=") for segment in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(
            f"{column} = {_quote_literal(value)}" for column, value in partition_spec
        )
        + ")"
    )


def _has_name_conflict(warehouse: Warehouse, namespace: str, table: str) -> bool:
    """Return whether the name is used by anything other than an external table at this warehouse's location."""
    spark = warehouse.spark
    qualified_name = _quote_identifier(f"{namespace}.{table}")
    if not spark.catalog.tableExists(qualified_name):
        return False
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    }
    expected_location = f"{warehouse.location}/{table}"
    return (
        metadata.get("Type") != "EXTERNAL"
        or Folder(spark, metadata["Location"]).address != expected_location
    )


def register_tables(warehouse: Warehouse, namespace: str) -> None:
    """Register the five tables and their current partitions in ``namespace``. Call this again after a load.

    They are external tables, so replacing them never touches data. If a name conflicts with any other
    table, this raises ``ValueError`` without changing anything.
    """
    if conflicts := [
        table
        for table in WAREHOUSE_TABLES
        if _has_name_conflict(warehouse, namespace, table)
    ]:
        raise ValueError(
            f"{namespace} has tables that do not belong to {warehouse.location}: {', '.join(conflicts)}"
        )
    _declare_tables(warehouse, namespace)


def _declare_tables(warehouse: Warehouse, namespace: str) -> None:
    sql = warehouse.spark.sql
    namespace_location = _quote_literal(f"{warehouse.location}/_namespace")
    sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {namespace_location}"
    )
    for table in WAREHOUSE_TABLES.values():
        qualified_name = _quote_identifier(f"{namespace}.{table.name}")
        columns_ddl = ", ".join(
            f"{column} {data_type}"
            for column, data_type in table.stored_columns.items()
        )
        partition_columns = f"{LOAD_ID}, {table.day}" if table.day else LOAD_ID
        sql(f"DROP TABLE IF EXISTS {qualified_name}")
        sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}, {LOAD_ID} string) USING parquet PARTITIONED BY ({partition_columns}) "
            f"LOCATION {_quote_literal(f'{warehouse.location}/{table.name}')}"
        )
        if folders := warehouse.folders(table.name):
            sql(
                f"ALTER TABLE {qualified_name} ADD {' '.join(map(_partition_clause, folders))}"
            )


def create_warehouse(warehouse: Warehouse, namespace: str) -> None:
    """Drop the five tables in ``namespace``, regardless of their contents, and recreate them empty.

    Any daily close progress is reset. Other tables are not affected.
    """
    with warehouse.load() as load:
        for table_name in WAREHOUSE_TABLES:
            load.truncate(table_name)
        mark_rebuilt(load)
    _declare_tables(warehouse, namespace)


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the declared columns found in the catalog for the five tables, with each table's row count."""

    def describe_table(table: Table) -> DataFrame:
        df = spark.table(_quote_identifier(f"{namespace}.{table.name}"))
        declared_columns = list(table.columns)
        column_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(declared_columns.index(name) + 1).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.lit(name in table.key).alias("is_key"),
            )
            for name, data_type in df.dtypes
            if name in declared_columns
        ]
        row_count_df = df.agg(F.count("*").alias("row_count"))
        return row_count_df.select(
            F.lit(table.name).alias("table_name"),
            F.inline(F.array(*column_structs)),
            "row_count",
        )

    return reduce(DataFrame.unionByName, map(describe_table, WAREHOUSE_TABLES.values()))
