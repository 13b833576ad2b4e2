"""Tests for reading tables, conforming them to their schemas and publishing them."""

from __future__ import annotations

import random
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, stopped_after, table, collect_as_strings
from voucherbook.plans.concurrency import run_concurrently
from voucherbook.sources.conform import conform_table
from voucherbook.sources.csv_files import export_report_csv, read_csv
from voucherbook.sources.namespace import (
    create_warehouse,
    describe_tables,
    register_tables,
)
from voucherbook.sources.schemas import TRAFFIC_DAILY, WAREHOUSE_TABLES
from voucherbook.sources.scratch import materialize, scratch_path, scratch_scope
from voucherbook.sources.tables import load_table, read_table, scan_database, scan_table
from voucherbook.sources.warehouse import ConcurrentLoadError, Warehouse


def make_ledger_df(spark, *rows: tuple):
    records = [
        {"stat_date": f"2025-01-0{day}", "shop_id": shop_id, "pay_gmv": pay_gmv}
        for day, shop_id, pay_gmv in rows
    ]
    return table(spark, "shop_metric", *records)


def read_stored_ledger(warehouse: Warehouse) -> list[tuple]:
    stored_df = read_table(warehouse.spark, warehouse.location, "shop_metric")
    return sorted(
        (row.stat_date.day, row.shop_id, row.pay_gmv) for row in stored_df.collect()
    )


def superseded_data_paths(warehouse: Warehouse) -> list[str]:
    return [path for path in warehouse.superseded() if not path.endswith(".json")]


def test_conform_defaults_missing_columns_and_preserves_nulls(spark):
    raw_df = spark.sql(
        "SELECT '2025-01-02' AS date, '7' AS shop_id, NULL AS clicks, 'x' AS surplus"
    )
    conformed_df = conform_table(raw_df, "traffic_daily")
    assert dict(conformed_df.dtypes) == TRAFFIC_DAILY.columns
    assert collect_as_strings(conformed_df, "stat_date", "shop_id") == [
        ("2025-01-02", "7")
    ]
    assert collect_as_strings(conformed_df, "channel", "exposure", "clicks") == [
        (None, "0", None)
    ]
    assert conformed_df.first().created_at is not None


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_orders_round_trip_in_every_file_format(spark, odd_dir, tmp_path, file_format):
    orders = read_table(spark, odd_dir, "voucher_order")
    path = str(tmp_path / "copy")
    if file_format == "csv":
        export_report_csv(orders, path)
    else:
        orders.write.save(
            path, format=file_format, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
    assert_same_rows(
        scan_table(spark, "voucher_order", path, file_format).collect(),
        orders.collect(),
    )


def test_jdbc_read_is_partitioned_by_key_range_and_conformed(spark):
    reader = Mock()
    reader.options.return_value = reader
    reader.load.return_value = spark.sql("SELECT 7 AS shop_id, true AS is_chain")
    shops = scan_database(
        Mock(read=reader), "shop", "jdbc:none", "shops", bounds=(1, 99), partitions=4
    )
    assert collect_as_strings(shops, "shop_id", "is_chain", "has_agreement") == [
        ("7", "1", "0")
    ]
    reader.options.assert_any_call(
        partitionColumn="shop_id", lowerBound="1", upperBound="99"
    )
    reader.load.assert_called_once_with(format="jdbc", numPartitions=4)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Generate random synthetic strings from characters that CSV parsers often mishandle.
    rng = random.Random(5)
    values = [
        None,
        "",
        *[
            "".join(rng.choices('a ,"\\\n\r\t#店🍜\ufeff', k=rng.randint(1, 5)))
            for _ in range(2000)
        ],
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(values)],
        "first string, n int, last string",
    )
    export_report_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema).collect(), df.collect()
    )


def test_csv_export_writes_plain_utf8_and_never_overwrites_a_directory(spark, tmp_path):
    report = spark.sql(
        "SELECT '店' AS name, 0.7500 AS rate, 0::decimal(24,10) AS mean, NULL::int AS gap"
    )
    export_report_csv(report, str(tmp_path / "csv"))
    (file,) = (tmp_path / "csv").glob("*.csv")
    assert file.read_bytes() == "name,rate,mean,gap\n店,0.7500,0.0000000000,\n".encode()
    with pytest.raises(AnalysisException, match="already exists"):
        export_report_csv(report, str(tmp_path))


def test_table_supports_append_compaction_and_overwrite(spark, warehouse):
    load_table(make_ledger_df(spark, (1, 1, 10)), "shop_metric", warehouse)
    load_table(
        make_ledger_df(spark, (1, 2, 20), (2, 1, 30)),
        "shop_metric",
        warehouse,
        "append",
    )
    assert read_stored_ledger(warehouse) == [(1, 1, 10), (1, 2, 20), (2, 1, 30)]
    assert superseded_data_paths(warehouse) == []

    snapshot_df = warehouse.read("shop_metric")
    warehouse.compact("shop_metric")
    assert read_stored_ledger(warehouse) == [(1, 1, 10), (1, 2, 20), (2, 1, 30)]
    assert len(warehouse.folders("shop_metric")) == 2

    load_table(make_ledger_df(spark, (3, 1, 40)), "shop_metric", warehouse)
    assert read_stored_ledger(warehouse) == [(3, 1, 40)]
    assert snapshot_df.count() == 3
    assert len(superseded_data_paths(warehouse)) == 3


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    load_table(
        make_ledger_df(spark, (1, 1, 10), (2, 1, 20), (2, 2, 30)),
        "shop_metric",
        warehouse,
    )
    first_day_dir, second_day_dir = warehouse.folders("shop_metric")
    with warehouse.load() as load:
        load.upsert("shop_metric", make_ledger_df(spark, (2, 1, 21), (3, 1, 40)))
    assert read_stored_ledger(warehouse) == [
        (1, 1, 10),
        (2, 1, 21),
        (2, 2, 30),
        (3, 1, 40),
    ]
    assert first_day_dir in warehouse.folders("shop_metric")
    assert superseded_data_paths(warehouse) == [
        f"{warehouse.location}/shop_metric/{second_day_dir}"
    ]


def test_superseded_paths_are_safe_to_delete(spark, warehouse, tmp_path):
    load_table(make_ledger_df(spark, (1, 1, 10), (2, 1, 20)), "shop_metric", warehouse)
    with warehouse.load() as load:
        load.upsert("shop_metric", make_ledger_df(spark, (2, 1, 21)))
    for step in range(20):
        with warehouse.load() as load:
            load.record("job", step)

    superseded_paths = set(warehouse.superseded())
    shutil.copytree(
        warehouse.location.removeprefix("file:"),
        tmp_path / "retained",
        ignore=lambda directory, names: [
            name for name in names if f"file:{directory}/{name}" in superseded_paths
        ],
    )
    vacuumed = Warehouse(spark, str(tmp_path / "retained"))
    assert len(list((tmp_path / "retained").glob("_published/load-*"))) == 3
    assert (vacuumed.progress("job"), read_stored_ledger(vacuumed)) == (
        19,
        [(1, 1, 10), (2, 1, 21)],
    )
    assert vacuumed.superseded() == []


def test_interrupted_load_commits_nothing(spark, warehouse):
    load_table(make_ledger_df(spark, (1, 1, 10)), "shop_metric", warehouse)
    with stopped_after(0), warehouse.load() as load:
        load.replace("shop_metric", make_ledger_df(spark, (2, 2, 20)))
        load.replace("shop", table(spark, "shop", {}))
        load.record("job", "done")
    assert read_stored_ledger(warehouse) == [(1, 1, 10)]
    assert warehouse.read("shop").isEmpty()
    assert warehouse.progress("job") is None


def test_concurrent_loads_conflict_only_on_the_same_table(spark, warehouse):
    with warehouse.load() as outer_load:
        outer_load.replace("shop", table(spark, "shop", {}))
        load_table(make_ledger_df(spark, (1, 1, 10)), "shop_metric", warehouse)
    with pytest.raises(ConcurrentLoadError), warehouse.load() as outer_load:
        outer_load.append("shop_metric", make_ledger_df(spark, (2, 1, 20)))
        load_table(
            make_ledger_df(spark, (3, 1, 30)), "shop_metric", warehouse, "append"
        )
    assert read_stored_ledger(warehouse) == [(1, 1, 10), (3, 1, 30)]
    assert warehouse.read("shop").count() == 1


def test_create_warehouse_truncates_only_warehouse_tables(spark, warehouse):
    load_table(make_ledger_df(spark, (1, 1, 99)), "shop_metric", warehouse)
    load_table(make_ledger_df(spark, (1, 1, 10), (2, 1, 20)), "shop_metric", warehouse)
    register_tables(warehouse, "recreated")
    spark.range(3).write.saveAsTable("recreated.bystander")
    assert spark.sql("SELECT sum(pay_gmv) FROM recreated.shop_metric").first()[0] == 30

    create_warehouse(warehouse, "recreated")
    expected_columns = [
        (spec.name, column, position, data_type, column in spec.key, 0)
        for spec in WAREHOUSE_TABLES.values()
        for position, (column, data_type) in enumerate(spec.columns.items(), 1)
    ]
    assert_same_rows(describe_tables(spark, "recreated").collect(), expected_columns)
    assert read_stored_ledger(warehouse) == []
    assert spark.table("recreated.bystander").count() == 3


def test_register_tables_refuses_to_drop_non_warehouse_table(spark, warehouse):
    register_tables(warehouse, "shared")
    register_tables(warehouse, "shared")
    spark.sql("DROP TABLE shared.sku")
    spark.range(3).write.saveAsTable("shared.sku")
    with pytest.raises(ValueError, match="do not belong to .*: sku"):
        register_tables(warehouse, "shared")
    assert spark.table("shared.sku").count() == 3


def test_csv_is_splittable_when_multi_line_is_disabled(
    spark, odd_dir, tmp_path, configure
):
    traffic = read_table(spark, odd_dir, "traffic_daily")
    path = str(tmp_path / "csv")
    export_report_csv(traffic, path)
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    df = scan_table(spark, "traffic_daily", path, "csv", multi_line=False)
    assert df.rdd.getNumPartitions() > len(df.inputFiles())
    assert_same_rows(df.collect(), traffic.collect())


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(tmp_path) for file in files
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        files = [
            Path(file.removeprefix("file:"))
            for df in scoped_dfs
            for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialize(outer_df).count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")
