"""Tests for physical plan properties that result checks on small datasets cannot detect."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    count_spark_jobs,
    sample_dir,
    measure_shuffle_bytes,
    collect_as_strings,
)
from tests.support import table as table_of
from voucherbook.catalog import all_queries
from voucherbook.ingest.intake import validate_intake
from voucherbook.operators.lookup import lookup
from voucherbook.operators.periods import recent_orders
from voucherbook.operators.sieve import split_by_key_membership
from voucherbook.plans.orders import merge_notices
from voucherbook.plans.publishing import STANDARD_REPORTS
from voucherbook.plans.upserts import upsert_traffic
from voucherbook.pricing.prices import price_orders
from voucherbook.quality.audits import order_audit_sample, order_consistency_audit
from voucherbook.quality.constraints import check_foreign_key
from voucherbook.reports import queries as reports
from voucherbook.sources.conform import conform_table
from voucherbook.sources.tables import load_table, read_table, read_tables
from voucherbook.streaming.vouchers import match_redemptions


def get_final_plan(df) -> str:
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_standard_report_avoids_python_udfs_and_nested_loop_joins(spark, odd_dir, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_executed_plan(all_queries()[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [("shop_fulfillment_quadrant", 24), ("channel_shop_gmv_contribution", 13)],
)
def test_ranking_report_sorts_once(spark, name, most):
    assert (
        count_spark_jobs(
            spark, lambda: all_queries()[name](spark, sample_dir("sf0.01")).collect()
        )
        <= most
    )


def test_report_prunes_unused_columns(spark, odd_dir):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(reports.channel_aov(spark, odd_dir))
    )
    assert re.findall(r"(\w+):", schema) == [
        "channel",
        "user_pay",
        "pay_time",
        "writeoff_status",
        "writeoff_gmv",
    ]


def test_trailing_period_filter_is_pushed_down(spark, warehouse, odd_dir):
    source_df = read_table(spark, odd_dir, "voucher_order")
    stored_df = load_table(source_df, "voucher_order", warehouse)
    assert "GreaterThanOrEqual(pay_time" in get_executed_plan(recent_orders(source_df))
    assert re.search(
        r"PartitionFilters: \[[^]]*pay_date#\d+ >=",
        get_executed_plan(recent_orders(stored_df)),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    sample_df = order_audit_sample(read_table(spark, odd_dir, "voucher_order"))
    for df in (reports.channel_top_n_share(spark, odd_dir), sample_df):
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(df))


def test_foreign_key_check_aggregates_before_join(spark, odd_dir):
    plan = get_final_plan(
        check_foreign_key(
            *read_tables(spark, odd_dir, "voucher_order", "shop"), "shop_id"
        )
    )
    assert plan.index("Join") < plan.index("partial_count")


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_join_without_skew_from_hot_or_null_keys(
    spark, no_broadcasts, how
):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 9000, 7).selectExpr("int(id) AS key", "-id AS value")
    salted_df = lookup(df, lookup_df, ["key"], spread_by=["id"], how=how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert_same_rows(salted_df.collect(), unsalted_df.collect())
    assert (
        largest_partition_share(salted_df)
        < 0.12
        < 0.33
        < largest_partition_share(unsalted_df)
    )


def test_hot_sku_does_not_skew_partitions_without_broadcast(spark, no_broadcasts):
    orders, sku = read_tables(spark, sample_dir("sf0.01"), "voucher_order", "sku")
    skewed_sku_id = F.when(F.col("order_id") % 2 == 0, sku.first().sku_id).otherwise(
        F.col("sku_id")
    )
    skewed_orders = orders.withColumns(
        {"sku_id": skewed_sku_id, "offered_subsidy": F.lit(1)}
    )
    for job in (price_orders, order_consistency_audit):
        assert largest_partition_share(job(skewed_orders, sku)) < 0.15


@pytest.mark.parametrize("hot_feeds", [("paid",), ("redeemed",), ("paid", "redeemed")])
def test_redemption_matching_handles_skew_in_either_feed(
    spark, no_broadcasts, hot_feeds
):
    def make_feed(feed_type: str, id_col: str, time_col: str):
        order_id_expr = "if(id % 3 = 0, 0, id)" if feed_type in hot_feeds else "id"
        time_expr = f"timestamp_ntz '2025-01-10 12:00' + make_dt_interval({int(feed_type == 'redeemed')}) AS {time_col}"
        return spark.range(1800).selectExpr(
            f"id AS {id_col}", f"{order_id_expr} AS order_id", time_expr
        )

    matches = match_redemptions(
        make_feed("paid", "intake_id", "pay_time"),
        make_feed("redeemed", "event_id", "event_time"),
        360,
    )
    assert matches.distinct().count() == matches.count() == 1200 + 600 ** len(hot_feeds)
    assert largest_partition_share(matches) < 0.15


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["large", "small"])
def test_key_membership_split_has_no_false_negatives_and_few_false_positives(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.range(9000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 9000, 9).selectExpr("int(nullif(id, 0)) AS key")
    candidates, unmatched = (
        split_df.collect() for split_df in split_by_key_membership(df, keys_df, ["key"])
    )
    assert_same_rows(candidates + unmatched, df.collect())
    assert set(keys_df.collect()) <= set(candidates) and len(candidates) < 1200


def generate_orders(spark, count: int):
    pay_time_expr = (
        "timestamp_ntz '2025-01-10 12:00' + make_dt_interval(int(id % 2)) AS pay_time"
    )
    columns = [
        "id AS order_id",
        "id div 2 AS shop_id",
        "xxhash64(id) AS user_id",
        "id % 997 AS user_pay",
        pay_time_expr,
    ]
    return conform_table(
        spark.range(count, numPartitions=2).selectExpr(*columns), "voucher_order"
    )


def measure_single_shuffle_bytes(df) -> int:
    return measure_shuffle_bytes(
        df.sparkSession, df.repartition(8).write.format("noop").mode("append").save
    )


def test_event_merge_does_not_shuffle_unaffected_orders(
    spark, warehouse, no_broadcasts
):
    stored_df = load_table(generate_orders(spark, 50_000), "voucher_order", warehouse)
    refund_exprs = [
        "id AS event_id",
        "id AS order_id",
        "'refund' AS event_type",
        "timestamp_ntz '2025-02-01' AS event_time",
    ]
    events = conform_table(
        spark.range(0, 60_000, 501).selectExpr(*refund_exprs), "voucher_event"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: merge_notices(warehouse, events))
        < measure_single_shuffle_bytes(stored_df) / 4
    )
    counts_df = (
        warehouse.read("voucher_order")
        .groupBy("changed")
        .agg(F.count("*"), F.count("refund_time"))
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (False, 49_900, 0),
        (True, 100, 100),
    ]
    assert warehouse.read("voucher_event_waiting").count() == 20


@pytest.mark.parametrize(("count", "files"), [(50_000, 4), (500, 2)])
def test_copy_repartitions_by_date_only_to_avoid_small_files(
    spark, warehouse, configure, count, files
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with warehouse.load() as load:
        stored_df = load.copy("voucher_order", generate_orders(spark, count))
    assert (stored_df.count(), len(stored_df.inputFiles())) == (count, files)


def test_traffic_upsert_does_not_shuffle_unaffected_rows(
    spark, warehouse, no_broadcasts
):
    dimensions = {
        "stat_date": "2025-01-10",
        "channel": "search",
        "account_type": "merchant_self",
    }
    traffic = spark.range(50_000).selectExpr(
        "id AS shop_id",
        "1 AS exposure",
        *[f"'{dimensions[key]}' {key}" for key in dimensions],
    )
    stored_df = load_table(traffic, "traffic_daily", warehouse)
    load_table(table_of(spark, "shop", {"shop_id": 7}), "shop", warehouse)
    feed = table_of(
        spark,
        "traffic_feed",
        {"payload": json.dumps(dimensions | {"shop_id": 7, "exposure": 10})},
    )
    assert (
        measure_shuffle_bytes(spark, lambda: upsert_traffic(warehouse, feed))
        < measure_single_shuffle_bytes(stored_df) / 4
    )
    assert tuple(
        warehouse.read("traffic_daily").agg(F.count("*"), F.sum("exposure")).first()
    ) == (50_000, 50_009)


def test_intake_validation_does_not_shuffle_stored_ids(spark, no_broadcasts):
    stored_ids = spark.range(200_000).toDF("order_id")
    intake = table_of(
        spark, "order_intake", *[{"order_id": order_id} for order_id in (5, -1, -1, -2)]
    )
    shop = table_of(spark, "shop", {})
    sku = table_of(spark, "sku", {})
    verdicts = []

    def run_validation() -> None:
        verdicts.extend(
            collect_as_strings(
                validate_intake(intake, stored_ids, shop, sku).orderBy("intake_id"),
                "verdict",
            )
        )

    assert (
        measure_shuffle_bytes(spark, run_validation)
        < measure_single_shuffle_bytes(stored_ids) / 4
    )
    assert verdicts == ["already_stored", "accepted", "repeated_order", "accepted"]
