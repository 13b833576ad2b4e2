"""Tests that each data quality check detects an injected violation and passes valid rows."""

from __future__ import annotations

import pytest

from tests.support import table, collect_as_strings
from voucherbook.quality.audits import order_consistency_audit
from voucherbook.quality.constraints import (
    check_domains,
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from voucherbook.sources.schemas import TRAFFIC_DAILY


def test_primary_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    duplicate_row = {"intake_id": 1, "order_id": 1}
    intake = table(
        spark,
        "order_intake",
        duplicate_row,
        duplicate_row,
        {"order_id": 2},
        {"order_id": 2},
        {"order_id": 3},
        {},
    )
    assert sorted(check_primary_key(intake, ["order_id"]).collect()) == [
        ("1", 2, 1, False),
        ("2", 2, 2, False),
        ("NULL", 1, 1, True),
    ]


def test_primary_key_check_ignores_case_and_trailing_spaces(spark):
    traffic = table(
        spark,
        "traffic_daily",
        {"channel": "live"},
        {"channel": "LIVE "},
        {"channel": " live"},
    )
    assert collect_as_strings(
        check_primary_key(traffic, TRAFFIC_DAILY.key), "key_text"
    ) == ["2025-01-10|1|live|merchant_self"]


def test_foreign_key_check_ignores_null_keys_on_both_sides(spark):
    events = table(
        spark, "voucher_event", {"order_id": 1}, {"order_id": 2}, {"order_id": 2}, {}
    )
    intake = table(spark, "order_intake", {"order_id": 1}, {"order_id": 1}, {})
    assert check_foreign_key(events, intake, "order_id").collect() == [(2, 2)]


def test_not_null_check_accepts_empty_strings(spark):
    intake = table(spark, "order_intake", {"channel": None}, {"channel": ""}, {})
    assert check_not_null(intake, ["channel", "pay_time"]).collect() == [
        ("channel", 3, 1),
        ("pay_time", 3, 0),
    ]


def test_domain_check_validates_string_values_against_declared_types(spark):
    df = spark.sql(
        "VALUES ('Live', '100000000'), ('live', '9.99'), (NULL, 'free') AS t(channel, user_pay)"
    )
    assert sorted(check_domains(df, "voucher_order").collect()) == [
        ("channel", "listed_value", "warning", 1),
        ("channel", "max_length", "error", 0),
        ("user_pay", "fits_type", "error", 2),
    ]


@pytest.mark.parametrize(
    ("fault", "rule"),
    [
        ({"user_pay": 99}, "pay_formula"),
        ({"writeoff_status": 1}, "writeoff_flag"),
        ({"refund_time": "2025-01-11 12:00"}, "refund_flag"),
        ({"refund_status": 1, "refund_time": "2025-01-10 11:59"}, "before_payment"),
        ({"writeoff_gmv": "100.01"}, "above_payment"),
        ({"shop_id": 2}, "foreign_sku"),
        ({"platform_subsidy": 16, "user_pay": 84}, "above_cap"),
        ({"user_id": 7}, "double_submit"),
    ],
)
def test_audit_reports_only_the_violated_rule(spark, fault, rule):
    orders = table(spark, "voucher_order", {"user_id": 7}, fault)
    sku = table(spark, "sku", {"platform_subsidy_cap": 15})
    assert collect_as_strings(
        order_consistency_audit(orders, sku), "order_id", "rule"
    ) == [("2", rule)]
