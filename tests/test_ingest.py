"""Tests for feed parsing and ordering. The malformed messages used here are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

from tests.support import table, collect_as_strings
from voucherbook.ingest.intake import validate_intake
from voucherbook.ingest.notices import apply_notices, get_earliest_notices
from voucherbook.ingest.shop_terms import gmv_by_terms_at_payment, shop_terms_history
from voucherbook.ingest.text_feeds import conform_traffic_feed, read_sku_upload

TRAFFIC_RECORD = {
    "date": "2025-01-02",
    "shop_id": 1,
    "channel": "LIVE ",
    "account_type": "a",
}


def parse_traffic_payloads(spark, payloads):
    feed = table(spark, "traffic_feed", *[{"payload": payload} for payload in payloads])
    return conform_traffic_feed(feed).orderBy("feed_id")


def parse_upload_lines(spark, lines):
    return read_sku_upload(
        table(spark, "sku_upload", *[{"csv_line": line} for line in lines])
    ).orderBy("upload_id")


def test_missing_count_defaults_to_zero_and_explicit_null_is_preserved(spark):
    parsed_df = parse_traffic_payloads(
        spark,
        [
            json.dumps(
                TRAFFIC_RECORD
                | {"clicks": None, "detail_views": "7", "trace": {"exposure": 9}}
            )
        ],
    )
    assert collect_as_strings(
        parsed_df,
        "stat_date",
        "channel",
        "creator_level",
        "exposure",
        "clicks",
        "detail_views",
    ) == [("2025-01-02", "live", None, "0", None, "7")]


def test_traffic_message_gets_first_matching_status(spark):
    cases = {
        json.dumps(TRAFFIC_RECORD)[:-1]: "malformed",
        json.dumps(TRAFFIC_RECORD) + " and more": "malformed",
        json.dumps([TRAFFIC_RECORD]): "malformed",
        json.dumps(TRAFFIC_RECORD | {"stat_date": None}): "missing_value",
        json.dumps(
            TRAFFIC_RECORD | {"shop_id": None, "clicks": "many"}
        ): "missing_value",
        json.dumps(TRAFFIC_RECORD | {"date": "2025-02-30"}): "bad_value",
        json.dumps(TRAFFIC_RECORD | {"clicks": 1.0}): "bad_value",
        json.dumps(TRAFFIC_RECORD | {"creator_level": 128}): "bad_value",
        json.dumps(
            TRAFFIC_RECORD | {"exposure": -(2**63), "note": "x" * 100_000}
        ): "ok",
    }
    assert collect_as_strings(parse_traffic_payloads(spark, cases), "status") == list(
        cases.values()
    )


def test_upload_line_gets_first_matching_status(spark):
    cases = {
        "1,2,three": "malformed",
        '1,2,"open,c,1,1,,,,': "malformed",
        "sku_id,,,,,,,,,": "header",
        '1,2,"",c,word,1,,,,': "missing_value",
        "1,2,n,c,５８,1,,,,": "bad_value",
        "1,2,n,c, 1,1,,,,": "bad_value",
        "1,2,n,c,99999999.995,1,,,,": "bad_value",
        '1,2,"' + 'a""' * 50_000 + '",c,1,1,,,,': "bad_value",
        "1,2,n,c,99999999.994,-0.005,,,,": "ok",
    }
    parsed_df = parse_upload_lines(spark, cases)
    assert collect_as_strings(parsed_df, "status") == list(cases.values())
    assert collect_as_strings(
        parsed_df.filter("sku_id IS NOT NULL"), "original_price", "deal_price"
    ) == [("99999999.99", "-0.01")]


def test_sku_names_round_trip_through_csv(spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("a ,\"\\\n\r\t#'店🍜\uffff\x00", k=rng.randint(1, 6)))
        for _ in range(1000)
    ]

    def to_csv_line(name: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([1, 2, name, "c", 1, 1, 0, 0, 0, ""])
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        collect_as_strings(
            parse_upload_lines(spark, map(to_csv_line, names)), "sku_name"
        )
        == names
    )


def test_upload_lines_parse_independently_of_row_order(spark):
    names = ["a\uffffb", "plain", "\uffff", "nul\x00", "last"]
    for ordered_names in (names, names[::-1]):
        parsed_df = parse_upload_lines(
            spark, [f"1,1,{name},c,10,9,1,0,1,0.1" for name in ordered_names]
        )
        assert collect_as_strings(parsed_df, "status", "sku_name") == [
            ("ok", name) for name in ordered_names
        ]


def test_invalid_message_does_not_block_later_message_for_same_order(spark):
    messages = [
        {"order_id": 5, "quantity": 0},
        {"order_id": 5},
        {"order_id": 5},
        {"order_id": 1},
    ]
    intake = table(spark, "order_intake", *messages, {"intake_id": 2, "order_id": 5})
    validated_df = validate_intake(
        intake, *[table(spark, name, {}) for name in ("voucher_order", "shop", "sku")]
    )
    assert collect_as_strings(
        validated_df.orderBy("intake_id"), "verdict", "copies"
    ) == [
        ("unpriceable", "1"),
        ("accepted", "2"),
        ("repeated_order", "1"),
        ("already_stored", "1"),
    ]


def test_earliest_notice_applies_only_when_outcome_timestamp_is_null(spark):
    orders = table(
        spark,
        "voucher_order",
        {"writeoff_time": "2025-01-20 10:00", "refund_reason": "stale"},
    )
    notice = {"order_id": 1, "event_type": "refund", "event_time": "2025-01-12 10:00"}
    events = [
        notice,
        notice | {"refund_reason": "tied"},
        notice | {"event_type": "writeoff"},
    ]
    merged_df = apply_notices(
        orders, get_earliest_notices(table(spark, "voucher_event", *events))
    )
    assert collect_as_strings(
        merged_df,
        "writeoff_time",
        "writeoff_gmv",
        "refund_amount",
        "refund_reason",
        "applied",
    ) == [("2025-01-20 10:00:00", None, "100.00", None, "true")]


def test_shop_terms_apply_from_effective_timestamp_inclusive(spark):
    shop = table(spark, "shop", {"has_agreement": 0})
    changes = [("10:00", 0), ("10:00", 1), ("11:00", 1), ("12:00", None)]
    versions = [
        {"effective_at": f"2025-01-10 {time}", "has_agreement": flag}
        for time, flag in changes
    ]
    updates = table(spark, "shop_update", *versions)
    assert collect_as_strings(
        shop_terms_history(shop, updates).orderBy("version_no"),
        "valid_to",
        "has_agreement",
    ) == [
        ("2025-01-10 10:00:00", "0"),
        ("2025-01-10 12:00:00", "1"),
        (None, None),
    ]

    payments = {"09:59": 1, "10:00": 10, "11:59": 100, "12:00": 1000}
    orders = [
        {"pay_time": f"2025-01-10 {time}", "user_pay": amount}
        for time, amount in payments.items()
    ]
    gmv_df = gmv_by_terms_at_payment(
        table(spark, "voucher_order", *orders, {"shop_id": 2}), shop, updates
    )
    assert dict(collect_as_strings(gmv_df, "terms", "pay_gmv")) == {
        "none": "1001.00",
        "agreement": "110.00",
        "unknown": "100.00",
    }
