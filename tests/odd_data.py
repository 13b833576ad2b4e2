"""Small test tables built to exercise edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists so that ties, zero sums and exact rounding midpoints are common.
The date range includes the spring daylight saving time (DST) gap in the test session's time zone.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

START = datetime(2024, 12, 28)
DAYS = 76
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

CHANNELS = ["search"] * 5 + [
    "live",
    "live",
    "short_video",
    "LIVE",
    "Search  ",
    " live",
    "",
    "a|b",
]
ACCOUNTS = [
    "koc_creator",
    "koc_creator",
    "merchant_self",
    "KOC_Creator ",
    "agency_official",
]
FLAGS = [0, 0, 1, 1, 1, 2, None]
AMOUNTS = ["100.00"] * 4 + [
    "0.00",
    "0.01",
    "0.20",
    "19.99",
    "101.00",
    "-100.00",
    "333.33",
]
NAMES = [
    "Plain",
    "",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "# no comment",
    "青柚 小灶 🍜",
    "null",
    "tab\there",
    "x" * 255,
]
REASONS = [
    None,
    "",
    "   ",
    "Too  late ",
    "too late",
    "TOO\tLATE",
    "café",
    "cafe",
    "unknown",
    "🍜" * 255,
]

PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "upstream timed out",
    '{"date":"2025-01-02","shop_id":1,"channel":"live"',
    '[{"date":"2025-01-02","shop_id":1,"channel":"live","account_type":"a"}]',
    '{"date":"2025-01-02","shop_id":1,"channel":"live","account_type":"a"} trailing',
    '{"date":"2025-01-02","shop_id":1,"channel":"live","account_type":"a"},{}',
    "{'date':'2025-01-02','shop_id':1,'channel':'live','account_type':'a'}",
    ' {"date":"2025-01-02","shop_id":1,"channel":"l\\u0069ve","account_type":"a"}\n',
    '{"date":"2025-01-02","stat_date":null,"shop_id":1,"channel":"live","account_type":"a"}',
    '{"date":"nonsense","stat_date":"2025-01-03","shop_id":1,"channel":"live","account_type":"a"}',
    '{"date":"2025-01-02","SHOP_ID":1,"channel":"live","account_type":"a"}',
    '{"date":"2025-01-04","shop_id":1,"channel":"live","account_type":"a","_damaged":"no","x":{"clicks":9}}',
    "{}",
]
JSON_COUNTS = [5, 50, 500, 0, -1, "12", "007", None] * 4 + [
    1.0,
    "1.5",
    "+3",
    " 3",
    "3\n",
    "",
    "٣",
    True,
    [1],
    2**63,
]
JSON_DATES = [
    "2025-02-30",
    "2025-1-2",
    "01/02/2025",
    "2025-01-02 ",
    "0000-01-01",
    20250102,
    None,
]

CSV_LINES = [
    None,
    "",
    ",,,,,,,,,",
    "1,1,too few",
    "1,1,a,b,1,1,0,0,0,0.1,one too many",
    '1,1,"never closed,b,1,1,0,0,0,0.1',
    '1,1,a,b,1,1,0,0,0,"0.1',
    '1,1,"closed"early,b,1,1,0,0,0,0.1',
    "sku_id,shop_id,sku_name,category,original_price,deal_price,a,b,c,d",
    '"sku_id",,,,,,,,,',
]
CSV_NAMES = [
    "set",
    " set ",
    '"a, b"',
    '"say ""hi"""',
    '""""',
    "back\\slash\\",
    '"two\nlines"',
    "#1",
    '5" pie',
    '""',
]
CSV_PRICES = ["10", "10.005", "-10.005", '"12.50"', "99999999.994"] * 4 + [
    "99999999.995",
    "1.",
    ".5",
    "1e2",
    "５８",
    "",
]


class EdgeCaseDataGenerator:
    """Generate rows for each table from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, probability: float = 0.9):
        return value if self.random.random() < probability else None

    def moment(self) -> datetime:
        if self.random.random() < 0.03:
            return DST_GAP_TIMESTAMP + timedelta(
                minutes=self.pick([-60, -30, 0, 30, 60])
            )
        # Oversample the last day so that channels have more than ten shops on that day.
        day = DAYS - 1 if self.random.random() < 0.1 else self.random.randrange(DAYS)
        minutes = self.pick([0, 600, 630, 660, 690, 1439])
        return START + timedelta(
            days=day, minutes=minutes, microseconds=self.pick([0, 0, 0, 1])
        )

    def after(self, timestamp: datetime) -> datetime:
        hours = self.pick([-50, -1, 0, 0, 1, 24, 24 * 7, 24 * 8, 360, 361, 24 * 40])
        return timestamp + timedelta(
            hours=hours, microseconds=self.pick([0, 0, 999_999])
        )

    def shop_attributes(self) -> dict:
        return {
            "shop_name": self.pick(NAMES),
            "district": self.pick(["north", "North ", "NORTH", "south", "雾棠区"]),
            "biz_type": self.pick(["noodles", "Noodles", "Crêperie", "CRÊPERIE"]),
            "avg_price": self.maybe(self.pick(AMOUNTS)),
            "is_chain": self.pick(FLAGS),
            "has_agreement": self.pick(FLAGS),
            "agreement_target": self.pick([None, 0, -50, 200, 200, 700, 1500, 10**9]),
            "agreement_rebate_rate": self.pick([None, "0.1000", "0.3333", "0.3333"]),
        }

    def shops(self) -> list[dict]:
        return [
            self.shop_attributes() | {"shop_name": NAMES[index % len(NAMES)]}
            for index in range(28)
        ]

    def skus(self) -> list[dict]:
        return [
            {
                "shop_id": self.random.randint(1, 31),
                "sku_type": self.maybe("pair set"),
                "original_price": self.pick(["0.05", "149.95", "150.00", "-0.05"]),
                "deal_price": self.pick(
                    ["0.00", "0.05", "19.99", "20.00", "50.00", "100.00", "99999999.99"]
                ),
                "is_activity_sku": self.pick(FLAGS),
                "platform_subsidy_cap": self.pick([None, 0, 15, 15, 500, -2]),
                "merchant_discount_rate": self.pick(
                    [None, 0, "0.1000", "0.2500", "1.5000", "-0.1000"]
                ),
            }
            for _ in range(40)
        ]

    def purchase(self) -> dict:
        return {
            "shop_id": self.pick(
                [1, self.random.randint(3, 30), self.random.randint(3, 30)]
            ),
            "sku_id": self.pick(
                [1, self.random.randint(1, 42), self.random.randint(1, 42)]
            ),
            "user_id": self.maybe(
                self.pick([1, self.random.randint(1, 12), self.random.randint(1, 300)])
            ),
            "channel": self.pick(CHANNELS),
            "account_type": self.pick(ACCOUNTS),
            "creator_level": self.pick([None, 0, 1, 8, 9]),
            "quantity": self.pick([1, 1, 1, 1, 2, 3, 0, -1, 2_000_000_000]),
            "pay_time": self.moment(),
        }

    def order(self) -> dict:
        row = self.purchase()
        return row | {
            "original_price": self.pick(["150.00", "0.05", "-10.00"]),
            "quantity": self.pick([1, 1, 1, 2, 0, -1]),
            "merchant_discount": self.pick([None, 0, 0, 10]),
            "platform_subsidy": self.pick([None, 0, 0, 4, 20, -1]),
            "user_pay": self.pick(AMOUNTS),
            "writeoff_status": self.pick(FLAGS),
            "writeoff_time": self.maybe(self.after(row["pay_time"]), 0.6),
            "writeoff_gmv": (
                None if row["shop_id"] == 3 else self.maybe(self.pick(AMOUNTS), 0.8)
            ),
            "refund_status": self.pick(FLAGS),
            "refund_time": self.maybe(self.after(row["pay_time"]), 0.4),
            "refund_amount": self.maybe(self.pick(AMOUNTS), 0.7),
            "refund_reason": self.pick(REASONS),
            "created_at": self.maybe(self.after(row["pay_time"])),
        }

    def cell(self) -> dict:
        return {
            # Traffic data ends two days before the order data.
            "stat_date": min(self.moment(), START + timedelta(days=DAYS - 3)).date(),
            "shop_id": self.pick([1, 1, self.random.randint(1, 31)]),
            "channel": self.pick(CHANNELS),
            "account_type": self.pick(ACCOUNTS),
        }

    def traffic(self) -> list[dict]:
        unique_keys = {
            tuple(key.values()): key for key in (self.cell() for _ in range(700))
        }
        return [
            key
            | {"creator_level": self.pick([None, 0, 1, 8, 9])}
            | {
                name: self.pick([None, 0, -1, 3, 80, 1000])
                for name in ("exposure", "clicks", "detail_views")
            }
            for key in unique_keys.values()
        ]

    def intake(self) -> dict:
        row = self.purchase() | {
            "order_id": self.pick([self.random.randint(1150, 1400), 1300])
        }
        row["channel"] = self.pick([*CHANNELS, "x" * 20, "x" * 20 + " "])
        row["offered_subsidy"] = self.pick([0, 4, -3, "99999999.99"])
        return {name: self.maybe(value, 0.97) for name, value in row.items()}

    def event(self, payments: list[dict]) -> dict:
        payment = self.pick(payments)
        row = {
            "order_id": self.pick(
                [payment["order_id"], self.random.randint(1, 150), 9999]
            ),
            "shop_id": self.pick([1, 1, 1, 2, 99]),
            "event_type": self.pick(
                ["writeoff", "refund"] * 4 + ["Refund", "reminder", "null"]
            ),
            "event_time": self.after(payment["pay_time"] or START),
            "refund_reason": self.pick([*REASONS, "🍜" * 300]),
        }
        return {name: self.maybe(value, 0.95) for name, value in row.items()}

    def payload(self) -> str:
        key_fields = self.cell()
        day = self.pick([str(key_fields.pop("stat_date"))] * 40 + JSON_DATES)
        optional_fields = {
            name: self.pick(JSON_COUNTS)
            for name in ("creator_level", "exposure", "clicks", "detail_views")
        }
        key_fields["channel"] = self.pick([*CHANNELS, "X" * 20 + "  ", "x" * 21, None])
        included_fields = {
            name: value
            for name, value in optional_fields.items()
            if self.random.random() < 0.6
        }
        return json.dumps(
            {self.pick(["date", "stat_date"]): day} | key_fields | included_fields
        )

    def csv_line(self) -> str:
        fields = [
            self.random.randint(30, 50),
            self.random.randint(1, 31),
            self.pick([*CSV_NAMES, "🍜" * 255, "x" * 256]),
            "noodles",
            self.pick(CSV_PRICES),
            self.pick(CSV_PRICES),
            *[self.pick([0, 1, 2, ""] * 8 + [128, "yes", "1.0"]) for _ in range(3)],
            self.pick(["0.1", "0.12345", "", "9.99994", "9.99995"]),
        ]
        return ",".join(map(str, fields))

    def update(self) -> dict:
        row = self.shop_attributes() | {
            "shop_id": self.pick([1, self.random.randint(1, 33)])
        }
        row["shop_name"] = self.pick([*NAMES, "x" * 256])
        return {
            name: self.maybe(value, 0.95)
            for name, value in (row | {"effective_at": self.moment()}).items()
        }

    def offer(self) -> dict:
        outcome_columns = ("platform_subsidy", "writeoff_gmv", "refund_amount")
        amounts = {name: self.maybe(self.pick(AMOUNTS)) for name in outcome_columns}
        arm = self.pick(["control", "half", "full"] * 3 + [None, "", "FULL"])
        return amounts | {
            "shop_id": self.maybe(self.random.randint(1, 33)),
            "arm": arm,
            "pay_status": self.pick(FLAGS),
        }

    def feed(self, id_column: str, messages: list[dict]) -> list[dict]:
        """Assign sequential IDs, then simulate duplicate and out-of-order delivery."""
        messages_with_ids = [
            message | {id_column: message_id}
            for message_id, message in enumerate(messages, 1)
        ]
        delivered = messages_with_ids + self.random.choices(
            messages_with_ids, k=len(messages_with_ids) // 4
        )
        self.random.shuffle(delivered)
        return delivered


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, keyed by table name."""
    generator = EdgeCaseDataGenerator(seed)
    payments = [generator.intake() for _ in range(300)]
    payloads = [*PAYLOADS, *[generator.payload() for _ in range(400)]]
    lines = [*CSV_LINES, *[generator.csv_line() for _ in range(300)]]
    return {
        "shop": generator.shops(),
        "sku": generator.skus(),
        "voucher_order": [
            generator.order() | {"order_id": order_id} for order_id in range(1, 1201)
        ],
        "traffic_daily": generator.traffic(),
        "order_intake": generator.feed("intake_id", payments),
        "voucher_event": generator.feed(
            "event_id", [generator.event(payments) for _ in range(600)]
        ),
        "traffic_feed": generator.feed(
            "feed_id", [{"payload": payload} for payload in payloads]
        ),
        "sku_upload": generator.feed(
            "upload_id", [{"csv_line": line} for line in lines]
        ),
        "shop_update": generator.feed(
            "update_id", [generator.update() for _ in range(200)]
        ),
        "subsidy_trial": generator.feed(
            "offer_id", [generator.offer() for _ in range(60)]
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables to a data directory and return its path."""
    return write_tables(output_dir, **generate_edge_case_tables(seed))
