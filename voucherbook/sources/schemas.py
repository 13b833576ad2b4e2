"""Schemas and column constraints for the five warehouse tables, the five feeds and the subsidy trial."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from voucherbook.functions.money import LEDGER_MONEY_TYPE, PRICE_TYPE
from voucherbook.functions.ratios import STORED_RATE_TYPE

TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, constraints and partitioning.

    Attributes:
        columns: the type of each column, in declared order.
        key: the primary key columns.
        required: the columns that must be non-null for the warehouse to accept a row.
        parents: the referenced tables for each foreign key; the value must exist in at least one.
        day: the date column by which the stored table is partitioned, if any.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    parents: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    day: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns, followed by the partition column if it is not one of them."""
        return {**self.columns, self.day: "date"} if self.day else dict(self.columns)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


SHOP_ATTRIBUTES = {
    "shop_name": "string",
    "district": "string",
    "biz_type": "string",
    "avg_price": PRICE_TYPE,
    "is_chain": "tinyint",
    "has_agreement": "tinyint",
    "agreement_target": LEDGER_MONEY_TYPE,
    "agreement_rebate_rate": STORED_RATE_TYPE,
}
TRAFFIC_COUNTS = ("exposure", "clicks", "detail_views")
LEDGER_AMOUNTS = (
    "pay_gmv",
    "writeoff_gmv",
    "refund_amount",
    "commission",
    "payment_fee",
    "rebate_amount",
    "settlement_amount",
)

SHOP = Table(
    "shop",
    {"shop_id": "bigint", **SHOP_ATTRIBUTES, "created_at": TIMESTAMP},
    key=("shop_id",),
    required=("shop_id", "shop_name", "district", "biz_type"),
)

SKU = Table(
    "sku",
    {
        "sku_id": "bigint",
        "shop_id": "bigint",
        "sku_name": "string",
        "sku_type": "string",
        "category": "string",
        "original_price": PRICE_TYPE,
        "deal_price": PRICE_TYPE,
        "exclusive_flag": "tinyint",
        "lowest_price_flag": "tinyint",
        "is_activity_sku": "tinyint",
        "platform_subsidy_cap": PRICE_TYPE,
        "merchant_discount_rate": STORED_RATE_TYPE,
        "created_at": TIMESTAMP,
    },
    key=("sku_id",),
    required=(
        "sku_id",
        "shop_id",
        "sku_name",
        "category",
        "original_price",
        "deal_price",
    ),
    parents={"shop_id": ("shop",)},
)

VOUCHER_ORDER = Table(
    "voucher_order",
    {
        "order_id": "bigint",
        "shop_id": "bigint",
        "sku_id": "bigint",
        "user_id": "bigint",
        "channel": "string",
        "account_type": "string",
        "creator_level": "tinyint",
        "original_price": PRICE_TYPE,
        "deal_price": PRICE_TYPE,
        "quantity": "int",
        "merchant_discount": PRICE_TYPE,
        "platform_subsidy": PRICE_TYPE,
        "user_pay": PRICE_TYPE,
        "pay_time": TIMESTAMP,
        "writeoff_status": "tinyint",
        "writeoff_time": TIMESTAMP,
        "writeoff_gmv": PRICE_TYPE,
        "refund_status": "tinyint",
        "refund_time": TIMESTAMP,
        "refund_amount": PRICE_TYPE,
        "refund_reason": "string",
        "created_at": TIMESTAMP,
    },
    key=("order_id",),
    required=(
        "order_id",
        "shop_id",
        "sku_id",
        "channel",
        "account_type",
        "original_price",
        "deal_price",
        "quantity",
        "user_pay",
        "pay_time",
    ),
    parents={"shop_id": ("shop",), "sku_id": ("sku",)},
    day="pay_date",
)

TRAFFIC_DAILY = Table(
    "traffic_daily",
    {
        "stat_date": "date",
        "shop_id": "bigint",
        "channel": "string",
        "account_type": "string",
        "creator_level": "tinyint",
        **dict.fromkeys(TRAFFIC_COUNTS, "bigint"),
        "created_at": TIMESTAMP,
    },
    key=("stat_date", "shop_id", "channel", "account_type"),
    required=("stat_date", "shop_id", "channel", "account_type"),
    parents={"shop_id": ("shop",)},
    day="stat_date",
)

SHOP_METRIC = Table(
    "shop_metric",
    {
        "stat_date": "date",
        "shop_id": "bigint",
        **dict.fromkeys(LEDGER_AMOUNTS, LEDGER_MONEY_TYPE),
        "writeoff_rate": STORED_RATE_TYPE,
        "refund_rate": STORED_RATE_TYPE,
        "created_at": TIMESTAMP,
    },
    key=("stat_date", "shop_id"),
    required=("stat_date", "shop_id"),
    parents={"shop_id": ("shop",)},
    day="stat_date",
)

# Feeds have at-least-once delivery: rows with the same key are exact duplicates.

ORDER_INTAKE = Table(
    "order_intake",
    {
        "intake_id": "bigint",
        "order_id": "bigint",
        "shop_id": "bigint",
        "sku_id": "bigint",
        "user_id": "bigint",
        "channel": "string",
        "account_type": "string",
        "creator_level": "tinyint",
        "quantity": "int",
        "offered_subsidy": PRICE_TYPE,
        "pay_time": TIMESTAMP,
        "received_at": TIMESTAMP,
    },
    key=("intake_id",),
    required=("order_id", "shop_id", "sku_id", "channel", "account_type", "pay_time"),
    parents={"shop_id": ("shop",), "sku_id": ("sku",)},
)

VOUCHER_EVENT = Table(
    "voucher_event",
    {
        "event_id": "bigint",
        "order_id": "bigint",
        "shop_id": "bigint",
        "event_type": "string",
        "event_time": TIMESTAMP,
        "refund_reason": "string",
        "received_at": TIMESTAMP,
    },
    key=("event_id",),
    required=("order_id", "event_type", "event_time"),
    parents={"shop_id": ("shop",), "order_id": ("voucher_order", "order_intake")},
)

TRAFFIC_FEED = Table(
    "traffic_feed",
    {"feed_id": "bigint", "payload": "string", "received_at": TIMESTAMP},
    key=("feed_id",),
)

SKU_UPLOAD = Table(
    "sku_upload",
    {"upload_id": "bigint", "csv_line": "string", "received_at": TIMESTAMP},
    key=("upload_id",),
)

SHOP_UPDATE = Table(
    "shop_update",
    {
        "update_id": "bigint",
        "shop_id": "bigint",
        **SHOP_ATTRIBUTES,
        "effective_at": TIMESTAMP,
        "received_at": TIMESTAMP,
    },
    key=("update_id",),
    required=("shop_id", "shop_name", "district", "biz_type", "effective_at"),
)

SUBSIDY_TRIAL = Table(
    "subsidy_trial",
    {
        **dict.fromkeys(("offer_id", "shop_id", "sku_id", "user_id"), "bigint"),
        "channel": "string",
        "arm": "string",
        "offered_subsidy": PRICE_TYPE,
        "offered_at": TIMESTAMP,
        "pay_status": "tinyint",
        **dict.fromkeys(
            ("platform_subsidy", "user_pay", "writeoff_gmv", "refund_amount"),
            PRICE_TYPE,
        ),
    },
    key=("offer_id",),
)

# In dependency order: parent tables come before the tables that reference them.
WAREHOUSE_TABLES = {
    table.name: table
    for table in (SHOP, SKU, VOUCHER_ORDER, TRAFFIC_DAILY, SHOP_METRIC)
}
FEEDS = {
    table.name: table
    for table in (ORDER_INTAKE, VOUCHER_EVENT, TRAFFIC_FEED, SKU_UPLOAD, SHOP_UPDATE)
}
TABLES = WAREHOUSE_TABLES | FEEDS | {SUBSIDY_TRIAL.name: SUBSIDY_TRIAL}

# A column has the same meaning in every table, so the rules below are keyed by column name.

FLAG_COLUMNS = (
    "is_chain",
    "has_agreement",
    "exclusive_flag",
    "lowest_price_flag",
    "is_activity_sku",
    "writeoff_status",
    "refund_status",
)

# Default values for columns that are missing from the source schema.
DEFAULTS = {
    **dict.fromkeys((*FLAG_COLUMNS, *TRAFFIC_COUNTS, *LEDGER_AMOUNTS), 0),
    **dict.fromkeys(
        ("merchant_discount", "platform_subsidy", "writeoff_rate", "refund_rate"), 0
    ),
    "quantity": 1,
}

# Maps a declared column name to the alias that sources may use for it.
ALIASES = {"stat_date": "date"}

MAX_LENGTH = {
    "shop_name": 255,
    "district": 50,
    "biz_type": 100,
    "sku_name": 255,
    "sku_type": 50,
    "category": 100,
    "channel": 20,
    "account_type": 30,
    "refund_reason": 255,
}

ALLOWED_VALUES = {
    "channel": ("search", "short_video", "live"),
    "account_type": ("koc_creator", "agency_official", "merchant_self"),
    **dict.fromkeys(FLAG_COLUMNS, (0, 1)),
}

CREATOR_LEVEL_RANGE = (1, 8)
