"""Upsert the shop, catalogue and traffic feeds into their tables.

Each merged row stores the version of the message that last wrote it, and whether it was ``inserted``
or ``updated``. Only a newer message overwrites the row, so feeds may be replayed or arrive out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded
from voucherbook.ingest.quarantine import write_to_quarantine
from voucherbook.ingest.text_feeds import (
    STATUS_OK,
    TRAFFIC_FIELDS,
    UPLOAD_FIELDS,
    conform_traffic_feed,
    read_sku_upload,
    reject_unknown_shops,
)
from voucherbook.operators.keyed import latest_per_key
from voucherbook.operators.sieve import split_by_key_membership
from voucherbook.pricing.prices import standard_subsidy_cap
from voucherbook.quality.constraints import any_null, any_too_long
from voucherbook.sources.conform import with_missing_columns
from voucherbook.sources.schemas import (
    SHOP,
    SHOP_UPDATE,
    SKU,
    SKU_UPLOAD,
    TRAFFIC_DAILY,
    TRAFFIC_FEED,
    Table,
)
from voucherbook.sources.scratch import materialize
from voucherbook.sources.warehouse import (
    Load,
    Warehouse,
    collect_distinct_dates,
    warehouse_job,
)


def _merge_messages(
    load: Load, table: Table, messages: DataFrame, version_cols: Sequence[str]
) -> None:
    """Upsert the latest message for each key, updating stored rows only if the message is newer.

    String keys match ignoring case and trailing spaces; stored rows keep their original key values.
    """
    dtypes = dict(messages.dtypes)
    latest = materialize(latest_per_key(messages, table.key, version_cols))
    stored = with_missing_columns(
        load.warehouse.read(table.name), {name: dtypes[name] for name in version_cols}
    )
    if table.day:
        stored = stored.filter(
            F.col(table.day).isin(collect_distinct_dates(latest, table.day))
        )
    join_keys = [
        folded(name) if dtypes[name] == "string" else name for name in table.key
    ]
    old_row = F.col("_old")

    is_newer = F.struct(*version_cols) > F.struct(
        *[old_row[name].alias(name) for name in version_cols]
    )
    merged_cols = {name: old_row[name] for name in table.columns if name not in dtypes}
    merged_cols |= {name: F.coalesce(old_row[name], name) for name in table.key}
    merged_cols["created_at"] = F.when(old_row.isNull(), F.localtimestamp()).otherwise(
        old_row["created_at"]
    )
    merged_cols["action"] = F.when(old_row.isNull(), "inserted").otherwise("updated")
    matched, _ = split_by_key_membership(
        stored.select(*join_keys, F.struct("*").alias("_old")), latest, table.key
    )
    changes = (
        latest.join(matched, list(table.key), "left")
        .filter(is_newer)
        .withColumns(merged_cols)
        .drop("_old")
    )
    load.upsert(table.name, changes)


def _quarantine_invalid_messages(
    load: Load, feed: Table, validated: DataFrame, shop_must_exist: bool
) -> DataFrame:
    """Quarantine messages whose status is not ``ok`` and return the valid ones."""
    messages = materialize(validated)
    if shop_must_exist:
        messages = reject_unknown_shops(
            messages, feed.key[0], load.warehouse.read(SHOP.name)
        )
    write_to_quarantine(load, feed.name, messages.filter(F.col("status") != STATUS_OK))
    return messages.filter(F.col("status") == STATUS_OK)


@warehouse_job
def upsert_shops(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert each shop from its latest valid update by effective time."""
    status = (
        F.when(any_null(SHOP_UPDATE.required), "missing_value")
        .when(any_too_long(updates.columns), "too_long")
        .otherwise(STATUS_OK)
    )
    with warehouse.load() as load:
        validated = updates.distinct().withColumn("status", status)
        valid_updates = _quarantine_invalid_messages(
            load, SHOP_UPDATE, validated, shop_must_exist=False
        )
        _merge_messages(
            load,
            SHOP,
            valid_updates.drop("received_at", "status"),
            ["effective_at", "update_id"],
        )


@warehouse_job
def upsert_skus(warehouse: Warehouse, upload: DataFrame) -> None:
    """Upsert each SKU from its latest valid catalogue line, applying the standard subsidy cap."""
    with warehouse.load() as load:
        valid_lines = _quarantine_invalid_messages(
            load, SKU_UPLOAD, read_sku_upload(upload), shop_must_exist=True
        )
        sku_updates = valid_lines.select(
            "upload_id",
            *UPLOAD_FIELDS,
            standard_subsidy_cap().alias("platform_subsidy_cap"),
        )
        _merge_messages(load, SKU, sku_updates, ["upload_id"])


@warehouse_job
def upsert_traffic(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert each traffic row from its latest valid message. Counts are overwritten, not accumulated."""
    with warehouse.load() as load:
        valid_traffic = _quarantine_invalid_messages(
            load, TRAFFIC_FEED, conform_traffic_feed(feed), shop_must_exist=True
        )
        _merge_messages(
            load,
            TRAFFIC_DAILY,
            valid_traffic.select("feed_id", *TRAFFIC_FIELDS),
            ["feed_id"],
        )


def read_merged_rows(
    warehouse: Warehouse, table: Table, **lineage_cols: str
) -> DataFrame:
    """Read a table's business columns, ``action`` and the ``lineage_cols``, given as ``name=type``.

    ``action`` is ``kept`` for rows that no message has written.
    """
    df = with_missing_columns(
        warehouse.read(table.name), {"action": "string", **lineage_cols}
    )
    business_cols = [name for name in table.columns if name != "created_at"]
    return df.select(
        *business_cols,
        F.coalesce("action", F.lit("kept")).alias("action"),
        *lineage_cols,
    )
