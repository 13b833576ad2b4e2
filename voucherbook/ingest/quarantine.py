"""Quarantine tables that retain rejected messages for debugging upstream producers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voucherbook.sources.schemas import FEEDS
from voucherbook.sources.warehouse import Load


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rejected rows of ``table``."""
    return f"{table}_quarantine"


def write_to_quarantine(
    load: Load, feed: str, rejected: DataFrame, reason: str = "status"
) -> None:
    """Append raw messages and their ``reason`` column to quarantine, skipping those already stored."""
    feed_schema = FEEDS[feed]
    load.append_new(
        quarantine_table_name(feed),
        rejected.select(*feed_schema.columns, reason),
        feed_schema.key[0],
    )
