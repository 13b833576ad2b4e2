"""Tracks whether a warehouse's ledger is up to date with its order and shop tables.

Data directories are immutable, so their names identify their contents. Each job that writes ledger rows
records a digest of the order directories of each settled day, and one of the shop table's directories.
A later load by any job changes the digest, so staleness is detected without scanning any rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from hashlib import sha256

from voucherbook.sources.schemas import SHOP, VOUCHER_ORDER
from voucherbook.sources.warehouse import Load, Warehouse, group_by_partition

CLOSED_THROUGH = "ledger_closed_through"
# Source key for the shops' agreement terms; all other source keys are pay dates.
TERMS_SOURCE = "terms"
_SETTLED_SOURCES = "ledger_sources"


def _compute_source_digests(tables: Warehouse | Load) -> dict[str, str]:
    folders_by_source = group_by_partition(tables.folders(VOUCHER_ORDER.name)) | {
        TERMS_SOURCE: tables.folders(SHOP.name)
    }
    return {
        source: sha256(" ".join(folders).encode()).hexdigest()[:16]
        for source, folders in folders_by_source.items()
        if folders
    }


def get_last_closed_date(warehouse: Warehouse) -> date | None:
    """Return the last closed date, or ``None`` if the ledger is not closed daily."""
    closed_through = warehouse.progress(CLOSED_THROUGH)
    return closed_through and date.fromisoformat(closed_through)


def get_unsettled_sources(
    warehouse: Warehouse, through: date | None = None
) -> set[str]:
    """Return the sources the ledger does not reflect: ISO pay dates up to ``through``, and ``TERMS_SOURCE`` if stale."""
    current = _compute_source_digests(warehouse)
    settled = warehouse.progress(_SETTLED_SOURCES) or {}
    return {
        source
        for source in current | settled
        if current.get(source) != settled.get(source) and _is_due(source, through)
    }


def mark_settled(load: Load, sources: Iterable[str]) -> None:
    """Record that this load brings the ledger up to date with ``sources`` (pay dates or ``TERMS_SOURCE``)."""
    current = _compute_source_digests(load)
    settled = (load.warehouse.progress(_SETTLED_SOURCES) or {}) | {
        source: current.get(source) for source in sources
    }
    load.record(
        _SETTLED_SOURCES,
        {source: digest for source, digest in settled.items() if digest},
    )


def mark_rebuilt(load: Load, through: date | None = None) -> None:
    """Record that this load rebuilds the ledger, either from all orders or closed up to the date ``through``."""
    load.record(
        _SETTLED_SOURCES,
        {
            source: digest
            for source, digest in _compute_source_digests(load).items()
            if _is_due(source, through)
        },
    )
    load.record(CLOSED_THROUGH, through and through.isoformat())


def _is_due(source: str, through: date | None) -> bool:
    return through is None or source == TERMS_SOURCE or source <= through.isoformat()
