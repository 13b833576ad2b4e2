"""Time-zone-independent date arithmetic and the promotion calendar.

Timestamps are ``timestamp_ntz``. ``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` are avoided
because they use the session time zone and give incorrect results around daylight saving transitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName, as_column

# The weekdays (Monday is 0) on which the platform promotes each channel.
BOOST_WEEKDAYS = {"short_video": (2, 5), "live": (3, 6)}


@dataclass(frozen=True)
class SaleCalendar:
    """A recurring sale that lasts ``length`` days and repeats every ``every`` days from ``start``."""

    start: date = date(2025, 1, 1)
    every: int = 30
    length: int = 7

    def is_sale_day(self, day: ColumnOrName) -> Column:
        """Return whether ``day`` falls within a sale; always false before ``start``."""
        elapsed_days = F.datediff(day, F.lit(self.start))
        return (elapsed_days >= 0) & (elapsed_days % self.every < self.length)


DEFAULT_SALE_CALENDAR = SaleCalendar()


def is_boost_day(day: ColumnOrName, channel: ColumnOrName) -> Column:
    """Return whether the platform promotes ``channel`` on ``day``. Expects a normalised channel name."""
    is_boosted = F.lit(False)
    for name, weekdays in BOOST_WEEKDAYS.items():
        is_boosted |= as_column(channel).eqNullSafe(name) & F.weekday(day).isin(
            *weekdays
        )
    return is_boosted


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days between two timestamps; 23:59 to 00:01 counts as one day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to a later ``end``, rounded down."""
    return (as_column(end) - as_column(start)).cast("long")
