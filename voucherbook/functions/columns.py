"""Column helpers for strings, flags and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, like the built-in functions."""
    return F.col(value) if isinstance(value, str) else value


def folded(name: str) -> Column:
    """Normalise a string column for grouping by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(name)).alias(name)


def is_flag_set(flag: ColumnOrName) -> Column:
    """Return true if the flag equals 1, and false for null or any other value."""
    return as_column(flag).eqNullSafe(1)


def total(count: ColumnOrName) -> Column:
    """Sum a count column, treating nulls and an empty group as 0."""
    return F.coalesce(F.sum(count), F.lit(0))


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so an expensive expression is not inlined into each downstream filter."""
    return F.explode(F.array(expr))
