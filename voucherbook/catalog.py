"""Registry of the library's queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "reports",
    "pricing",
    "settlement",
    "fulfillment",
    "shops",
    "marketing",
    "models",
    "quality",
    "ingest",
    "sources",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Every query takes a SparkSession and a data directory.
    """
    modules = [
        import_module(f"voucherbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
