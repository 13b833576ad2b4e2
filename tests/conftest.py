"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from tests.odd_data import write_edge_case_tables
from tests.support import create_local_session, sample_dir, write_tables
from voucherbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def data_dirs(odd_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "odd": odd_dir,
        "sample": sample_dir("sf0.01"),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
