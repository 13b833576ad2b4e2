"""Shared fixtures for the text operator tests."""

import pytest

from voucherbook.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)
