"""Corpus fixture for end-to-end query tests."""

import pytest

from tests.support import DataSet, get_external_data_set


@pytest.fixture(scope="session")
def corpus() -> DataSet:
    return get_external_data_set("sf0.01")
