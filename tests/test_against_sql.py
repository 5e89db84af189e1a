"""Check each query's schema and, where reference SQL exists, compare its rows with DuckDB."""

from configparser import ConfigParser
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from tallymill.catalog import named_queries
from tests import awkward_tables
from tests.support import assert_same_rows, records

QUERIES = named_queries()
QUERY_CONTRACTS = ConfigParser()
QUERY_CONTRACTS.read(Path(__file__).with_name("query_columns.ini"))

# These queries add a processing timestamp, which the reference SQL cannot reproduce.
TIMESTAMPED_QUERIES = {
    "clean_job",
    "daily_batch_job",
    "stream_clean",
    "stamp_processed_at",
}


def statement(name: str) -> str | None:
    sql_module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


def get_expected_columns(name: str) -> list[tuple[str, str]]:
    tokens = [token.rstrip(",") for token in QUERY_CONTRACTS["columns"][name].split()]
    return list(zip(tokens[::2], tokens[1::2]))


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no rows")
    awkward_tables.write_input_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if not statement(name)])
def test_query_without_reference_sql_has_expected_schema(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).dtypes == get_expected_columns(name)


@pytest.mark.parametrize("name", [name for name in QUERIES if statement(name)])
def test_query_matches_reference_sql(spark, data, name):
    expected = data.sql(statement(name))
    result_df = QUERIES[name](spark, data.folder)
    assert result_df.dtypes == get_expected_columns(name)
    actual = records(result_df)
    if name in TIMESTAMPED_QUERIES:
        assert None not in [row.pop("processed_at") for row in actual]
    assert_same_rows(actual, expected)
