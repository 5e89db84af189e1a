"""Shared fixtures: the Spark session and the data sets for end-to-end query tests."""

import re

import pytest

from tallymill.operators import joins
from tallymill.plans.folders import Folders
from tallymill.runtime.session import build_session, overridden
from tests import awkward_tables
from tests.support import (
    MANY_SMALL_TASKS_CONFIG,
    DataSet,
    get_external_data_set,
    get_physical_plan,
)

# The tests run many tiny jobs, on which the JVM's optimizing compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,awkward",
        help="folders of TEST_DATA_DIR to run the queries on, or the built ones: awkward, empty",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data_set", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_set(request, tmp_path_factory) -> DataSet:
    if request.param not in ("awkward", "empty"):
        return get_external_data_set(request.param)
    folder = tmp_path_factory.mktemp(request.param)
    awkward_tables.write_input_tables(folder, empty=request.param == "empty")
    return DataSet(request.param, str(folder))


@pytest.fixture
def data(spark, data_set):
    """Yield a data set. ``awkward`` also runs with many small tasks and an unusual time zone."""
    stress_config = MANY_SMALL_TASKS_CONFIG | {
        "spark.sql.session.timeZone": "Asia/Kathmandu"
    }
    with overridden(spark, stress_config if data_set.name == "awkward" else {}):
        yield data_set


@pytest.fixture(scope="session")
def large_data() -> DataSet:
    """Return a data set large enough to evaluate estimates and models."""
    return get_external_data_set("sf0.1")


@pytest.fixture
def many_small_tasks(spark):
    with overridden(spark, MANY_SMALL_TASKS_CONFIG):
        yield


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the left-side row count of each lookup that uses a sort-merge, not broadcast, join."""
    row_counts = []
    original_join = joins.join_null_safe

    def counting_join(left_df, *args):
        joined_df = original_join(left_df, *args)
        if re.findall(r"\w+Join", get_physical_plan(joined_df))[:1] == [
            "SortMergeJoin"
        ]:
            row_counts.append(left_df.count())
        return joined_df

    monkeypatch.setattr(joins, "join_null_safe", counting_join)
    return row_counts


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders.under(str(tmp_path / "storage root"))
