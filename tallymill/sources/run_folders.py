"""List daily ``<root>/run_date=<day>`` partitions, and read and write each run's Parquet output."""

import re
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.calendar import distinct_days
from tallymill.runtime import storage
from tallymill.runtime.scratch import draft_folder
from tallymill.sources.tables import create_small_dataframe

PROCESSED_SCHEMA = schemas.layout(schemas.FACT, run_date=schemas.DATE)

# Matches a daily folder name. Source systems may omit the ``run_date=`` prefix.
RUN_FOLDER_PATTERN = r"(?:run_date=)?(\d{4}-\d{2}-\d{2})"

_SUCCESS_MARKER = "_SUCCESS"


def get_run_folder(root: str, run_date: date) -> str:
    """Return the output folder for ``run_date``."""
    return f"{root}/run_date={run_date.isoformat()}"


def list_runs(spark: SparkSession, root: str) -> dict[date, str]:
    """Return the daily folders under ``root``, keyed by run date in ascending order."""
    folders = {}
    for name in storage.list_names(spark, root):
        if match := re.fullmatch(RUN_FOLDER_PATTERN, name):
            day = date.fromisoformat(match[1])
            if day in folders:
                raise ValueError(f"two folders for {day} in {root}")
            folders[day] = f"{root}/{name}"
    return dict(sorted(folders.items()))


def overwrite_runs(
    rows: DataFrame, root: str, run_dates: Sequence[date], partition_by: Sequence[str]
) -> None:
    """Overwrite only the ``run_dates`` partitions with the corresponding ``rows``.

    A single job writes all runs to a temporary folder, so a failed write leaves existing batches
    intact. Each new partition then gets a success marker and is renamed into place. The previous
    partition is backed up under ``_replaced``. A run with no rows gets an empty partition.
    """
    spark = rows.sparkSession
    partition_cols = ["run_date", *partition_by]
    backup_dir = f"{root}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    with draft_folder(spark, root) as temp_dir:
        runs_df = rows.filter(F.col("run_date").isin(list(run_dates)))
        runs_df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(temp_dir)
        for day in run_dates:
            temp_path, target_path = get_run_folder(temp_dir, day), get_run_folder(
                root, day
            )
            storage.create_text_file(spark, f"{temp_path}/{_SUCCESS_MARKER}", "")
            if storage.exists(spark, target_path):
                storage.move(spark, target_path, get_run_folder(backup_dir, day))
            storage.move(spark, temp_path, target_path)


def write_processed(
    batches: DataFrame, root: str, run_dates: Sequence[date] | None = None
) -> None:
    """Write fact rows partitioned by ``run_date``, year and month.

    ``run_dates`` defaults to the run dates present in ``batches``.
    """
    days = distinct_days(batches) if run_dates is None else run_dates
    overwrite_runs(
        schemas.conform(batches, PROCESSED_SCHEMA), root, days, schemas.YEAR_AND_MONTH
    )


def stage_runs(
    spark: SparkSession, root: str, run_dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the output of the given runs (default: all) for loading, resolving columns by name.

    Run date, year and month come from the partition paths. Raise ``FileNotFoundError`` if a run
    has no success marker.
    """
    days = list_runs(spark, root) if run_dates is None else run_dates
    folders = [get_run_folder(root, day) for day in days]
    for folder in folders:
        if _SUCCESS_MARKER not in storage.list_names(spark, folder):
            raise FileNotFoundError(f"no finished batch in {folder}")
    if not folders:
        return create_small_dataframe(spark, [], PROCESSED_SCHEMA)
    rows = (
        spark.read.schema(PROCESSED_SCHEMA).option("basePath", root).parquet(*folders)
    )
    return schemas.conform(rows, PROCESSED_SCHEMA)
