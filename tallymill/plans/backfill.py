"""Resumable backfill of a range of daily landing folders into the warehouse."""

import logging
from datetime import date

from pyspark.sql import SparkSession

from tallymill.plans.daily_batch import run_daily_batch
from tallymill.plans.daily_load import FAILED, RUN_ERRORS, progress_key, run_daily_load
from tallymill.plans.folders import Folders
from tallymill.plans.report import run_reports
from tallymill.sources.run_folders import list_runs
from tallymill.sources.warehouse import get_fact_table

log = logging.getLogger(__name__)

WAITING, WRITTEN = "waiting", "written"

# Number of runs processed in the same Spark jobs. Also bounds the work lost to an interruption.
_RUNS_PER_WAVE = 14


def run_backfill(
    spark: SparkSession,
    folders: Folders,
    first: date = date.min,
    last: date = date.max,
    pause_before_load: date | None = None,
) -> dict[date, str]:
    """Clean and load every delivered run from ``first`` through ``last``, then export reports.

    Returns each run's state: waiting, written, loaded, rejected or failed. States are stored in the
    warehouse metadata and committed atomically with the data, so a restart neither skips nor
    repeats a run. This also makes it safe to accept off-date rows. Batches are cleaned several at
    a time and loaded in date order.

    A run that raises an error is marked as failed and does not block later runs. It is retried on
    the next start and, like any late load, replaces the rows that later runs loaded for its date.
    Rejected runs are not retried; correct their files, then run the daily batch and load.

    With ``pause_before_load``, the job stops after writing that run's batch so it can be inspected.
    """
    table = get_fact_table(spark, folders.warehouse).create_if_absent()
    days = [day for day in list_runs(spark, folders.landing) if first <= day <= last]

    def read_states() -> dict[date, str]:
        metadata = table.current().notes
        return {day: metadata.get(progress_key(day), WAITING) for day in days}

    states = read_states()
    pending_days = (day for day in days if states[day] in (WAITING, WRITTEN, FAILED))
    days_to_run = [day for day in pending_days if day <= (pause_before_load or last)]
    for start in range(0, len(days_to_run), _RUNS_PER_WAVE):
        chunk = days_to_run[start : start + _RUNS_PER_WAVE]
        results = _clean_batches(
            spark, folders, [day for day in chunk if states[day] != WRITTEN]
        )
        table.record({progress_key(day): state for day, state in results.items()})
        to_load = (
            day
            for day in chunk
            if day != pause_before_load and results.get(day) != FAILED
        )
        run_daily_load(spark, folders, *to_load, allow_off_date=True)

    if pause_before_load is None:
        run_reports(spark, folders, max(days, default=None))
    return read_states()


def _clean_batches(
    spark: SparkSession, folders: Folders, days: list[date]
) -> dict[date, str]:
    """Write the batches together, retrying individually on error; return each run's new state."""
    try:
        run_daily_batch(spark, folders, *days)
    except RUN_ERRORS:
        if len(days) > 1:
            return {day: _clean_batches(spark, folders, [day])[day] for day in days}
        log.exception("the run of %s failed", days[0])
        return {days[0]: FAILED}
    return dict.fromkeys(days, WRITTEN)
