"""The daily load: replace the warehouse rows for a run date with that run's processed batch."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.merge import is_date_in, drop_superseded_rows
from tallymill.plans.folders import Folders
from tallymill.runtime.parallel import run_in_parallel
from tallymill.sources.published import PublishedTable
from tallymill.sources.run_folders import stage_runs
from tallymill.sources.tables import create_small_dataframe
from tallymill.sources.warehouse import get_fact_table, get_partitions_for_dates

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
FAILED = "failed"

# Exceptions raised when a run's files are missing or unreadable.
RUN_ERRORS = (PySparkException, Py4JJavaError, OSError)

_LOAD_LOG_SCHEMA = schemas.layout(
    run_date=schemas.DATE,
    staged_rows=schemas.LONG,
    off_date_rows=schemas.LONG,
    wide_rows=schemas.LONG,
    outcome=schemas.TEXT,
    deleted_rows=schemas.LONG,
    table_rows=schemas.LONG,
    logged_at=schemas.TIMESTAMP,
)


@dataclass(frozen=True)
class LoadRecord:
    """Row counts and load outcome for one run."""

    run_date: date
    staged_rows: int
    off_date_rows: int
    wide_rows: int
    outcome: str
    deleted_rows: int
    table_rows: int


@dataclass
class _BatchStats:
    """A batch's row counts by date, and its number of rows exceeding a column's byte limit.

    Dates that match none of the run dates are counted under ``None``.
    """

    rows: Counter = field(default_factory=Counter)
    wide_rows: int = 0


def progress_key(run_date: date) -> str:
    """Return the warehouse metadata key that stores the state of ``run_date``."""
    return f"run {run_date.isoformat()}"


def run_daily_load(
    spark: SparkSession,
    folders: Folders,
    *run_dates: date,
    allow_off_date: bool = False,
) -> list[LoadRecord]:
    """For each run in date order, delete the existing rows for its date and append its batch.

    A batch is rejected, leaving the data unchanged, if a value exceeds its column's byte limit.
    Unless ``allow_off_date`` is set, it is also rejected if any row has a different or null date,
    since every rerun would append those rows again. Accepted runs share a single rewrite of the
    partitions containing their dates, committed atomically with metadata recording every run's
    outcome. No other partition is read.

    On error, the runs are retried individually. A run that still cannot be loaded is marked as
    failed and leaves the data unchanged.
    """
    days = sorted(set(run_dates))
    table = get_fact_table(spark, folders.warehouse).create_if_absent()
    initial_version = table.current()
    try:
        records = _load_runs(table, folders, days, allow_off_date)
    except RUN_ERRORS:
        if table.current().number != initial_version.number:
            raise
        if len(days) != 1:
            load = partial(
                run_daily_load, spark, folders, allow_off_date=allow_off_date
            )
            return [record for day in days for record in load(day)]
        log.exception("the run of %s failed", days[0])
        table.record({progress_key(days[0]): FAILED})
        return [LoadRecord(days[0], 0, 0, 0, FAILED, 0, initial_version.row_count())]
    for record in records:
        log.log(
            logging.INFO if record.outcome == LOADED else logging.WARNING, "%s", record
        )
    return records


def run_guarded_loads(
    spark: SparkSession, folders: Folders, run_dates: Iterable[date]
) -> list[LoadRecord]:
    """Load only idempotent runs, log every outcome, and copy rejected batches to their folder."""
    records = run_daily_load(spark, folders, *run_dates)
    entries = (asdict(record) | {"logged_at": datetime.now(UTC)} for record in records)
    load_log(spark, folders).append(
        create_small_dataframe(spark, entries, _LOAD_LOG_SCHEMA)
    )
    if rejected := [
        record.run_date for record in records if record.outcome == REJECTED
    ]:
        writer = stage_runs(spark, folders.processed, rejected).write.partitionBy(
            "run_date"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folders.rejected, "overwrite"
        )
    return records


def load_log(spark: SparkSession, folders: Folders) -> PublishedTable:
    """Return the audit table, which has one row per guarded load attempt."""
    return PublishedTable(
        spark, folders.load_log, _LOAD_LOG_SCHEMA, cluster_by=("run_date",)
    )


def _load_runs(
    table: PublishedTable, folders: Folders, days: Sequence[date], allow_off_date: bool
) -> list[LoadRecord]:
    batches = stage_runs(table.spark, folders.processed, days)
    records = _validate_runs(batches, table, days, allow_off_date)
    states = {progress_key(record.run_date): record.outcome for record in records}
    if accepted := [record.run_date for record in records if record.outcome == LOADED]:
        df = drop_superseded_rows(batches, accepted)
        table.replace_where(
            is_date_in(accepted),
            df,
            notes=states,
            only=get_partitions_for_dates(accepted),
        )
    else:
        table.record(states)
    return records


def _validate_runs(
    batches: DataFrame,
    table: PublishedTable,
    days: Sequence[date],
    allow_off_date: bool,
) -> list[LoadRecord]:
    """Accept or reject each run, tracking the table's row count after each accepted load.

    Counts are only broken down by run and by the dates in ``days``, so the collected result stays
    small regardless of how many rows and dates the data contains.
    """
    date_bucket = F.when(is_date_in(days), F.col("date"))
    by_run = batches.groupBy("run_date", date_bucket)
    existing_df = table.read(get_partitions_for_dates(days)).filter(is_date_in(days))
    existing_counts, batch_counts = run_in_parallel(
        table.spark,
        existing_df.groupBy("date").count().collect,
        by_run.agg(F.count("*"), F.count_if(schemas.exceeds_byte_limits())).collect,
    )
    row_counts = Counter(dict(existing_counts))
    row_counts[None] = table.current().row_count() - row_counts.total()
    stats_by_run = {day: _BatchStats() for day in days}
    for run_date, day, row_count, oversized_count in batch_counts:
        stats_by_run[run_date].rows[day] = row_count
        stats_by_run[run_date].wide_rows += oversized_count

    records = []
    for day, stats in stats_by_run.items():
        staged = stats.rows.total()
        off_date = staged - stats.rows[day]
        if stats.wide_rows or (off_date and not allow_off_date):
            outcome, deleted = REJECTED, 0
        else:
            outcome, deleted = LOADED, row_counts.pop(day, 0)
            row_counts += stats.rows
        records.append(
            LoadRecord(
                day,
                staged,
                off_date,
                stats.wide_rows,
                outcome,
                deleted,
                row_counts.total(),
            )
        )
    return records
