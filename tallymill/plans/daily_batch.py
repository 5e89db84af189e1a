"""The daily batch: clean a run date's CSV deliveries and write them to its Parquet folder."""

import logging
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import SparkSession

from tallymill import rules
from tallymill.operators.cleaning import DateRule, clean_first_copies
from tallymill.operators.dedup import first_per_key
from tallymill.operators.deliveries import (
    IngestResult,
    landed_records,
    quarantined_lines,
)
from tallymill.plans.extract import warn_rejected_files
from tallymill.plans.folders import Folders
from tallymill.runtime.parallel import run_in_parallel
from tallymill.runtime.scratch import scratch_scope
from tallymill.sources.landing import read_runs
from tallymill.sources.run_folders import (
    overwrite_runs,
    get_run_folder,
    stage_runs,
    write_processed,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCounts:
    """Input and output counts for one run."""

    run_date: date
    intake: IngestResult
    rows_written: int


def run_daily_batch(
    spark: SparkSession,
    folders: Folders,
    *run_dates: date,
    threshold: Decimal = rules.LARGE_AMOUNT,
    dates: DateRule = DateRule(),
) -> list[BatchCounts]:
    """Clean the given runs and overwrite only their processed folders.

    Each run is cleaned using only its own files; passing several just lets them share Spark jobs.
    Deduplication keeps the first row per id, ordered by file name and line number. Rows are
    partitioned by their transaction year and month, regardless of the run date. Lines that yield
    no record go to the run's quarantine.
    """
    days = sorted(set(run_dates))
    if not days:
        return []
    with scratch_scope(spark):
        parsed = read_runs(spark, folders.landing, days)
        deduped = first_per_key(
            landed_records(parsed),
            ["run_date", "transaction_id"],
            ["file_name", "line_no"],
        )
        cleaned = clean_first_copies(deduped, threshold, dates=dates)
        quarantined = quarantined_lines(parsed)
        ingest_counts, *_ = run_in_parallel(
            spark,
            parsed.groupBy("run_date").agg(*IngestResult.aggregates()).collect,
            partial(write_processed, cleaned, folders.processed, days),
            partial(
                overwrite_runs, quarantined, folders.daily_quarantine, days, ["verdict"]
            ),
        )
    results = {day: IngestResult(*counts) for day, *counts in ingest_counts}
    written = dict(
        stage_runs(spark, folders.processed, days).groupBy("run_date").count().collect()
    )

    batches = [
        BatchCounts(day, results.get(day, IngestResult()), written.get(day, 0))
        for day in days
    ]
    for batch in batches:
        warn_rejected_files(
            batch.intake, get_run_folder(folders.daily_quarantine, batch.run_date)
        )
        log.info(
            "wrote %s: %s", get_run_folder(folders.processed, batch.run_date), batch
        )
    return batches
