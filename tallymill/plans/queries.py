"""Sandboxed runs of the batch jobs against the tables in a data directory.

Each query sets up a storage root in scratch space, runs the real job there and returns the job's
output. The data directory is never modified.
"""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.money import total
from tallymill.functions.predicates import is_flagged
from tallymill.operators.increments import split_into_increments
from tallymill.plans import maintenance
from tallymill.plans.backfill import run_backfill
from tallymill.plans.clean import run_clean
from tallymill.plans.daily_batch import run_daily_batch
from tallymill.plans.daily_load import load_log, run_daily_load, run_guarded_loads
from tallymill.plans.end_to_end import run_all_stages
from tallymill.plans.extract import run_extract, run_synthetic_extract
from tallymill.plans.folders import Folders
from tallymill.plans.load import run_load
from tallymill.plans.report import CATEGORY_REPORT, build_export_index, run_reports
from tallymill.plans.summary_refresh import MonthlySummary
from tallymill.reports.summaries import count_and_volume
from tallymill.runtime.scratch import create_scratch_folder
from tallymill.sources.archive import restore_deliveries, with_archived_line_numbers
from tallymill.sources.csv_tables import read_csv
from tallymill.sources.run_folders import list_runs, stage_runs, write_processed
from tallymill.sources.stage_files import FileFormat
from tallymill.sources.tables import (
    read_fact,
    read_csv_lines,
    read_raw,
    read_staged,
    get_table_path,
)
from tallymill.sources.warehouse import get_fact_table, clone_warehouse


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into one typed raw table, and return that table."""
    folders = _setup_deliveries(spark, data_dir)
    run_extract(spark, folders)
    landed_df = read_csv(spark, folders.raw, schemas.LANDED)
    return with_archived_line_numbers(landed_df, read_csv_lines(spark, data_dir))


def synthetic_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a synthetic feed with one payment per row of the real feed."""
    folders = Folders.under(create_scratch_folder(spark))
    run_synthetic_extract(spark, folders, read_raw(spark, data_dir).count())
    return read_csv(spark, folders.raw, schemas.SEQUENCED_PAYMENT)


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed, write it to the staging CSV, and return the staged rows."""
    raw_path = get_table_path(data_dir, "raw_transactions")
    folders = replace(Folders.under(create_scratch_folder(spark)), raw=raw_path)
    run_clean(spark, folders, raw_format=FileFormat.PARQUET)
    return read_csv(spark, folders.staging, schemas.FACT)


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged rows into the warehouse, and return the merged table."""
    staging_path = get_table_path(data_dir, "staged_transactions")
    folders = replace(_setup_warehouse(spark, data_dir), staging=staging_path)
    run_load(spark, folders, FileFormat.PARQUET)
    return get_fact_table(spark, folders.warehouse).read()


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three reports as dated CSV, and return an index of the exported lines."""
    return build_export_index(run_reports(spark, _setup_warehouse(spark, data_dir)))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three reports, and return control totals for each report's recipient."""
    index_df = report_job(spark, data_dir)
    return index_df.groupBy("report").agg(
        F.count("*").alias("line_count"),
        F.sum("transaction_count").alias("transaction_count"),
        total("total_volume").alias("total_volume"),
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the raw feed, and return the exported category report."""
    folders = _setup_warehouse(spark, data_dir)
    summary = run_all_stages(
        read_raw(spark, data_dir), folders, hand_over=FileFormat.PARQUET
    )
    return summary.reports.exports[CATEGORY_REPORT]


def daily_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run date's cleaned deliveries to its own Parquet folder, and return all rows."""
    folders = _setup_deliveries(spark, data_dir)
    run_daily_batch(spark, folders, *list_runs(spark, folders.landing))
    return stage_runs(spark, folders.processed).select("run_date", *schemas.FACT.names)


def daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each run date with its staged batch, including off-date rows; return the table."""
    folders = _setup_processed_runs(spark, data_dir)
    run_daily_load(
        spark, folders, *list_runs(spark, folders.processed), allow_off_date=True
    )
    return get_fact_table(spark, folders.warehouse).read()


def guarded_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the staged runs that are idempotent, and return the load log."""
    folders = _setup_processed_runs(spark, data_dir)
    run_guarded_loads(spark, folders, list_runs(spark, folders.processed))
    return load_log(spark, folders).read().drop("logged_at")


def daily_chain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deliveries, pausing and resuming halfway; return totals by date and category."""
    folders = _setup_deliveries(spark, data_dir)
    clone_warehouse(spark, data_dir, folders.warehouse)
    if days := list(list_runs(spark, folders.landing)):
        run_backfill(spark, folders, pause_before_load=days[len(days) // 2])
    run_backfill(spark, folders)
    fact_df = get_fact_table(spark, folders.warehouse).read()
    flagged_count = F.count_if(is_flagged()).alias("flagged_count")
    return fact_df.groupBy("date", "category").agg(*count_and_volume(), flagged_count)


def fact_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left in the warehouse by repeated loads, and return the table."""
    folders = _setup_warehouse(spark, data_dir)
    maintenance.deduplicate_fact_table(spark, folders)
    return get_fact_table(spark, folders.warehouse).read()


def reflag_large_transactions(
    spark: SparkSession, data_dir: str, threshold: Decimal = Decimal("25000.00")
) -> DataFrame:
    """Recompute large-transaction flags for a new threshold; return a monthly change summary."""
    return maintenance.recompute_large_flags(
        spark, _setup_warehouse(spark, data_dir), threshold
    )


def compact_processed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small per-run folders into one table, and return its monthly totals."""
    folders = _setup_processed_runs(spark, data_dir)
    compacted_df = maintenance.compact_runs(
        spark, folders, create_scratch_folder(spark)
    ).read()
    return compacted_df.groupBy(*schemas.YEAR_AND_MONTH).agg(
        F.count_distinct("run_date").alias("run_count"),
        F.count("*").alias("transaction_count"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        total("amount").alias("total_volume"),
    )


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly warehouse summary, apply the staged rows incrementally, and return it."""
    summary = MonthlySummary(read_fact(spark, data_dir), create_scratch_folder(spark))
    for increment in split_into_increments(
        read_staged(spark, data_dir), F.col("stage_seq")
    ):
        summary.apply(increment)
    return summary.read()


def _setup_warehouse(spark: SparkSession, data_dir: str) -> Folders:
    folders = Folders.under(create_scratch_folder(spark))
    clone_warehouse(spark, data_dir, folders.warehouse)
    return folders


def _setup_deliveries(spark: SparkSession, data_dir: str) -> Folders:
    folders = Folders.under(create_scratch_folder(spark))
    restore_deliveries(read_csv_lines(spark, data_dir), folders.landing)
    return folders


def _setup_processed_runs(spark: SparkSession, data_dir: str) -> Folders:
    folders = _setup_warehouse(spark, data_dir)
    write_processed(read_staged(spark, data_dir), folders.processed)
    return folders
