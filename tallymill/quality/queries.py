"""Entry points that run the data-quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.quality import completeness, copies, feed, history, loads, values
from tallymill.runtime.scratch import create_scratch_folder
from tallymill.sources.published import replace_table
from tallymill.sources.tables import read_fact, read_raw, read_staged


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, dropped, output and marked rows for each cleaning step."""
    return feed.audit_cleaning_steps(read_raw(spark, data_dir))


def feed_quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row and defect counts per source system, including days with no data."""
    return feed.compute_daily_quality_metrics(read_raw(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disallowed categories, currencies and statuses per source system."""
    return feed.find_domain_violations(read_raw(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag per source system to help size the reload lookback window."""
    return feed.profile_arrival_lag(read_raw(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the rows dropped by cleaning, and return them."""
    rejected = copies.get_rejected_rows(read_raw(spark, data_dir))
    return replace_table(rejected, output or create_scratch_folder(spark)).select(
        "ingest_seq",
        "transaction_id",
        "source_system",
        "run_date",
        "amount",
        "status",
        "reason",
        "first_seq",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids, distinguishing exact duplicates from conflicting records."""
    return copies.find_duplicate_conflicts(read_raw(spark, data_dir))


def missed_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments that are not loaded because their first record fails validation."""
    return copies.find_missed_completions(read_raw(spark, data_dir))


def status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the status and amount history of each transaction."""
    versions = history.build_status_history(read_raw(spark, data_dir))
    return replace_table(versions, output or create_scratch_folder(spark))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, blank, distinct, most frequent and oversized values of each raw column."""
    return values.profile_columns(read_raw(spark, data_dir))


def name_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw names that the two title-casing rules normalize differently."""
    return values.find_normalization_mismatches(read_raw(spark, data_dir))


def classify_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row to its business category, resolving aliases."""
    classified = values.with_business_category(read_raw(spark, data_dir))
    return classified.select(
        "ingest_seq", "transaction_id", "business_category", "match_kind"
    )


def id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing transaction serial numbers."""
    return completeness.find_sequence_gaps(read_raw(spark, data_dir))


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per category, flagging those that suggest a duplicate or missing load."""
    return completeness.detect_count_anomalies(read_fact(spark, data_dir))


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change type and volume change per id from upserting the staged rows."""
    return loads.preview_upsert(
        read_fact(spark, data_dir), read_staged(spark, data_dir)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what overwriting each run's date would add to or remove from the warehouse."""
    return loads.reconcile_runs(
        read_fact(spark, data_dir), read_staged(spark, data_dir)
    )


def fact_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse rows that fail the key, date or derived column checks."""
    return loads.find_integrity_violations(read_fact(spark, data_dir))
