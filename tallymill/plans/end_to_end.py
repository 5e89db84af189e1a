"""The end-to-end pipeline: run the extract, clean, load and report stages in one call."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill import rules, schemas
from tallymill.operators.cleaning import DateRule
from tallymill.plans.clean import run_clean
from tallymill.plans.extract import write_raw
from tallymill.plans.folders import Folders
from tallymill.plans.load import load_batch
from tallymill.plans.report import Reports, run_reports
from tallymill.sources.stage_files import FileFormat, TextOptions


@dataclass(frozen=True)
class RunSummary:
    """Row counts after each stage, and the generated reports."""

    raw_rows: int
    clean_rows: int
    warehouse_rows: int
    reports: Reports


def run_all_stages(
    df: DataFrame,
    folders: Folders,
    run_date: date | None = None,
    threshold: Decimal = rules.LARGE_AMOUNT,
    hand_over: FileFormat = FileFormat.CSV,
    date_rule: DateRule = DateRule(),
) -> RunSummary:
    """Land, clean and upsert the raw rows in ``df``, then generate the reports.

    A failing stage raises, so later stages do not run. Each stage reads the previous stage's output
    in the ``hand_over`` format, so a failed run can be resumed from that output or rerun in full.
    """
    write_raw(df, folders, hand_over)
    return run_from_raw(
        df.sparkSession, folders, hand_over, run_date, threshold, hand_over, date_rule
    )


def run_from_raw(
    spark: SparkSession,
    folders: Folders,
    raw_format: FileFormat = FileFormat.CSV,
    run_date: date | None = None,
    threshold: Decimal = rules.LARGE_AMOUNT,
    hand_over: FileFormat = FileFormat.CSV,
    date_rule: DateRule = DateRule(),
    text_options: TextOptions = TextOptions(),
) -> RunSummary:
    """Run the clean, load and report stages on an extracted raw table or user-supplied files."""
    counts = run_clean(
        spark, folders, raw_format, hand_over, threshold, text_options, date_rule
    )
    warehouse_rows = load_batch(
        hand_over.read(spark, folders.staging, schemas.FACT), folders
    )
    reports = run_reports(spark, folders, run_date)
    return RunSummary(counts.rows_read, counts.clean_rows, warehouse_rows, reports)
