"""Standalone queries for each source and sink: write an input table to scratch and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.dates import month_start
from tallymill.operators.deliveries import check_headers, landed_records
from tallymill.reports.summaries import count_and_volume
from tallymill.runtime.scratch import create_scratch_folder
from tallymill.sources import clustered, run_folders
from tallymill.sources.archive import restore_deliveries
from tallymill.sources.csv_tables import read_csv, write_csv
from tallymill.sources.landing import read_runs
from tallymill.sources.stage_files import (
    POSITION_COLUMN,
    FileFormat,
    read_with_position,
)
from tallymill.sources.tables import read_fact, read_csv_lines, read_raw, read_staged
from tallymill.sources.warehouse import clone_warehouse


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header for required columns and schema drift."""
    return check_headers(read_csv_lines(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw feed through CSV, preserving all values, including dirty ones."""
    path = f"{create_scratch_folder(spark)}/raw"
    write_csv(read_raw(spark, data_dir), path)
    return read_csv(spark, path, schemas.RAW)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the fact columns by name from a staging CSV that has extra columns."""
    path = f"{create_scratch_folder(spark)}/staging"
    write_csv(read_staged(spark, data_dir), path)
    return read_with_position(spark, path, FileFormat.CSV, schemas.FACT).drop(
        POSITION_COLUMN
    )


def run_date_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records from every run date folder."""
    landing_dir = create_scratch_folder(spark)
    restore_deliveries(read_csv_lines(spark, data_dir), landing_dir)
    run_dates = list(run_folders.list_runs(spark, landing_dir))
    return landed_records(read_runs(spark, landing_dir, run_dates)).drop("line_no")


def read_partitioned_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the staged rows through Parquet partitioned by run date, year and month."""
    root = create_scratch_folder(spark)
    run_folders.write_processed(read_staged(spark, data_dir), root)
    return (
        spark.read.schema(run_folders.PROCESSED_SCHEMA)
        .parquet(root)
        .select(*schemas.FACT.names)
    )


def stage_parquet_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run's processed output in the fact schema, plus its run date."""
    root = create_scratch_folder(spark)
    run_folders.write_processed(read_staged(spark, data_dir), root)
    return run_folders.stage_runs(spark, root)


def create_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fact table from existing Parquet without copying it, and return its rows."""
    return clone_warehouse(spark, data_dir).read()


def clustered_fact_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table clustered by category and date; return its monthly category totals."""
    path = output or f"{create_scratch_folder(spark)}/by_category"
    clustered.write_by_category(read_fact(spark, data_dir), path)
    return (
        clustered.read_all_categories(spark, path)
        .groupBy("category", month_start())
        .agg(
            *count_and_volume(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
