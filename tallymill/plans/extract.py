"""The extract stage: ingest delivered files or synthetic payments into one raw CSV table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.deliveries import (
    IngestResult,
    landed_records,
    quarantined_lines,
)
from tallymill.operators.synthetic import DEFAULT_SEED, generate_feed
from tallymill.plans.folders import Folders
from tallymill.runtime.parallel import run_in_parallel
from tallymill.runtime.scratch import scratch_scope
from tallymill.schemas import require_columns
from tallymill.sources.landing import read_deliveries
from tallymill.sources.stage_files import FileFormat

log = logging.getLogger(__name__)

DEFAULT_ROW_COUNT = 50_000


def run_extract(
    spark: SparkSession, folders: Folders, raw_format: FileFormat = FileFormat.CSV
) -> IngestResult:
    """Overwrite the raw table with the records from all deliveries, and quarantine bad lines."""
    with scratch_scope(spark):
        parsed = read_deliveries(spark, folders.landing)
        obs = Observation()
        records = landed_records(parsed.observe(obs, *IngestResult.aggregates()))
        run_in_parallel(
            spark,
            partial(raw_format.write, records, folders.raw),
            partial(
                FileFormat.PARQUET.write, quarantined_lines(parsed), folders.quarantine
            ),
        )
    result = IngestResult(**obs.get)
    warn_rejected_files(result, folders.quarantine)
    log.info("extracted into %s: %s", folders.raw, result)
    return result


def run_synthetic_extract(
    spark: SparkSession,
    folders: Folders,
    row_count: int = DEFAULT_ROW_COUNT,
    seed: int = DEFAULT_SEED,
    raw_format: FileFormat = FileFormat.CSV,
) -> int:
    """Write ``row_count`` synthetic payments plus duplicates; return the number of rows written."""
    return write_raw(generate_feed(spark, row_count, seed), folders, raw_format)


def write_raw(
    df: DataFrame, folders: Folders, raw_format: FileFormat = FileFormat.CSV
) -> int:
    """Check required columns, overwrite the raw folder with ``df``, and return the row count."""
    obs = Observation()
    raw_format.write(
        require_columns(df).observe(obs, F.count("*").alias("rows")), folders.raw
    )
    log.info("landed %d rows in %s", obs.get["rows"], folders.raw)
    return obs.get["rows"]


def warn_rejected_files(result: IngestResult, quarantine_path: str) -> None:
    """Log warnings for the number of rejected files and each set of missing required columns."""
    if result.refused_files:
        log.warning("refused %d files; see %s", result.refused_files, quarantine_path)
    for missing_columns in result.lacking:
        log.warning(
            "refused files that lack %s; see %s", missing_columns, quarantine_path
        )
