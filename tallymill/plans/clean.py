"""The cleaning stage: transform the landed raw table into staging data."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.operators.cleaning import DateRule, clean
from tallymill.plans.folders import Folders
from tallymill.sources.stage_files import (
    POSITION_COLUMN,
    FileFormat,
    TextOptions,
    read_with_position,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of rows read, dropped at each step, retained, imputed and flagged."""

    rows_read: int = 0
    duplicates: int = 0
    invalid_amounts: int = 0
    not_completed: int = 0
    clean_rows: int = 0
    imputed: int = 0
    flagged: int = 0
    unreadable_dates: int = 0
    """Clean rows whose date was present but could not be parsed and is now null."""


def run_clean(
    spark: SparkSession,
    folders: Folders,
    raw_format: FileFormat = FileFormat.CSV,
    staging_format: FileFormat = FileFormat.CSV,
    threshold: Decimal = rules.LARGE_AMOUNT,
    text_options: TextOptions = TextOptions(),
    date_rule: DateRule = DateRule(),
) -> CleaningCounts:
    """Validate and clean the raw table, and overwrite the staging data with the result.

    The table is read once, with metrics collected in the same pass. If Spark recomputes a partition
    after losing an executor, ``rows_read`` and ``duplicates`` overcount; the data is unaffected.
    """
    raw_df = read_with_position(
        spark,
        folders.raw,
        raw_format,
        schemas.PAYMENT,
        schemas.OPTIONAL_COLUMNS,
        text_options,
    )
    input_obs, step_obs = Observation(), Observation()
    observed_df = raw_df.observe(input_obs, F.count("*").alias("rows"))
    clean_df = clean(
        observed_df, [POSITION_COLUMN], threshold, dates=date_rule, steps=step_obs
    )
    staging_format.write(clean_df, folders.staging)

    metrics = step_obs.get
    # On empty input, Spark prunes the input observation from the plan.
    rows_read = input_obs.get["rows"] if metrics["unique"] else 0
    counts = CleaningCounts(
        rows_read=rows_read,
        duplicates=rows_read - metrics["unique"],
        invalid_amounts=metrics["unique"] - metrics["valid"],
        not_completed=metrics["valid"] - metrics["completed"],
        clean_rows=metrics["completed"],
        imputed=metrics["imputed"],
        flagged=metrics["flagged"],
        unreadable_dates=metrics["undated"],
    )
    if counts.unreadable_dates:
        log.warning(
            "%d dates are not written as %s", counts.unreadable_dates, date_rule.layout
        )
    log.info("cleaned into %s: %s", folders.staging, counts)
    return counts
