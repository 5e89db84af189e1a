"""The load stage: upsert the staging data into the warehouse by transaction id."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.dedup import first_per_key
from tallymill.plans.folders import Folders
from tallymill.sources.stage_files import (
    POSITION_COLUMN,
    FileFormat,
    TextOptions,
    read_with_position,
)
from tallymill.sources.warehouse import get_fact_table

log = logging.getLogger(__name__)


def run_load(
    spark: SparkSession,
    folders: Folders,
    staging_format: FileFormat = FileFormat.CSV,
    text_options: TextOptions = TextOptions(),
) -> int:
    """Upsert the last staged row for each id, and return the table's row count.

    Staged values are loaded as is. The load is idempotent, and a failure leaves the table
    unchanged.
    """
    df = read_with_position(
        spark, folders.staging, staging_format, schemas.FACT, text=text_options
    )
    return load_batch(first_per_key(df, order=[F.desc(POSITION_COLUMN)]), folders)


def load_batch(batch: DataFrame, folders: Folders) -> int:
    """Upsert a batch that is already deduplicated by id, and return the table's row count."""
    table = get_fact_table(batch.sparkSession, folders.warehouse).create_if_absent()
    replaced = table.upsert(batch, schemas.FACT_KEY)
    row_count = table.current().row_count()
    log.info(
        "loaded %s: %d rows replaced, %d in the table",
        folders.warehouse,
        replaced,
        row_count,
    )
    return row_count
