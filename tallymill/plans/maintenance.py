"""Table maintenance jobs. Each job commits its result atomically."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.dates import month_start
from tallymill.functions.money import sum_or_zero
from tallymill.functions.predicates import is_flagged
from tallymill.operators.cleaning import large_flag
from tallymill.operators.dedup import first_per_key, find_duplicate_id_rows
from tallymill.operators.joins import join_null_safe
from tallymill.plans.folders import Folders
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.sources.published import PublishedTable
from tallymill.sources.run_folders import PROCESSED_SCHEMA, stage_runs
from tallymill.sources.warehouse import get_fact_table


def deduplicate_fact_table(spark: SparkSession, folders: Folders) -> int:
    """Keep the latest row per id and move the rest to an archive table; return the number moved.

    Ties are broken by descending amount, then by ascending values in column order. Rows with a
    null id cannot be matched and are all kept.
    """
    table = get_fact_table(spark, folders.warehouse).existing()
    latest_first = [F.desc("processed_at"), F.desc("amount")]
    order = [*latest_first, *map(F.asc_nulls_last, schemas.FACT.names), "_copy"]
    with scratch_scope(spark):
        duplicates_df = find_duplicate_id_rows(table.read())
        indexed_df = materialize(
            duplicates_df.withColumn("_copy", F.monotonically_increasing_id())
        )
        latest_df = materialize(first_per_key(indexed_df, order=order))
        removed_df = indexed_df.join(latest_df, "_copy", "left_anti")
        # Write the archive table first, and only once per repaired version, so a job interrupted
        # between the two writes can be rerun without losing or duplicating rows.
        get_fact_table(spark, folders.removed).append(
            removed_df, step=table.current().number
        )
        return table.upsert(latest_df, schemas.FACT_KEY) - latest_df.count()


def recompute_large_flags(
    spark: SparkSession, folders: Folders, threshold: Decimal
) -> DataFrame:
    """Update ``is_large_transaction`` for a new ``threshold``; return a monthly change summary."""
    table = get_fact_table(spark, folders.warehouse).existing()
    new_flag = large_flag(threshold)
    is_stale = ~F.col("is_large_transaction").eqNullSafe(new_flag)
    original_df = table.read()
    table.update_where(is_stale, {"is_large_transaction": new_flag})
    before_df = original_df.groupBy(month_start()).agg(
        F.count_if(is_flagged()).alias("flagged_before"),
        F.count_if(is_stale).alias("changed_rows"),
    )
    after_df = (
        table.read()
        .groupBy(month_start())
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_flagged()).alias("flagged_after"),
            sum_or_zero("amount", is_flagged()).alias("flagged_volume"),
        )
    )
    return join_null_safe(after_df, before_df, ["month_start"]).select(
        "month_start",
        "transaction_count",
        "flagged_before",
        "flagged_after",
        "changed_rows",
        "flagged_volume",
    )


def compact_runs(spark: SparkSession, folders: Folders, output: str) -> PublishedTable:
    """Compact all processed folders into one table of large files, partitioned by year and month.

    The overwrite is committed only if the row counts match. The source folders are left in place.
    """
    runs_df = stage_runs(spark, folders.processed)
    table = PublishedTable(
        spark, output, PROCESSED_SCHEMA, partition_by=schemas.YEAR_AND_MONTH
    )
    table.overwrite(runs_df, expected_rows=runs_df.count())
    return table
