"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.scratch import create_scratch_folder
from tallymill.sketches import estimates, id_filter
from tallymill.sources.published import replace_table
from tallymill.sources.tables import read_fact, read_raw


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly account sketches, and estimate active accounts for all periods from them."""
    sketches_df = estimates.build_account_sketches(read_fact(spark, data_dir))
    return estimates.active_accounts(
        replace_table(sketches_df, output or create_scratch_folder(spark))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail amounts for each merchant and currency."""
    return estimates.estimate_amount_quantiles(read_fact(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the raw feed without computing a count for every account."""
    return estimates.find_heavy_hitter_accounts(read_raw(spark, data_dir))


def approx_known_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a Bloom filter of warehouse ids and probe it for raw ids that can skip the merge."""
    blocks_df = id_filter.build_bloom_filter(read_fact(spark, data_dir))
    stored_blocks_df = replace_table(blocks_df, output or create_scratch_folder(spark))
    return id_filter.probe_bloom_filter(read_raw(spark, data_dir), stored_blocks_df)
