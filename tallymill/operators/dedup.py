"""Deduplication and duplicate detection by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import fits_broadcast, skew_aware_join
from tallymill.operators.sieve import split_by_bloom_filter
from tallymill.runtime.scratch import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    order: Sequence[Column | str] = ("ingest_seq",),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare as equal.

    Spark also applies the group limit before the shuffle, so each input partition shuffles at
    most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_staged(staged_df: DataFrame) -> DataFrame:
    """Return the latest staged row for each transaction, which is the one that gets loaded."""
    return first_per_key(staged_df, order=[F.desc("stage_seq")])


def find_duplicate_id_rows(
    df: DataFrame,
    crowded: Callable[[], Column | None] | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Return all rows whose non-null transaction id occurs more than once.

    ``observation`` records whether these rows are a ``minority``. If so, most unique rows are
    filtered out before the shuffle, even when the duplicate ids are too large to broadcast.
    ``crowded`` supplies the hot key predicate, as in ``skew_aware_join``.
    """
    keys = ["transaction_id"]
    observation = observation or Observation()
    df = df.filter("transaction_id IS NOT NULL")
    is_minority = F.expr("sum(count) < 2 * count_if(count = 1) AS minority")
    counts = df.groupBy(*keys).count().observe(observation, is_minority)
    duplicate_ids = materialize(counts.filter("count > 1").select(*keys))
    if observation.get["minority"] and not fits_broadcast(duplicate_ids):
        df, _ = split_by_bloom_filter(df, duplicate_ids, keys)
    return skew_aware_join(df, duplicate_ids, keys, "left_semi", crowded)
