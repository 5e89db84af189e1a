"""Strategies for merging a batch into a table: upsert by key and replace by date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_aware_join
from tallymill.schemas import conform


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing all existing rows with a matching key.

    ``batch`` must have one row per key. Null keys match each other, so reruns are idempotent.
    """
    unchanged_df = skew_aware_join(target, batch.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(conform(batch, target.schema))


def replace_dates(
    target: DataFrame, batches: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """For each run in date order, delete the rows for its run date and append its batch.

    ``batches`` holds the rows of all runs, identified by ``run_date``. A batch may include rows
    for other dates. All runs are applied in a single pass without a shuffle.
    """
    unchanged_df = target.filter(~is_date_in(run_dates))
    return unchanged_df.unionByName(
        conform(drop_superseded_rows(batches, run_dates), target.schema)
    )


def drop_superseded_rows(batches: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the given runs' rows, except those whose date a later one of these runs overwrites."""
    is_superseded = is_date_in(run_dates) & (F.col("date") > F.col("run_date"))
    return batches.filter(is_date_in(run_dates, "run_date") & ~is_superseded)


def is_date_in(dates: Sequence[date], date_col: str = "date") -> Column:
    """Return whether ``date_col`` is in ``dates``. A null date yields false rather than null."""
    return F.col(date_col).isNotNull() & F.col(date_col).isin(list(dates))
