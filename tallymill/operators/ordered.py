"""Window functions over groups that are too large for a single task.

A standard window sends all rows of a group to one task. This module range-partitions the rows into
evenly sized *slices*, evaluates the window within each slice, and uses one summary row per slice to
propagate results across partition boundaries. The results are identical to a standard window's.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.operators.joins import join_null_safe
from tallymill.operators.skew import find_crowded
from tallymill.runtime.scratch import materialize

SLICE = "_slice"

Order = Sequence[Column | str]


class Measure(NamedTuple):
    """A window function decomposed for evaluation across slices."""

    local: Callable[[WindowSpec], Column]
    """Computes the value within a single slice or an unsliced group."""
    summary: Column
    """The partial aggregate of a slice, used by the group's other slices."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries of its group's slices."""
    combine: Callable[[Column, Column], Column]
    """Combines the local value with the carry-over value, which may be null."""


def running_sum(value: Column | str) -> Measure:
    """Return a measure for the cumulative sum of ``value``, which must be non-null."""
    return Measure(
        lambda rows: F.sum(value).over(_cumulative_frame(rows, 0)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_count() -> Measure:
    """Return a measure for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> Measure:
    """Return a measure for the cumulative minimum of ``value``, ignoring nulls."""
    return Measure(
        lambda rows: F.min(value).over(_cumulative_frame(rows, 0)),
        F.min(value),
        lambda summary, window: F.min(summary).over(_cumulative_frame(window, -1)),
        F.least,
    )


def group_sum(value: Column | str) -> Measure:
    """Return a measure for the sum of ``value`` over the whole group."""
    return Measure(
        lambda rows: F.sum(value).over(
            _cumulative_frame(rows, Window.unboundedFollowing)
        ),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda local, carry: F.coalesce(carry, local),
    )


def lag(value: Column) -> Measure:
    """Return a measure for the previous row's ``value``, a struct that must sort in row order."""
    return Measure(
        lambda rows: F.lag(value).over(rows),
        F.max(value),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def lead(value: Column) -> Measure:
    """Return a measure for the next row's ``value``, a struct that must sort in row order."""
    return Measure(
        lambda rows: F.lead(value).over(rows),
        F.min(value),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def sort_evenly(rows: DataFrame, order: Order) -> DataFrame:
    """Sort like ``orderBy``, but spread large runs of tied rows across tasks."""
    return _with_partition_id(rows).orderBy(*order, "_origin").drop("_origin")


def repartition_by_range_evenly(rows: DataFrame, order: Order) -> DataFrame:
    """Repartition like ``repartitionByRange``, but spread large runs of tied rows across tasks."""
    return (
        _with_partition_id(rows).repartitionByRange(*order, "_origin").drop("_origin")
    )


def slice_groups(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Assign each row a slice id, materializing the result to keep the boundaries stable."""
    partitioned = repartition_by_range_evenly(rows, [*keys, *order])
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))


def with_measures(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Measure
) -> DataFrame:
    """Add a column per measure, across slices if ``rows`` is sliced or over a standard window."""
    if SLICE not in rows.columns:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: m.local(group_window) for name, m in measures.items()}
        )

    slice_keys = [*keys, SLICE]
    summaries = rows.groupBy(*slice_keys).agg(
        *(m.summary.alias(name) for name, m in measures.items())
    )
    window = Window.partitionBy(*keys).orderBy(SLICE)
    neighbour = F.coalesce(F.lag(SLICE).over(window), F.lead(SLICE).over(window))
    carry = F.struct(
        *(m.carry(F.col(name), window).alias(name) for name, m in measures.items())
    )
    carry_df = summaries.select(
        *slice_keys, neighbour.alias("_neighbour"), carry.alias("_carry")
    )
    # Only the first and last group of a slice can cross a partition boundary, so at most two rows
    # per shuffle partition are broadcast, regardless of data size.
    boundary_df = F.broadcast(
        carry_df.filter("_neighbour IS NOT NULL").drop("_neighbour")
    )

    local_window = Window.partitionBy(*slice_keys).orderBy(*order)
    local_df = rows.withColumns(
        {name: m.local(local_window) for name, m in measures.items()}
    )
    combined = {
        name: m.combine(F.col(name), F.col("_carry")[name])
        for name, m in measures.items()
    }
    return (
        join_null_safe(local_df, boundary_df, slice_keys, "left")
        .withColumns(combined)
        .drop("_carry")
    )


def with_large_group_measures(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Measure
) -> DataFrame:
    """Add measures over groups that are all expected to be large. Empty ``keys`` means one group."""
    return with_measures(slice_groups(rows, keys, order), keys, order, **measures).drop(
        SLICE
    )


def with_row_number(rows: DataFrame, order: Order, col_name: str) -> DataFrame:
    """Add a global 1-based row number by ``order``. Unlike a measure, this needs one shuffle."""
    sorted_df = repartition_by_range_evenly(rows, order).sortWithinPartitions(*order)
    # These ids are consecutive within a slice, so a per-slice offset converts them to row numbers.
    id_cols = {SLICE: F.spark_partition_id(), col_name: F.monotonically_increasing_id()}
    sliced = materialize(sorted_df.withColumns(id_cols))
    stats = sliced.groupBy(SLICE).agg(
        F.count("*").alias("rows"), F.max(col_name).alias("last")
    )
    offset = F.sum("rows").over(_cumulative_frame(Window.orderBy(SLICE), 0)) - F.col(
        "last"
    )
    joined = sliced.join(
        F.broadcast(stats.select(SLICE, offset.alias("_shift"))), SLICE
    )
    return joined.withColumn(col_name, F.col(col_name) + F.col("_shift")).drop(
        SLICE, "_shift"
    )


def apply_per_ordered_group(
    rows: DataFrame, key: str, order: Order, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must be built on ``with_measures``, slicing only the hot keys."""
    is_hot_key = find_crowded(rows, [key])
    if is_hot_key is None:
        return transform(rows)
    sliced = slice_groups(rows.filter(is_hot_key), [key], order)
    return transform(rows.filter(~is_hot_key)).unionByName(
        transform(sliced).drop(SLICE)
    )


def _with_partition_id(rows: DataFrame) -> DataFrame:
    # The input partition id spreads out even identical rows and is stable across task retries.
    return rows.withColumn("_origin", F.spark_partition_id())


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
