"""Null-safe and skew-aware joins."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallymill.operators.skew import find_crowded
from tallymill.runtime import storage
from tallymill.runtime.session import broadcast_limit

# Number of salt buckets, which caps how many tasks a single hot key is spread across.
_SALTS = 1024

# In-memory size of a value, excluding variable-length data and regardless of file compression.
_VALUE_BYTES = 8
_OF_VARYING_SIZE = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    crowded: Callable[[], Column | None] | None = None,
) -> DataFrame:
    """Run a null-safe join of skewed ``rows`` to a file-backed ``table`` with few rows per key.

    ``table`` is broadcast if it passes ``fits_broadcast``. Otherwise, the hot keys of ``rows`` are
    salted and the matching rows of ``table`` are replicated for each salt. Adaptive query execution
    alone is not enough: it detects skew by compressed size, which is small for repetitive rows, and
    it does not split a skewed join whose output partitioning is reused downstream.

    ``table`` may be filtered or aggregated after its scan, but must not grow. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``. ``crowded`` overrides ``find_crowded(rows, keys)``
    when the caller already has the hot key predicate, such as when joining the same rows in a loop.
    """
    if fits_broadcast(table):
        return join_null_safe(rows, F.broadcast(table), keys, how)
    # Force a sort-merge join; otherwise the planner would broadcast based on compressed size alone.
    table = table.hint("merge")
    is_hot_key = crowded() if crowded else find_crowded(rows, keys)
    if is_hot_key is None:
        return join_null_safe(rows, table, keys, how)
    num_salts = F.when(is_hot_key, _SALTS).otherwise(1)
    # The input partition id spreads out even identical rows and is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's file size and estimated in-memory size fit the broadcast limit."""
    limit = broadcast_limit(table.sparkSession)
    file_bytes = 0
    for file_bytes in accumulate(storage.iter_input_file_sizes(table)):
        if file_bytes > limit:
            break
    if not 0 < file_bytes <= limit:
        return False
    varlen_cols = (
        f.name for f in table.schema if isinstance(f.dataType, _OF_VARYING_SIZE)
    )
    varlen_sql = "".join(
        f" + coalesce(sum(octet_length(string(`{c}`))), 0)" for c in varlen_cols
    )
    [(size,)] = table.selectExpr(
        f"count(*) * {len(table.schema) * _VALUE_BYTES}{varlen_sql}"
    ).collect()
    return size <= limit
