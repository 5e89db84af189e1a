"""Data skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config for the row count at which a key is considered hot.
SKEW_THRESHOLD_CONF = "spark.tallymill.crowdedRows"
_DEFAULT_SKEW_THRESHOLD = 200_000

# Expected number of sampled rows for a key exactly at the threshold.
_SAMPLES_PER_HOT_KEY = 100

# Caps the number of hot keys. Any key cut off by the cap has at most 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def find_crowded(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a never-null predicate for the hot keys in ``rows``, or ``None`` if there are none.

    Hot keys are detected from a small sample of the key columns. Sampling only determines a row's
    execution path through a join or window: every row is processed, and the result is the same.
    The predicate can also be applied to other tables with the same key columns.
    """
    cast_keys = (
        f"CAST(`{key}` AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    threshold = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(_DEFAULT_SKEW_THRESHOLD))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts = (
        rows.selectExpr(f"{key_hash} AS hash")
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    hashes = ", ".join(f"{row.hash}L" for row in hot_keys.take(_MAX_HOT_KEYS))
    return F.expr(f"{key_hash} IN ({hashes})") if hashes else None
