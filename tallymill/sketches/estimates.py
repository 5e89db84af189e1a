"""Distinct counts, quantiles and heavy hitters from Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start, period_labels
from tallymill.functions.money import from_cents, to_cents
from tallymill.functions.predicates import has_values

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**13 hashes, or 64 KB, give a standard error of 1.1%.
_THETA_LOG_SIZE = 13

# A rank error of about 0.14% with 99% confidence.
_KLL_SIZE = 2048

# A frequent-items sketch overcounts by less than this factor times (row count / counter count).
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def build_account_sketches(fact_df: DataFrame) -> DataFrame:
    """Build a bounded-size sketch of the active accounts in each category and month.

    A theta sketch retains the smallest hashes, so, unlike with HyperLogLog, the estimate is
    independent of row order, partitioning and duplicates.
    """
    return (
        fact_df.filter(has_values("date", "account_id"))
        .groupBy("category", month_start())
        .agg(
            F.count("*").alias("transaction_count"),
            F.theta_sketch_agg(F.xxhash64("account_id"), _THETA_LOG_SIZE).alias(
                "accounts"
            ),
        )
    )


def active_accounts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts per category by month, by quarter and over all time.

    ``sketches_df`` is the output of ``build_account_sketches``.
    """
    labels = period_labels("month_start")
    periods = F.array(labels["month"], labels["quarter"], labels["all"])
    merged_sketch = F.theta_union_agg("accounts", _THETA_LOG_SIZE)
    return (
        sketches_df.withColumn("period_label", F.explode(periods))
        .groupBy("category", "period_label")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.theta_sketch_estimate(merged_sketch).alias("active_accounts"),
        )
    )


def estimate_amount_quantiles(
    fact_df: DataFrame, keys: Sequence[str] = ("merchant", "currency")
) -> DataFrame:
    """Estimate ``QUANTILES`` per group. The sketch stores cents, so each is an observed amount."""
    sketch = F.kll_sketch_agg_bigint(to_cents("amount"), _KLL_SIZE)
    quantiles_df = fact_df.groupBy(*keys).agg(
        F.count("*").alias("transaction_count"),
        F.kll_sketch_get_quantile_bigint(sketch, F.lit([*QUANTILES.values()])).alias(
            "cents"
        ),
    )
    quantile_cols = (
        from_cents(F.col("cents")[i]).alias(name) for i, name in enumerate(QUANTILES)
    )
    return quantiles_df.select(*keys, "transaction_count", *quantile_cols)


def find_heavy_hitter_accounts(
    raw_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all accounts with at least ``min_share`` of the rows, and none with under half that.

    Each task keeps a fixed number of counters. These are merged in two stages so that no single
    task receives every partial sketch. Estimation error is at most a quarter of ``min_share``.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR * 4 / min_share)
    partial_df = (
        raw_df.filter(has_values("account_id"))
        .select(
            "account_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(account_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that an empty feed, which has no sketches to combine, yields no row.
    merged_df = partial_df.groupBy(F.lit("feed")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged_df.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_counters})"))
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(
            F.col("item").alias("account_id"), F.col("count").alias("estimated_rows")
        )
    )
