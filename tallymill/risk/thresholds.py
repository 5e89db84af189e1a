"""Large-amount thresholds fitted to the data by sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import to_cents
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize

# Prevents floating-point error from clipping an amount that is exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12

# Per-group state carried between iterations.
_STATE_COLUMNS = ("transaction_count", "lowest", "rounds", "converged")


def compute_sigma_clipped_thresholds(
    fact_df: DataFrame,
    keys: Sequence[str] = ("category", "currency"),
    num_stddevs: float = 4,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute each group's mean plus ``num_stddevs`` standard deviations, excluding outliers.

    Amounts above the threshold are clipped until an iteration removes nothing or
    ``max_iterations`` is reached. The table is scanned once to count rows per distinct amount, and
    all iterations run on those counts. Group state is materialized between iterations. Amounts are
    shifted by the group minimum to keep the sums of squares small.
    """
    counts_df = materialize(
        fact_df.groupBy(*keys, to_cents("amount").alias("cents")).count()
    )
    state_df = counts_df.groupBy(*keys).agg(
        F.sum("count").alias("transaction_count"),
        F.min("cents").alias("lowest"),
        F.lit(float("inf")).alias("cutoff"),
        F.lit(0).alias("rounds"),
        F.lit(False).alias("converged"),
    )
    for _ in range(max_iterations):
        state_df = _clip_once(
            _filter_within_cutoff(counts_df, state_df, keys), keys, num_stddevs
        )

    final_groups = _filter_within_cutoff(counts_df, state_df, keys).groupBy(
        *keys, *_STATE_COLUMNS, "limit"
    )
    return final_groups.agg(F.sum("count").alias("kept")).select(
        *keys,
        "transaction_count",
        ((F.col("lowest") + F.col("limit")) / 100).alias("threshold"),
        (F.col("transaction_count") - F.col("kept")).alias("above_count"),
        "rounds",
        "converged",
    )


def _filter_within_cutoff(
    counts_df: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep amounts within their group's cutoff, adding their ``excess`` over the group minimum."""
    excess = (F.col("cents") - F.col("lowest")).cast("double")
    amounts_df = skew_aware_join(counts_df, materialize(state_df), keys).withColumn(
        "excess", excess
    )
    return amounts_df.filter("excess <= cutoff")


def _clip_once(
    inliers_df: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Compute each group's next ``limit`` and ``cutoff``. Converged groups are unchanged."""
    excess = F.col("excess")
    n, total, sum_squares = (
        F.sum(F.col("count") * term) for term in (1, excess, excess * excess)
    )
    scaled_stddev = F.sqrt(F.greatest(n * sum_squares - total * total, F.lit(0)))
    stats_df = inliers_df.groupBy(*keys, *_STATE_COLUMNS).agg(
        ((total + num_stddevs * scaled_stddev) / n).alias("limit"),
        F.max(excess).alias("highest"),
    )
    return stats_df.withColumns(
        {
            "rounds": F.col("rounds") + (~F.col("converged")).cast("int"),
            "converged": F.col("highest") <= F.col("limit") * _TOLERANCE_FACTOR,
            "cutoff": F.least("highest", F.col("limit") * _TOLERANCE_FACTOR),
        }
    )
