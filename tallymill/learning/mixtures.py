"""Exponential mixture model for the small, medium and large payment tiers."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.predicates import has_valid_amount
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.sources.tables import create_small_dataframe

_TIERS_SCHEMA = schemas.layout(
    tier=schemas.INT, tier_share=schemas.DOUBLE, mean_amount=schemas.DOUBLE
)

# A mixture component: (mean amount, share of payments).
Tier = tuple[float, float]


def fit_tiers(
    fact: DataFrame,
    initial_tiers: Mapping[float, float] = rules.AMOUNT_TIERS,
    iterations: int = 10,
) -> DataFrame:
    """Fit each tier's share and mean by expectation-maximization, starting at ``initial_tiers``.

    The table is scanned once to count each distinct positive amount, and every iteration is one
    aggregation over those counts. Returns an empty DataFrame if there are no positive amounts.
    """
    spark = fact.sparkSession
    tiers = list(initial_tiers.items())
    with scratch_scope(spark):
        valid_df = fact.filter(has_valid_amount())
        counts = materialize(
            valid_df.groupBy(F.col("amount").cast("double").alias("x")).count()
        )
        if counts.isEmpty():
            return create_small_dataframe(spark, [], _TIERS_SCHEMA)
        for _ in range(iterations):
            tiers = _run_em_step(counts, tiers)
    rows = (
        {"tier": tier_id, "tier_share": share, "mean_amount": mean}
        for tier_id, (mean, share) in enumerate(tiers, start=1)
    )
    return create_small_dataframe(spark, rows, _TIERS_SCHEMA)


def _run_em_step(counts: DataFrame, tiers: list[Tier]) -> list[Tier]:
    """Run one EM iteration: soft-assign each amount ``x`` to the tiers, then re-estimate them."""
    x = F.col("x")
    log_densities = [_log_weighted_density(x, tier) for tier in tiers]
    # Subtract the maximum log density so the densities of a huge amount do not all underflow to 0.
    densities = {
        f"density_{i}": F.exp(log - F.col("peak"))
        for i, log in enumerate(log_densities)
    }
    density_df = counts.withColumn(
        "peak", F.array_max(F.array(*log_densities))
    ).withColumns(densities)

    scale = F.col("count") / sum(map(F.col, densities))
    soft_counts = [F.col(name) * scale for name in densities]
    tier_counts, amount_sums = density_df.agg(
        F.array(*map(F.sum, soft_counts)),
        F.array(*(F.sum(count * x) for count in soft_counts)),
    ).first()
    return [
        (amount_sum / count if amount_sum else mean, count / sum(tier_counts))
        for count, amount_sum, (mean, _) in zip(tier_counts, amount_sums, tiers)
    ]


def _log_weighted_density(x: Column, tier: Tier) -> Column:
    mean, share = tier
    return (math.log(share) - math.log(mean) if share else -math.inf) - x / mean
