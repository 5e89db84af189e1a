"""Exact amount percentiles, computed without sorting a whole group or holding it in memory."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.money import fraction
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize

# Output column name -> quantile, in thousandths.
PERCENTILES = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}

# Log-scale buckets are 0.5% wide, so all possible amounts fit in fewer than 15,000 buckets.
_BUCKETS_PER_LOG_UNIT = 200


def compute_exact_percentiles(
    fact: DataFrame,
    keys: Sequence[str] = ("category", "currency"),
    threshold: Decimal = rules.LARGE_AMOUNT,
) -> DataFrame:
    """Compute each group's nearest-rank ``PERCENTILES`` and share of amounts >= ``threshold``.

    The first pass builds a histogram to locate the bucket containing each percentile. The second
    pass counts the rows per distinct amount in those buckets only.
    """
    bucket = F.floor(
        F.signum("amount") * F.log1p(F.abs("amount")) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = fact.select(*keys, "amount", bucket.alias("band"))
    bucket_keys = [*keys, "band"]

    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*bucket_keys).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("amount") >= threshold).alias("large"),
    )
    bucket_stats = histogram.select(
        *bucket_keys,
        "rows",
        (F.sum("rows").over(group_window.orderBy("band")) - F.col("rows")).alias(
            "below"
        ),
        F.sum("rows").over(group_window).alias("transaction_count"),
        F.sum("large").over(group_window).alias("large_count"),
    )
    ranks = {
        name: F.expr(f"(transaction_count * {thousandths} + 999) div 1000")
        for name, thousandths in PERCENTILES.items()
    }
    contains_percentile = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("below")).between(1, F.col("rows")),
    )
    target_buckets = materialize(bucket_stats.filter(contains_percentile).drop("rows"))

    amount_counts = (
        skew_aware_join(bucketed, target_buckets, bucket_keys)
        .groupBy(*target_buckets.columns, "amount")
        .count()
    )
    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy("amount")
    )
    percentile_aggs = (
        F.min(F.when(F.col("reached") >= rank, F.col("amount"))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        amount_counts.withColumn("reached", cumulative_count)
        .groupBy(*keys, "transaction_count")
        .agg(
            *percentile_aggs,
            fraction(F.max("large_count"), "transaction_count").alias("large_share"),
        )
    )
