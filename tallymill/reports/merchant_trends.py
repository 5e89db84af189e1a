"""Merchant growth, ranking, volume concentration and payment status reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.dates import month_start
from tallymill.functions.money import fraction, sum_or_zero
from tallymill.functions.predicates import (
    has_known_merchant,
    has_status,
    has_valid_amount,
    has_values,
)
from tallymill.functions.text import standard_name
from tallymill.operators.dedup import first_per_key
from tallymill.operators.joins import join_null_safe, skew_aware_join
from tallymill.operators.ordered import (
    group_sum,
    with_large_group_measures,
    running_count,
    running_sum,
)
from tallymill.reports.summaries import (
    count_and_volume,
    volume_desc_order,
    merchant_totals,
)
from tallymill.runtime.scratch import materialize


def compute_monthly_growth(fact: DataFrame) -> DataFrame:
    """Compare each merchant's monthly volume with exactly 1 and 12 calendar months earlier."""
    month_number = F.year("month_start") * 12 + F.month("month_start")
    merchant_window = Window.partitionBy("merchant").orderBy("month_number")

    def prior_volume(months_ago: int) -> Column:
        return F.max("total_volume").over(
            merchant_window.rangeBetween(-months_ago, -months_ago)
        )

    def growth(prior_col: str) -> Column:
        return fraction(F.col("total_volume") - F.col(prior_col), prior_col)

    monthly = _aggregate_by_month(fact, "merchant").withColumn(
        "month_number", month_number
    )
    with_prior_volumes = monthly.select(
        "merchant",
        "month_start",
        "total_volume",
        prior_volume(1).alias("prior_month_volume"),
        prior_volume(12).alias("prior_year_volume"),
    )
    return with_prior_volumes.withColumns(
        {
            "month_growth": growth("prior_month_volume"),
            "year_growth": growth("prior_year_volume"),
        }
    )


def rank_monthly_merchants(
    fact: DataFrame, top_n: int = rules.TOP_MERCHANTS
) -> DataFrame:
    """Return the top merchants by volume per category and month, with their prior-month rank.

    To avoid ranking every merchant in a month, the prior rank is computed by counting the merchants
    that sorted at or above each top merchant in the prior month. Each task compares its rows with
    at most ``top_n`` merchants per group.
    """
    group_keys = ["month_start", "category"]
    merchant_keys = [*group_keys, "merchant"]
    monthly = materialize(_aggregate_by_month(fact, "category", "merchant"))
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(*volume_desc_order("merchant"))
    )
    top_merchants = materialize(
        monthly.withColumn("place", rank).filter(F.col("place") <= top_n)
    )

    prior_lookup = top_merchants.withColumn(
        "month_start", F.add_months("month_start", -1)
    ).select(*merchant_keys)
    prior_totals = join_null_safe(monthly, prior_lookup, merchant_keys, "left_semi")
    sort_key = F.struct(-F.col("total_volume"), "merchant")
    merchant_pairs = skew_aware_join(
        monthly.select(*group_keys, sort_key.alias("rival")),
        materialize(prior_totals.select(*merchant_keys, sort_key.alias("own"))),
        group_keys,
    )
    prior_ranks = (
        merchant_pairs.filter("rival <= own")
        .groupBy(
            F.add_months("month_start", 1).alias("month_start"), "category", "merchant"
        )
        .agg(F.count("*").cast("int").alias("prior_place"))
    )
    return join_null_safe(top_merchants, prior_ranks, merchant_keys, "left").select(
        *group_keys,
        "place",
        "merchant",
        "transaction_count",
        "total_volume",
        "prior_place"
    )


def compute_volume_concentration(fact: DataFrame) -> DataFrame:
    """Rank all known merchants by volume and compute their individual and cumulative shares."""
    ranked = with_large_group_measures(
        merchant_totals(fact).select("merchant", "total_volume"),
        [],
        volume_desc_order("merchant"),
        place=running_count(),
        so_far=running_sum("total_volume"),
        overall=group_sum("total_volume"),
    )
    return ranked.select(
        "merchant",
        "place",
        "total_volume",
        fraction("total_volume", "overall").alias("volume_share"),
        fraction("so_far", "overall").alias("cumulative_share"),
    )


def compute_status_rates(raw: DataFrame) -> DataFrame:
    """Compute status counts and failure metrics per merchant from each payment's latest record."""
    latest = first_per_key(
        raw.filter(has_values("transaction_id")), order=[F.desc("ingest_seq")]
    )
    # Pre-aggregate on the raw values so that far fewer strings need normalizing.
    raw_totals = latest.groupBy("merchant", "status").agg(
        F.count("*").alias("payments"),
        sum_or_zero("amount", has_valid_amount()).alias("volume"),
    )

    def count_payments(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("payments")).otherwise(0))

    completed, pending, failed = map(has_status, rules.STATUSES)
    normalized_merchant = standard_name(
        F.coalesce("merchant", F.lit(rules.UNKNOWN_MERCHANT))
    )
    return raw_totals.groupBy(normalized_merchant.alias("merchant")).agg(
        count_payments(completed).alias("completed_count"),
        count_payments(pending).alias("pending_count"),
        count_payments(failed).alias("failed_count"),
        count_payments(~(completed | pending | failed)).alias("other_count"),
        sum_or_zero("volume", failed).alias("failed_volume"),
        fraction(
            count_payments(failed), count_payments(failed) + count_payments(completed)
        ).alias("failure_rate"),
    )


def _aggregate_by_month(fact: DataFrame, *keys: str) -> DataFrame:
    eligible = fact.filter(has_values("date") & has_known_merchant())
    return eligible.groupBy(month_start(), *keys).agg(*count_and_volume())
