"""Standard summary reports.

Stored rows are counted as is, and amounts are summed without currency conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.money import mean_amount, percentage, total, sum_or_zero
from tallymill.functions.predicates import has_known_merchant, is_flagged
from tallymill.operators.joins import join_null_safe
from tallymill.operators.ordered import sort_evenly
from tallymill.runtime.scratch import materialize
from tallymill.schemas import MONEY, MONEY_TOTAL

RISK_COLUMNS = (
    "transaction_id",
    "date",
    "merchant",
    "category",
    "amount",
    "currency",
    "account_id",
)


def volume_desc_order(
    tiebreaker_col: str, volume_col: str = "total_volume"
) -> list[Column]:
    """Return the report sort order: volume descending, then tiebreaker ascending, nulls last."""
    return [F.desc(volume_col), F.asc_nulls_last(tiebreaker_col)]


def count_and_volume() -> list[Column]:
    """Return the transaction count and total volume aggregates shared by most reports."""
    return [
        F.count("*").alias("transaction_count"),
        total("amount").alias("total_volume"),
    ]


def summarize_categories(fact: DataFrame) -> DataFrame:
    """Compute count, volume, mean, fees, net volume and share of total volume per category."""
    totals = _category_totals(fact)
    # Sum every measure so Spark can reuse the aggregation's shuffle instead of rescanning.
    measure_sums = (
        F.sum(name).alias(name) for name in totals.columns if name != "category"
    )
    grand_totals = totals.agg(F.struct(*measure_sums)).scalar()
    summary = _with_mean_and_volume_pct(
        totals, ["category"], grand_totals["total_volume"].cast(MONEY_TOTAL)
    )
    return summary.orderBy(*volume_desc_order("category"))


def summarize_days(fact: DataFrame) -> DataFrame:
    """Compute the category summary per business date. Null dates form their own group."""
    totals = materialize(_category_totals(fact, "date"))
    daily_volumes = totals.groupBy("date").agg(
        total("total_volume").alias("day_volume")
    )
    with_day_volume = join_null_safe(totals, daily_volumes, ["date"])
    return _with_mean_and_volume_pct(
        with_day_volume, ["date", "category"], F.col("day_volume")
    )


def merchant_totals(fact: DataFrame) -> DataFrame:
    """Aggregate count, volume and fees per known merchant. Totals are additive across batches."""
    by_merchant = fact.filter(has_known_merchant()).groupBy("merchant")
    return by_merchant.agg(*count_and_volume(), total("fee_amount").alias("total_fees"))


def with_merchant_means(totals: DataFrame) -> DataFrame:
    """Add the mean amount to ``merchant_totals`` output and select the merchant report columns."""
    return totals.select(
        "merchant", "transaction_count", "total_volume", _mean(), "total_fees"
    )


def summarize_merchants(fact: DataFrame) -> DataFrame:
    """Compute count, volume, mean and fees per known merchant."""
    return with_merchant_means(merchant_totals(fact))


def get_top_merchants(
    summary: DataFrame, top_n: int = rules.TOP_MERCHANTS
) -> DataFrame:
    """Return the ``top_n`` rows of a merchant summary by gross volume."""
    if top_n < 0:
        raise ValueError(f"top_n must not be negative: {top_n}")
    return summary.orderBy(*volume_desc_order("merchant")).limit(top_n)


def get_flagged_transactions(fact: DataFrame) -> DataFrame:
    """Return rows whose stored large-transaction flag is set, ordered by amount descending."""
    # A global sort reads its input twice, so shuffle the few flagged rows first to avoid a rescan.
    flagged = fact.filter(is_flagged()).select(*RISK_COLUMNS).hint("rebalance")
    return sort_evenly(flagged, volume_desc_order("transaction_id", "amount"))


def compute_executive_summary(fact: DataFrame) -> DataFrame:
    """Compute count, volume, mean, flagged count and top merchant as one row, in a single scan."""
    per_merchant = fact.groupBy("merchant").agg(
        *count_and_volume(), F.count_if(is_flagged()).alias("flagged_count")
    )
    sort_key = F.struct(-F.col("total_volume"), "merchant", "total_volume")
    grand_totals = per_merchant.agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("transaction_count"),
        sum_or_zero("total_volume").alias("total_volume"),
        F.coalesce(F.sum("flagged_count"), F.lit(0)).alias("flagged_count"),
        F.min(F.when(has_known_merchant(), sort_key)).alias("top"),
    )
    return grand_totals.select(
        "transaction_count",
        "total_volume",
        F.coalesce(_mean(), F.lit(0).cast(MONEY)).alias("avg_transaction"),
        "flagged_count",
        F.col("top.merchant").alias("top_merchant"),
        F.col("top.total_volume").alias("top_merchant_volume"),
    )


def _category_totals(fact: DataFrame, *extra_keys: str) -> DataFrame:
    return fact.groupBy(*extra_keys, "category").agg(
        *count_and_volume(),
        total("fee_amount").alias("total_fees"),
        total("net_amount").alias("net_volume"),
    )


def _with_mean_and_volume_pct(
    totals: DataFrame, keys: list[str], overall_volume: Column
) -> DataFrame:
    return totals.select(
        *keys,
        "transaction_count",
        "total_volume",
        _mean(),
        "total_fees",
        "net_volume",
        percentage("total_volume", overall_volume).alias("volume_pct"),
    )


def _mean() -> Column:
    return mean_amount("total_volume", "transaction_count").alias("avg_transaction")
