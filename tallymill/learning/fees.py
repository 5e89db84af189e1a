"""Imputation of missing fees from historical fee rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.money import fraction
from tallymill.functions.predicates import has_valid_amount
from tallymill.operators.joins import join_null_safe, skew_aware_join
from tallymill.runtime.scratch import materialize
from tallymill.schemas import MONEY

_FEE_RATE_KEYS = ("category", "currency")

# Histogram bin width. Rates are clamped to [-1, 1], which bounds the number of bins per group.
_RATE_STEP = 1e-5

# Pseudocount of rows at the base rate, which shrinks each merchant's surcharge towards 0.
_PRIOR_ROWS = 2


def impute_fees(fact: DataFrame, cut_off: date, max_pull: float = 0.0005) -> DataFrame:
    """Add ``predicted_rate`` and ``filled_fee`` to non-training rows with a positive amount.

    The predicted rate is a base rate plus the merchant's smoothed mean surcharge. The base rate is
    the median for the category and currency before ``cut_off``, falling back to the category
    median, then the global median. Medians make it robust to erroneous fees. Each row's residual
    from the base rate is clipped to +/- ``max_pull`` when estimating the surcharge.
    """
    df = fact.filter(has_valid_amount()).withColumn(
        "rate", fraction("fee_amount", "amount")
    )
    is_training = ((F.col("date") < cut_off) & F.col("rate").isNotNull()).eqNullSafe(
        True
    )
    train_df = df.filter(is_training)
    holdout_df = df.filter(~is_training)
    base_rates = materialize(_resolve_fee_rates(df, _median_rates(train_df)))

    residual = _clamp(F.col("rate") - F.col("tariff"), max_pull)
    surcharge = (F.sum(residual) / (F.count("*") + _PRIOR_ROWS)).alias("surcharge")
    surcharges = materialize(
        skew_aware_join(train_df, base_rates, _FEE_RATE_KEYS)
        .groupBy("merchant")
        .agg(surcharge)
    )

    joined_df = skew_aware_join(
        skew_aware_join(holdout_df, base_rates, _FEE_RATE_KEYS),
        surcharges,
        ["merchant"],
        "left",
    )
    rate = F.col("tariff") + F.coalesce(F.round("surcharge", 9), F.lit(0))
    fee = F.coalesce("fee_amount", (F.col("amount") * rate).try_cast(MONEY))
    return joined_df.select(
        *fact.columns, rate.alias("predicted_rate"), fee.alias("filled_fee")
    )


def _median_rates(train_df: DataFrame) -> DataFrame:
    """Compute the median rate at each rollup level; ``depth`` is the number of grouping keys."""
    rate_bin = F.round(_clamp(F.col("rate"), 1) / _RATE_STEP).alias("step")
    counts = train_df.groupBy("category", "currency", rate_bin).count()
    depth = 2 - F.grouping("category") - F.grouping("currency")
    histograms = counts.rollup("step", "category", "currency").agg(
        depth.alias("depth"), F.sum("count").alias("rows")
    )
    keys = ["depth", "category", "currency"]
    window = Window.partitionBy(*keys)
    is_upper_half = 2 * F.sum("rows").over(window.orderBy("step")) >= F.sum(
        "rows"
    ).over(window)
    upper_half = (
        histograms.filter("step IS NOT NULL")
        .withColumn("upper", is_upper_half)
        .filter("upper")
    )
    return materialize(
        upper_half.groupBy(*keys).agg((F.min("step") * _RATE_STEP).alias("median"))
    )


def _resolve_fee_rates(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Return the most specific median available for each category and currency in ``df``."""
    by_pair = medians.filter("depth = 2").selectExpr(
        "category", "currency", "median AS of_pair"
    )
    by_category = medians.filter("depth = 1").selectExpr(
        "category", "median AS of_category"
    )
    global_median = medians.filter("depth = 0").select("median").scalar()
    default_rate = F.lit(float(rules.LOWEST_FEE_RATE + rules.HIGHEST_FEE_RATE) / 2)
    joined_df = join_null_safe(
        df.select(*_FEE_RATE_KEYS).distinct(), by_pair, _FEE_RATE_KEYS, "left"
    )
    return join_null_safe(joined_df, by_category, ["category"], "left").select(
        *_FEE_RATE_KEYS,
        F.coalesce("of_pair", "of_category", global_median, default_rate).alias(
            "tariff"
        )
    )


def _clamp(value: Column, bound: float) -> Column:
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), value))
