"""Rule-based alerts on the fact table.

Rules pre-aggregate an account's rows by day before applying window functions. Each window partition
therefore holds at most one row per calendar day, regardless of the account's transaction count.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.money import fraction, total, sum_or_zero
from tallymill.functions.predicates import (
    has_known_merchant,
    has_valid_amount,
    has_values,
    is_flagged,
)
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize
from tallymill.schemas import MONEY_TOTAL


def detect_split_payments(
    fact: DataFrame, threshold: Decimal = rules.LARGE_AMOUNT, window_days: int = 3
) -> DataFrame:
    """Find rolling windows where an account's sub-threshold payments total ``threshold`` or more.

    Each window spans ``window_days`` days. Currencies are evaluated separately, and duplicate
    records of a payment count once.
    """
    day_keys = ["account_id", "currency", "date"]
    below_threshold = fact.filter(has_values(*day_keys) & (F.col("amount") < threshold))
    payments = below_threshold.select(*day_keys, "transaction_id", "amount").distinct()
    daily = payments.groupBy(*day_keys).agg(
        F.count("*").alias("rows"), total("amount").alias("volume")
    )
    rolling_window = (
        Window.partitionBy("account_id", "currency")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return (
        daily.withColumn("day_number", F.unix_date("date"))
        .select(
            *day_keys,
            F.min("date").over(rolling_window).alias("first_date"),
            F.sum("rows").over(rolling_window).alias("payment_count"),
            F.sum("volume")
            .over(rolling_window)
            .cast(MONEY_TOTAL)
            .alias("total_volume"),
        )
        .filter(F.col("total_volume") >= threshold)
    )


def detect_amount_outliers(
    fact: DataFrame, min_history: int = 10, min_z: float = 3
) -> DataFrame:
    """Find payments with a z-score above ``min_z``, relative to the account's prior days."""
    day_keys = ["account_id", "date"]
    payments = fact.filter(has_values(*day_keys)).select(
        "transaction_id", *day_keys, "amount"
    )

    def z_score(amount_col: str) -> Column:
        return F.try_divide(
            F.col(amount_col) - F.col("history_mean"), F.col("history_sd")
        )

    candidate_days = _compute_account_history_stats(payments).filter(
        (F.col("history_count") >= min_history) & (z_score("highest") > min_z)
    )
    history_cols = ["history_count", "history_mean", "history_sd"]
    return (
        skew_aware_join(
            payments,
            materialize(candidate_days.select(*day_keys, *history_cols)),
            day_keys,
        )
        .select(*payments.columns, *history_cols, z_score("amount").alias("z_score"))
        .filter(F.col("z_score") > min_z)
    )


def detect_duplicate_charges(fact: DataFrame) -> DataFrame:
    """Find identical charges with different transaction IDs on the same or consecutive days."""
    charge_keys = ["account_id", "merchant", "currency", "amount"]
    charges = fact.filter(
        has_values("transaction_id", "date", *charge_keys) & has_known_merchant()
    )
    daily = with_streak_start(
        charges.groupBy(*charge_keys, "date").count(), charge_keys, max_gap=1
    )
    streak_row_count = F.sum("count").over(
        Window.partitionBy(*charge_keys, "first_date")
    )
    candidates = (
        daily.withColumn("count", streak_row_count).filter("count > 1").drop("count")
    )
    streaks = (
        skew_aware_join(charges, materialize(candidates), [*charge_keys, "date"])
        .groupBy(*charge_keys, "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.count_distinct("transaction_id").alias("charge_count"),
            F.min("transaction_id").alias("first_id"),
        )
    )
    excess = (F.col("amount") * (F.col("charge_count") - 1)).cast(MONEY_TOTAL)
    return streaks.filter("charge_count > 1").withColumn("excess_amount", excess)


def detect_dormant_reactivations(
    fact: DataFrame, min_inactive_days: int = 90
) -> DataFrame:
    """Find days when an account makes a flagged payment after a long period of inactivity."""
    daily = (
        fact.filter(has_values("account_id", "date"))
        .groupBy("account_id", "date")
        .agg(
            F.count_if(is_flagged()).alias("flagged_count"),
            sum_or_zero("amount", is_flagged()).alias("flagged_volume"),
        )
    )
    previous_date = F.lag("date").over(Window.partitionBy("account_id").orderBy("date"))
    return daily.select(
        "account_id",
        "date",
        previous_date.alias("previous_date"),
        F.datediff("date", previous_date).alias("silent_days"),
        "flagged_count",
        "flagged_volume",
    ).filter((F.col("silent_days") >= min_inactive_days) & (F.col("flagged_count") > 0))


def summarize_fee_exceptions(fact: DataFrame) -> DataFrame:
    """Count missing and out-of-range fees per merchant and currency, and sum the deviations."""
    fee = F.col("fee_amount")
    min_fee = F.round(F.col("amount") * rules.LOWEST_FEE_RATE, 2)
    max_fee = F.round(F.col("amount") * rules.HIGHEST_FEE_RATE, 2)
    return (
        fact.filter(has_valid_amount())
        .groupBy("merchant", "currency")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(fee.isNull()).alias("missing_count"),
            F.count_if(fee < min_fee).alias("under_count"),
            F.count_if(fee > max_fee).alias("over_count"),
            sum_or_zero(min_fee - fee, fee < min_fee).alias("undercharged"),
            sum_or_zero(fee - max_fee, fee > max_fee).alias("overcharged"),
        )
        .filter("missing_count + under_count + over_count > 0")
    )


def with_streak_start(daily: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``first_date``, the start of each streak of dates at most ``max_gap`` days apart.

    ``daily`` must have one row per key and ``date``.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    continues_streak = F.datediff("date", F.lag("date").over(window)) <= max_gap
    with_starts = daily.withColumn(
        "first_date", F.when(continues_streak, None).otherwise(F.col("date"))
    )
    return with_starts.withColumn("first_date", F.max("first_date").over(window))


def _compute_account_history_stats(payments: DataFrame) -> DataFrame:
    """Compute each account's daily maximum amount and its statistics over all prior days.

    Daily sums of squared deviations are merged as in Chan, Golub and LeVeque (1979). Every term is
    non-negative, which avoids catastrophic cancellation for large amounts.
    """
    daily = payments.groupBy("account_id", "date").agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("volume"),
        F.var_pop("amount").alias("variance"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )
    history_window = (
        Window.partitionBy("account_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_history = F.col("history_count")
    n_day = F.col("rows")
    delta = fraction("volume", n_day) - F.col("history_mean")
    correction = F.coalesce(
        delta * delta * n_history * n_day / (n_history + n_day), F.lit(0)
    )
    sum_sq_deviations = F.sum(F.col("variance") * n_day + correction).over(
        history_window
    )
    has_variance = F.min("lowest").over(history_window) < F.max("highest").over(
        history_window
    )
    return (
        daily.withColumn("history_count", F.sum("rows").over(history_window))
        .withColumn(
            "history_mean", fraction(F.sum("volume").over(history_window), n_history)
        )
        .withColumn(
            "history_sd",
            F.when(
                has_variance, F.sqrt(F.try_divide(sum_sq_deviations, n_history - 1))
            ),
        )
    )
