"""Multi-currency reports: volume by currency and USD conversion."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.dates import month_start
from tallymill.functions.money import sum_or_zero
from tallymill.functions.predicates import has_values
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize


def pivot_volume_by_currency(fact: DataFrame) -> DataFrame:
    """Pivot each category's monthly volume into one column per supported currency."""
    currency = F.col("currency")
    volume_aggs = (
        sum_or_zero("amount", currency == code).alias(f"{code.lower()}_volume")
        for code in rules.CURRENCIES
    )
    return fact.groupBy(month_start(), "category").agg(
        F.count("*").alias("transaction_count"),
        *volume_aggs,
        F.count_if(currency.isNull() | ~currency.isin(*rules.CURRENCIES)).alias(
            "other_count"
        ),
    )


def with_usd_amount(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_amount`` using the exchange rate effective on the row's date, or null if none.

    The effective rate is the last one published for the latest day on or before that date. Rates
    are forward-filled to one row per day, which turns the as-of join into equi-joins against
    lookup tables bounded by the number of currencies times days.
    """
    deduped_rates = (
        rates.filter(has_values("usd_rate"))
        .groupBy("currency", "rate_date")
        .agg(F.max_by("usd_rate", "rate_id").alias("usd_rate"))
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_ranges = deduped_rates.withColumn(
        "last_day", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
    )
    days = F.explode(F.sequence("rate_date", "last_day")).alias("rate_day")
    daily_rates = materialize(rate_ranges.select("currency", days, "usd_rate"))
    latest_dates = daily_rates.groupBy("currency").agg(
        F.max("rate_day").alias("newest_day")
    )

    rate_day = F.when(F.col("date").isNotNull(), F.least("date", "newest_day"))
    rate = F.when(F.col("currency") == rules.HOME_CURRENCY, 1).otherwise(
        F.col("usd_rate")
    )
    with_rate_day = skew_aware_join(
        fact, latest_dates, ["currency"], "left"
    ).withColumn("rate_day", rate_day)
    with_rates = skew_aware_join(
        with_rate_day, daily_rates, ["currency", "rate_day"], "left"
    )
    return with_rates.select(
        *fact.columns, F.round(F.col("amount") * rate, 2).alias("usd_amount")
    )


def summarize_in_usd(
    fact: DataFrame, rates: DataFrame, threshold: Decimal = rules.LARGE_AMOUNT
) -> DataFrame:
    """Return USD volume and the total, unconverted and large transaction counts per category."""
    return (
        with_usd_amount(fact, rates)
        .groupBy("category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(F.col("usd_amount").isNull()).alias("unconverted_count"),
            sum_or_zero("usd_amount").alias("usd_volume"),
            F.count_if(F.col("usd_amount") >= threshold).alias("large_usd_count"),
        )
    )
