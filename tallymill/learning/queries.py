"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.learning import (
    anomalies,
    classifiers,
    fees,
    forecast,
    mixtures,
    segments,
)
from tallymill.sources.tables import read_fact, read_raw, read_table

# Exclusive end dates of the training period for the warehouse and the raw feed.
WAREHOUSE_CUT_OFF = date(2024, 10, 1)
FEED_CUT_OFF = date(2025, 2, 1)


def category_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = WAREHOUSE_CUT_OFF
) -> DataFrame:
    """Predict a category for recent transactions and those with a missing or unknown category."""
    return classifiers.predict_categories(read_fact(spark, data_dir), cut_off).select(
        "transaction_id",
        "date",
        "merchant",
        "amount",
        "category",
        "predicted_category",
        "confidence",
    )


def suspicious_score(
    spark: SparkSession, data_dir: str, cut_off: date = WAREHOUSE_CUT_OFF
) -> DataFrame:
    """Estimate the probability that compliance would label each stored transaction suspicious."""
    reviews = read_table(spark, data_dir, "risk_reviews")
    scored_df = classifiers.score_suspicion(
        read_fact(spark, data_dir), reviews, cut_off
    )
    return scored_df.select("transaction_id", "date", "amount", "review_label", "score")


def failure_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = FEED_CUT_OFF
) -> DataFrame:
    """Predict each payment's failure probability from its first record."""
    scored_df = classifiers.predict_failures(read_raw(spark, data_dir), cut_off)
    return scored_df.select(
        "transaction_id", "run_date", "failed", "failure_probability"
    )


def fee_imputation(
    spark: SparkSession, data_dir: str, cut_off: date = WAREHOUSE_CUT_OFF
) -> DataFrame:
    """Predict fee rates and impute the missing fees that leave net amounts null."""
    return fees.impute_fees(read_fact(spark, data_dir), cut_off).select(
        "transaction_id", "date", "amount", "fee_amount", "predicted_rate", "filled_fee"
    )


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts per category for the warehouse's last four weeks."""
    return forecast.forecast_counts(read_fact(spark, data_dir))


def amount_tier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share and mean amount of the small, medium and large payment tiers."""
    return mixtures.fit_tiers(read_fact(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's activity metrics and assign it to one of five segments."""
    return segments.segment_accounts(read_fact(spark, data_dir))


def unlabelled_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by how anomalous they are for their account."""
    return anomalies.score_anomalies(read_fact(spark, data_dir))
