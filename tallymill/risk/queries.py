"""Entry points that run the compliance jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.risk import alerts, networks, sampling, thresholds
from tallymill.sources.tables import read_fact, read_table


def split_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose sub-threshold payments reach the large-amount threshold within 3 days."""
    return alerts.detect_split_payments(read_fact(spark, data_dir))


def account_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the account's historical mean, regardless of the fixed threshold."""
    return alerts.detect_amount_outliers(read_fact(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated charges that deduplication misses because their transaction IDs differ."""
    return alerts.detect_duplicate_charges(read_fact(spark, data_dir))


def dormant_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that make a large payment after at least 90 days of inactivity."""
    return alerts.detect_dormant_reactivations(read_fact(spark, data_dir))


def fee_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing and out-of-range fees per merchant and currency."""
    return alerts.summarize_fee_exceptions(read_fact(spark, data_dir))


def linked_risk_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected flagged transactions into cases so one analyst can review them together."""
    return networks.build_cases(read_fact(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts and merchants by proximity to accounts with confirmed suspicious payments."""
    reviews = read_table(spark, data_dir, "risk_reviews")
    return networks.propagate_risk(read_fact(spark, data_dir), reviews)


def adaptive_large_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a large-amount threshold per category and currency that is robust to outliers."""
    return thresholds.compute_sigma_clipped_thresholds(read_fact(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample for audit, with a sampling interval of 500,000.00."""
    return sampling.sample_by_monetary_unit(read_fact(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of 10% of flagged rows and 1% of other rows in each category."""
    return sampling.sample_stratified(read_fact(spark, data_dir))
