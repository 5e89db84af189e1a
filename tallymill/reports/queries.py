"""Entry points that run the reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.reports import (
    currencies,
    merchant_trends,
    percentiles,
    periods,
    statements,
    summaries,
)
from tallymill.sources.tables import read_fact, read_raw, read_table


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, volume, mean, fees, net volume and share of total volume per category."""
    return summaries.summarize_categories(read_fact(spark, data_dir))


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's volume as a percentage of total volume."""
    return category_summary(spark, data_dir).select(
        "category", "total_volume", "volume_pct"
    )


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, volume, mean and fees per known merchant."""
    return summaries.summarize_merchants(read_fact(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known merchants by gross volume."""
    return summaries.get_top_merchants(merchant_summary(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions flagged as large, by amount descending, for compliance review."""
    return summaries.get_flagged_transactions(read_fact(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the overall count, volume, mean, flagged count and top merchant."""
    return summaries.compute_executive_summary(read_fact(spark, data_dir))


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the fact table."""
    return read_fact(spark, data_dir).agg(F.count("*").alias("row_count"))


def daily_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category summary for each business date."""
    return summaries.summarize_days(read_fact(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month, quarter, year and all-time totals in one table for dashboards."""
    return periods.roll_up_periods(read_fact(spark, data_dir))


def rolling_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing and year-to-date volume per category for every calendar day."""
    return periods.compute_rolling_volumes(read_fact(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year volume growth per merchant."""
    return merchant_trends.compute_monthly_growth(read_fact(spark, data_dir))


def monthly_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants per category and month, with their prior-month rank."""
    return merchant_trends.rank_monthly_merchants(read_fact(spark, data_dir))


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known merchants ranked by volume, with their individual and cumulative shares."""
    return merchant_trends.compute_volume_concentration(read_fact(spark, data_dir))


def merchant_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment status counts and failure metrics per merchant.

    Reads the raw table because the fact table contains only completed payments.
    """
    return merchant_trends.compute_status_rates(read_raw(spark, data_dir))


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category volume, pivoted by currency."""
    return currencies.pivot_volume_by_currency(read_fact(spark, data_dir))


def usd_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category volume in USD, using the exchange rate as of each business date."""
    rates = read_table(spark, data_dir, "fx_rates")
    return currencies.summarize_in_usd(read_fact(spark, data_dir), rates)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines with running totals for every account."""
    return statements.build_statement_lines(read_fact(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles per category and currency, to assess the large-amount threshold."""
    return percentiles.compute_exact_percentiles(read_fact(spark, data_dir))
