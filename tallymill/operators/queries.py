"""Standalone queries that run each cleaning, merge and data generation step on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill import schemas
from tallymill.operators import cleaning, merge, synthetic
from tallymill.operators.calendar import distinct_days
from tallymill.operators.dedup import first_per_key, latest_staged
from tallymill.sources.tables import read_fact, read_raw, read_staged

_RATES = synthetic.DefectRates()
_CORRUPTIBLE_COLUMNS = (
    "stage_seq",
    "transaction_id",
    "merchant",
    "category",
    "amount",
    "fee_amount",
)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows, keeping the first row for each transaction id."""
    return first_per_key(read_raw(spark, data_dir))


def filter_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a positive amount."""
    return cleaning.keep_positive_amounts(read_raw(spark, data_dir))


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows for completed payments."""
    return cleaning.keep_completed(read_raw(spark, data_dir))


def impute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's merchant and category, with nulls replaced by placeholders."""
    return cleaning.fill_missing_names(
        _read_raw_fields(spark, data_dir, "merchant", "category")
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's merchant and category, stripped and title-cased."""
    return cleaning.standardize_names(
        _read_raw_fields(spark, data_dir, "merchant", "category")
    )


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's currency code, stripped and upper-cased."""
    return cleaning.standardize_currency(_read_raw_fields(spark, data_dir, "currency"))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's status, stripped and lower-cased."""
    return cleaning.standardize_status(_read_raw_fields(spark, data_dir, "status"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's transaction date, returning null unless it is a valid ISO date."""
    return cleaning.read_dates(_read_raw_fields(spark, data_dir, "date"))


def standardize_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize dates, names, currency codes and statuses across source systems."""
    return cleaning.standardize_all_formats(read_raw(spark, data_dir)).select(
        "ingest_seq",
        "date",
        "date_layout",
        "merchant",
        "category",
        "currency",
        "status",
    )


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's amount net of its fee."""
    amounts = _read_raw_fields(spark, data_dir, "amount", "fee_amount")
    return amounts.withColumn("net_amount", cleaning.net_of_fee())


def flag_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's amount with its large-transaction flag."""
    amounts = _read_raw_fields(spark, data_dir, "amount")
    return amounts.withColumn("is_large_transaction", cleaning.large_flag())


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's transaction date with its year, month and quarter."""
    return parse_dates(spark, data_dir).withColumns(cleaning.calendar_columns())


def stamp_processed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's id with a ``processed_at`` timestamp shared by the whole run."""
    return cleaning.stamp(_read_raw_fields(spark, data_dir, "transaction_id"))


def conform_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged rows to the fact table schema."""
    return schemas.conform(read_staged(spark, data_dir), schemas.FACT)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with the staged rows upserted. Nothing is written."""
    return merge.upsert(
        read_fact(spark, data_dir), latest_staged(read_staged(spark, data_dir))
    )


def replace_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with each staged run overwriting its date. Nothing is written."""
    staged_df = read_staged(spark, data_dir)
    return merge.replace_dates(
        read_fact(spark, data_dir), staged_df, distinct_days(staged_df)
    )


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate valid synthetic payments, matching the raw table's row count."""
    return synthetic.generate_payments(spark, read_raw(spark, data_dir).count())


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with 3% of them duplicated."""
    return synthetic.add_duplicates(
        _read_defect_input(spark, data_dir), ["stage_seq"], _RATES.duplicates
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with 4% of merchants and 2% of categories set to null."""
    return (
        _read_defect_input(spark, data_dir)
        .transform(
            synthetic.null_values, "merchant", ["stage_seq"], _RATES.missing_merchants
        )
        .transform(
            synthetic.null_values, "category", ["stage_seq"], _RATES.missing_categories
        )
    )


def inject_invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with 1% of amounts made negative."""
    staged_df = _read_defect_input(spark, data_dir)
    return synthetic.negate_amounts(staged_df, ["stage_seq"], _RATES.negative_amounts)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject and flag all four defect types in the staged rows, for testing the cleaning steps."""
    corrupted_df = synthetic.add_defects(
        _read_defect_input(spark, data_dir), "stage_seq"
    )
    keys = ["stage_seq", "copy_no"]
    return corrupted_df.select(*keys, *corrupted_df.drop(*keys).columns)


def _read_raw_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_raw(spark, data_dir).select("ingest_seq", *fields)


def _read_defect_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir).select(*_CORRUPTIBLE_COLUMNS)
