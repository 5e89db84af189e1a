"""Cleaning steps that transform raw transactions into fact table rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.dates import (
    DATE_FORMATS,
    date_layout,
    parse_date_with_format,
    parse_iso_date,
)
from tallymill.functions.predicates import has_status, has_valid_amount, is_loadable
from tallymill.functions.text import (
    strip_and_lower,
    normalize_currency_code,
    standard_name,
    strip,
)
from tallymill.operators.dedup import first_per_key

ISO_LAYOUT, ANY_LAYOUT = "yyyy-MM-dd", "any"


@dataclass(frozen=True)
class DateRule:
    """Parsing rule for the ``date`` column, accepting one of ``DATE_FORMATS`` or all of them.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """

    layout: str = ISO_LAYOUT
    strict: bool = False

    def __post_init__(self) -> None:
        if self.layout not in (*DATE_FORMATS, ANY_LAYOUT):
            raise ValueError(f"unknown date layout: {self.layout}")

    def day(self) -> Column:
        """Parse the ``date`` column, returning null for unparseable values."""
        if self.layout == ISO_LAYOUT:
            return parse_iso_date("date")
        date_str = strip("date")
        fmt = date_layout(date_str)
        allowed_fmt = (
            fmt
            if self.layout == ANY_LAYOUT
            else F.when(fmt == self.layout, self.layout)
        )
        return parse_date_with_format(date_str, allowed_fmt)

    def is_unreadable(self) -> Column:
        """Return whether ``date`` is non-null but cannot be parsed."""
        return F.col("date").isNotNull() & self.day().isNull()


def keep_positive_amounts(rows: DataFrame) -> DataFrame:
    """Drop rows whose amount is null, zero or negative."""
    return rows.filter(has_valid_amount())


def keep_completed(rows: DataFrame) -> DataFrame:
    """Keep rows whose status is ``completed``, ignoring case and surrounding whitespace."""
    return rows.filter(has_status(rules.COMPLETED))


def fill_missing_names(rows: DataFrame) -> DataFrame:
    """Fill null merchants and categories with placeholders. Blank strings are left unchanged."""
    return rows.fillna(
        {"merchant": rules.UNKNOWN_MERCHANT, "category": rules.UNCATEGORIZED}
    )


def standardize_names(
    rows: DataFrame, spell: Callable[[str], Column] = standard_name
) -> DataFrame:
    """Strip and title-case merchant and category."""
    return rows.withColumns({name: spell(name) for name in ("merchant", "category")})


def standardize_currency(rows: DataFrame) -> DataFrame:
    """Strip and upper-case the currency code, without validating it."""
    return rows.withColumn("currency", normalize_currency_code())


def standardize_status(rows: DataFrame) -> DataFrame:
    """Strip and lower-case the status."""
    return rows.withColumn("status", strip_and_lower("status"))


def read_dates(rows: DataFrame, rule: DateRule = DateRule()) -> DataFrame:
    """Parse the ``date`` string column into a date according to ``rule``."""
    parsed_date = rule.day()
    if rule.strict:
        parse_error = F.raise_error(
            F.concat(F.lit(f"not a date ({rule.layout}): "), "date")
        )
        parsed_date = F.when(rule.is_unreadable(), parse_error).otherwise(parsed_date)
    return rows.withColumn("date", parsed_date)


def standardize_all_formats(rows: DataFrame) -> DataFrame:
    """Standardize text and date formats across source systems without dropping any rows.

    Adds ``date_layout``, the detected input date format. Both ``date`` and ``date_layout`` are
    null if the input is not a valid date.
    """
    date_str = F.col("_date_text")
    fmt = F.col("date_layout")
    return (
        rows.transform(standardize_names)
        .transform(standardize_currency)
        .transform(standardize_status)
        .withColumn("_date_text", strip("date"))
        .withColumn("date_layout", date_layout(date_str))
        .withColumn("date", parse_date_with_format(date_str, fmt))
        .withColumn("date_layout", F.when(F.col("date").isNotNull(), fmt))
        .drop("_date_text")
    )


def net_of_fee() -> Column:
    """Return the amount minus the fee, or null if the fee is null."""
    return (F.col("amount") - F.col("fee_amount")).try_cast(schemas.MONEY)


def large_flag(threshold: Decimal = rules.LARGE_AMOUNT) -> Column:
    """Return 1 if the amount is at least ``threshold``, otherwise 0."""
    return F.when(F.col("amount") >= threshold, 1).otherwise(0)


def calendar_columns() -> dict[str, Column]:
    """Return the year, month and quarter of ``date``, keyed by fact table column name."""
    return {
        "transaction_year": F.year("date"),
        "transaction_month": F.month("date"),
        "transaction_quarter": F.quarter("date"),
    }


def stamp(rows: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Set ``processed_at``, defaulting to the time of this call rather than of query execution."""
    return rows.withColumn("processed_at", F.lit(processed_at or datetime.now(UTC)))


def enrich(rows: DataFrame, threshold: Decimal = rules.LARGE_AMOUNT) -> DataFrame:
    """Add the net amount, the large-transaction flag and the calendar columns."""
    derived_cols = {
        "net_amount": net_of_fee(),
        "is_large_transaction": large_flag(threshold),
    }
    return rows.withColumns(derived_cols | calendar_columns())


def to_warehouse_rows(
    loadable_df: DataFrame,
    threshold: Decimal = rules.LARGE_AMOUNT,
    processed_at: datetime | None = None,
    dates: DateRule = DateRule(),
) -> DataFrame:
    """Impute, standardize and enrich rows that passed the filters. Extra columns pass through."""
    return (
        loadable_df.transform(fill_missing_names)
        .transform(standardize_names)
        .transform(standardize_currency)
        .withColumn("status", F.lit(rules.COMPLETED))
        .transform(read_dates, dates)
        .transform(enrich, threshold)
        .transform(stamp, processed_at)
    )


def clean_first_copies(
    deduped: DataFrame,
    threshold: Decimal = rules.LARGE_AMOUNT,
    processed_at: datetime | None = None,
    dates: DateRule = DateRule(),
) -> DataFrame:
    """Apply all cleaning steps that follow deduplication."""
    loadable_df = keep_completed(keep_positive_amounts(deduped))
    return to_warehouse_rows(loadable_df, threshold, processed_at, dates)


def clean(
    raw_df: DataFrame,
    order: Sequence[str] = ("ingest_seq",),
    threshold: Decimal = rules.LARGE_AMOUNT,
    processed_at: datetime | None = None,
    dates: DateRule = DateRule(),
    steps: Observation | None = None,
) -> DataFrame:
    """Transform raw transactions into fact table rows with a single shuffle.

    Deduplication keeps the first row per id by ``order`` and runs before filtering, so a payment
    whose first row is pending or invalid is dropped even if a later duplicate is valid. ``steps``
    records how many deduplicated rows meet each of ``step_conditions``, plus an ``undated`` count
    of output rows whose date could not be parsed.
    """
    schemas.require_columns(raw_df, [*schemas.PAYMENT.names, *order])
    deduped = first_per_key(raw_df, order=order)
    if steps is not None:
        conditions = step_conditions(threshold) | {
            "undated": dates.is_unreadable() & is_loadable()
        }
        counts = (F.count_if(name).alias(name) for name in conditions)
        deduped = deduped.withColumns(conditions).observe(steps, *counts)
    return schemas.conform(
        clean_first_copies(deduped, threshold, processed_at, dates), schemas.FACT
    )


def step_conditions(threshold: Decimal = rules.LARGE_AMOUNT) -> dict[str, Column]:
    """Return a predicate per cleaning step, matching the deduplicated rows it keeps or modifies."""
    is_valid = has_valid_amount()
    return {
        "unique": F.lit(True),
        "valid": is_valid,
        "imputed": is_valid & (F.col("merchant").isNull() | F.col("category").isNull()),
        "completed": is_loadable(),
        "flagged": (F.col("amount") >= threshold) & is_loadable(),
    }
