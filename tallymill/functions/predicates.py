"""Payment predicates shared across jobs for consistency. They never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.text import strip_and_lower


def has_valid_amount() -> Column:
    """Check that the amount is non-null and positive."""
    return F.col("amount").isNotNull() & (F.col("amount") > 0)


def has_status(status: str) -> Column:
    """Check that the stripped, lowercased status equals ``status``."""
    return strip_and_lower("status").eqNullSafe(status)


def is_loadable() -> Column:
    """Check that cleaning would keep the row, provided it is the first occurrence of its id."""
    return has_valid_amount() & has_status(rules.COMPLETED)


def is_flagged() -> Column:
    """Check that the stored large-transaction flag is set."""
    return F.col("is_large_transaction").eqNullSafe(1)


def has_known_merchant() -> Column:
    """Check that the merchant is neither null nor the unknown-merchant placeholder."""
    return F.col("merchant").isNotNull() & (F.col("merchant") != rules.UNKNOWN_MERCHANT)


def has_named_merchant() -> Column:
    """Check that the merchant is known and non-empty, so it identifies a business."""
    return has_known_merchant() & (F.col("merchant") != "")


def has_values(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
