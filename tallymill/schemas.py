"""Table schemas and helpers to validate and enforce them."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def layout(*base_schemas: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


PAYMENT = layout(
    transaction_id=TEXT,
    date=TEXT,
    merchant=TEXT,
    category=TEXT,
    amount=MONEY,
    currency=TEXT,
    status=TEXT,
    account_id=TEXT,
    fee_amount=MONEY,
)
SEQUENCED_PAYMENT = layout(layout(ingest_seq=LONG), PAYMENT)
RAW = layout(
    SEQUENCED_PAYMENT, source_system=TEXT, run_date=DATE, received_at=TIMESTAMP
)

LINE_KEY = layout(run_date=DATE, file_name=TEXT, line_no=LONG)
DELIVERED_LINES = layout(LINE_KEY, line_text=TEXT)
LANDED = layout(LINE_KEY, PAYMENT)

FACT = layout(
    transaction_id=TEXT,
    date=DATE,
    merchant=TEXT,
    category=TEXT,
    amount=MONEY,
    currency=TEXT,
    status=TEXT,
    account_id=TEXT,
    fee_amount=MONEY,
    net_amount=MONEY,
    is_large_transaction=INT,
    transaction_year=INT,
    transaction_month=INT,
    transaction_quarter=INT,
    processed_at=TIMESTAMP,
)
STAGED = layout(layout(stage_seq=LONG), FACT, source_system=TEXT, run_date=DATE)

REVIEWS = layout(
    review_id=LONG, transaction_id=TEXT, reviewed_at=TIMESTAMP, suspicious=INT
)
FX_RATES = layout(
    rate_id=LONG, rate_date=DATE, currency=TEXT, usd_rate=DecimalType(18, 6)
)

# Required and optional columns of a delivery.
REQUIRED_COLUMNS = (
    "transaction_id",
    "date",
    "merchant",
    "category",
    "amount",
    "currency",
    "status",
)
OPTIONAL_COLUMNS = ("account_id", "fee_amount")

# Widths of the warehouse's text columns, in UTF-8 bytes.
BYTE_LIMITS = {
    "transaction_id": 20,
    "merchant": 100,
    "category": 50,
    "currency": 5,
    "status": 20,
    "account_id": 20,
}

FACT_KEY = ("transaction_id",)
YEAR_AND_MONTH = ("transaction_year", "transaction_month")


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(
    df: DataFrame, names: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df`` if it has every column in ``names`` (case-sensitive); otherwise raise."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


def conform(
    df: DataFrame, schema: StructType, optional: Iterable[str] = ()
) -> DataFrame:
    """Select, order and cast columns by name to match ``schema``, dropping all others.

    Missing ``optional`` columns are filled with nulls. Any other missing column raises an error.
    """
    null_cols = {name: F.lit(None) for name in optional if name not in df.columns}
    validated_df = require_columns(df.withColumns(null_cols), schema.names)
    return validated_df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def exceeds_byte_limits() -> Column:
    """Return a predicate that is true if any value exceeds its warehouse column's byte limit."""
    conditions = (F.octet_length(name) > limit for name, limit in BYTE_LIMITS.items())
    return F.coalesce(reduce(or_, conditions), F.lit(False))
