"""Deterministic synthetic data of any size, with defects at known rates for testing cleaning."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.draws import (
    uniform_choice,
    uniform,
    weighted_choice,
    uniform_int,
)

DEFAULT_SEED = 42

# Fictional merchant names.
MERCHANTS = (
    "Alderbrook Savings",
    "BlueKettle Pay",
    "Cinderpath Freight",
    "Dunmarrow Trust",
    "EVQ Clearing",
    "Fennelgate Foods",
    "Guild of Harrowmere",
    "Hollowpine Energy",
    "Inkwright & Sons",
    "Juniper Quay Capital",
    "KTZ Leasing",
    "Larkmoor Clinic",
    "Mossvale B2B",
    "Nettlecombe Works",
    "O'Tarrel Market",
)

# Distributions for generated payments: ranges, and weights as value -> fraction of rows.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 30)
FIRST_ACCOUNT, LAST_ACCOUNT = 1000, 9998
CURRENCY_WEIGHTS = {"USD": 0.70, "EUR": 0.12, "GBP": 0.08, "CAD": 0.06, "JPY": 0.04}
STATUS_WEIGHTS = {rules.COMPLETED: 0.60, rules.PENDING: 0.20, rules.FAILED: 0.20}

_ID_DIGITS = 8
_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class DefectRates:
    """Expected number of defects of each type per valid input row."""

    duplicates: float = 0.03
    missing_merchants: float = 0.04
    missing_categories: float = 0.02
    negative_amounts: float = 0.01


def generate_payments(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` valid raw rows, each determined only by its row number and ``seed``."""
    if count < 0:
        raise ValueError(f"cannot generate {count} rows")

    def rand(salt: str) -> Column:
        return uniform(seed, salt, "id")

    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    amount = -F.log(rand("amount")) * weighted_choice(rand("tier"), rules.AMOUNT_TIERS)
    df = spark.range(0, count, 1, num_partitions).withColumn(
        "amount", amount.cast(schemas.MONEY)
    )

    id_string = F.col("id").cast("string")
    padding = F.repeat(F.lit("0"), _ID_DIGITS - F.length(id_string))
    day = F.date_add(
        F.lit(FIRST_DAY), uniform_int(rand("day"), 0, (LAST_DAY - FIRST_DAY).days)
    )
    account = uniform_int(rand("account"), FIRST_ACCOUNT, LAST_ACCOUNT)
    fee_rate_range = rules.HIGHEST_FEE_RATE - rules.LOWEST_FEE_RATE
    fee_rate = rand("fee") * fee_rate_range + rules.LOWEST_FEE_RATE
    columns = {
        "ingest_seq": F.col("id"),
        "transaction_id": F.concat(F.lit("TXN"), padding, id_string),
        "date": day,
        "merchant": uniform_choice(rand("merchant"), MERCHANTS),
        "category": uniform_choice(rand("category"), rules.CATEGORIES),
        "currency": weighted_choice(rand("currency"), CURRENCY_WEIGHTS),
        "status": weighted_choice(rand("status"), STATUS_WEIGHTS),
        "account_id": F.concat(F.lit("ACC"), account),
        "fee_amount": F.col("amount") * fee_rate,
    }
    return schemas.conform(df.withColumns(columns), schemas.SEQUENCED_PAYMENT)


def add_duplicates(
    rows: DataFrame, identity: Sequence[str], rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Duplicate a random fraction of rows. ``copy_no`` is 0 for originals and 1 for duplicates."""
    max_copy_no = (uniform(seed, "copy", *identity) < rate).cast("int")
    return rows.withColumn("copy_no", F.explode(F.sequence(F.lit(0), max_copy_no)))


def null_values(
    rows: DataFrame,
    column: str,
    identity: Sequence[str],
    rate: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``column`` to null in a random fraction of rows, flagged by ``<column>_nulled``."""
    sampled = uniform(seed, f"null {column}", *identity) < rate
    return rows.withColumns(
        {column: F.when(~sampled, F.col(column)), f"{column}_nulled": sampled}
    )


def negate_amounts(
    rows: DataFrame, identity: Sequence[str], rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Make the amount negative in a random fraction of rows, flagged by ``amount_negated``."""
    sampled = uniform(seed, "negate", *identity) < rate
    amount = F.when(sampled, -F.abs("amount")).otherwise(F.col("amount"))
    return rows.withColumns({"amount": amount, "amount_negated": sampled})


def add_defects(
    rows: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    rates: DefectRates = DefectRates(),
) -> DataFrame:
    """Add duplicates, then inject defects into each row independently. ``key`` must be unique."""
    row_key = [key, "copy_no"]
    growth = 1 + rates.duplicates
    return (
        add_duplicates(rows, [key], rates.duplicates, seed)
        .transform(
            null_values, "merchant", row_key, rates.missing_merchants / growth, seed
        )
        .transform(
            null_values, "category", row_key, rates.missing_categories / growth, seed
        )
        .transform(negate_amounts, row_key, rates.negative_amounts / growth, seed)
    )


def generate_feed(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a raw feed of ``count`` payments with the default defect rates.

    Duplicates are sequenced after all originals.
    """
    dirty_df = add_defects(generate_payments(spark, count, seed), "ingest_seq", seed)
    ingest_seq = F.col("ingest_seq") + F.col("copy_no").cast("long") * count
    return dirty_df.withColumn("ingest_seq", ingest_seq).select(
        *schemas.SEQUENCED_PAYMENT.names
    )
