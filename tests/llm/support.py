"""Helpers to build small corpora of synthetic text."""

import hashlib
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.tables import create_small_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc_key row count first spans matches score words data offset start size rank fingerprint"
    " component_id label lines token_ids decoded code shard total version height copy"
).split()

# Synthetic rows that every operator must handle: nulls, blanks, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, None),
    (None, "without an id"),
    (9004, "said twice"),
    (9004, "said twice"),
    (9005, "one text"),
    (9005, "and another"),
    (-(2**63), "\x00 é ß 中 😀 \uffff"),
    (2**63 - 1, "last"),
]

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame of up to two partitions, adding any missing ``CONFLICTING_COLUMNS``."""
    schema = StructType.fromDDL(schema_ddl)
    df = create_small_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )
    extra_cols = {
        name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return df.coalesce(2).withColumns(extra_cols)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random synthetic words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
