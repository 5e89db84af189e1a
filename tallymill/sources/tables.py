"""Readers for the input tables, each a ``<name>.parquet`` file or folder in a data directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill import schemas

TABLE_SCHEMAS = {
    "raw_transactions": schemas.RAW,
    "raw_csv_lines": schemas.DELIVERED_LINES,
    "fact_transactions": schemas.FACT,
    "staged_transactions": schemas.STAGED,
    "risk_reviews": schemas.REVIEWS,
    "fx_rates": schemas.FX_RATES,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction feed, before cleaning."""
    return read_table(spark, data_dir, "raw_transactions")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return read_table(spark, data_dir, "raw_csv_lines")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table snapshot that precedes the next load."""
    return read_table(spark, data_dir, "fact_transactions")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned batches staged for loading."""
    return read_table(spark, data_dir, "staged_transactions")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a log, via Arrow with no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
