"""Helpers for listing a table's distinct dates and filling gaps in daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.runtime.scratch import materialize


def distinct_days(df: DataFrame, date_col: str = "run_date") -> list[date]:
    """Collect the distinct non-null dates in ascending order. Low cardinality makes this safe."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Fill gaps so that each key has a row for every day in the table's date range.

    ``df`` must have one row per key and date. Its other columns must be numeric and are set to 0
    in the added rows.
    """
    df = materialize(df)
    span = df.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    keys_df = df.select(*keys).distinct().withColumn("span", span)
    spine = keys_df.select(
        *keys, F.explode(F.sequence("span.first", "span.last")).alias(date_col)
    )
    metrics = [
        F.coalesce(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in df.schema
        if field.name not in (*keys, date_col)
    ]
    return (
        df.unionByName(spine, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(*metrics)
    )
