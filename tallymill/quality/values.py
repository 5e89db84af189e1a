"""Column profiling, name normalization checks and category mapping for the raw feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.text import strip_and_lower, initcap_name, standard_name, strip
from tallymill.sources.tables import create_small_dataframe


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each business column's null, blank, distinct, most frequent and oversized values."""
    counts = _value_counts(raw, schemas.PAYMENT.names, "column_name", "value")
    # Add a zero count per column so every column is profiled even when the table is empty.
    zero_counts = (
        {"column_name": name, "row_count": 0} for name in schemas.PAYMENT.names
    )
    counts = counts.unionByName(
        create_small_dataframe(raw.sparkSession, zero_counts, counts.schema)
    )

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    value = F.col("value")
    byte_limit = _lookup(schemas.BYTE_LIMITS, F.col("column_name"))
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct(-F.col("row_count"), value, "row_count"))
    )
    return counts.groupBy("column_name").agg(
        count_rows(value.isNull()).alias("null_count"),
        count_rows(strip(value) == "").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        most_frequent["value"].alias("top_value"),
        most_frequent["row_count"].alias("top_count"),
        F.max(F.octet_length(value)).alias("max_bytes"),
        count_rows(F.octet_length(value) > byte_limit).alias("too_wide_count"),
    )


def find_normalization_mismatches(raw: DataFrame) -> DataFrame:
    """Return names where this library (``local_value``) and SQL's ``initcap(trim(...))`` differ.

    Mixing both normalization rules would count each name as two merchants or categories.
    """
    name_counts = _value_counts(
        raw, ["merchant", "category"], "field_name", "raw_value"
    )
    # Wrap the value in an aggregate so Spark cannot push the comparison down to every raw row.
    raw_value = F.max("raw_value")
    normalized = name_counts.groupBy("field_name", "raw_value").agg(
        standard_name(raw_value).alias("local_value"),
        initcap_name(raw_value).alias("cluster_value"),
        F.sum("row_count").alias("row_count"),
    )
    return normalized.filter("local_value <> cluster_value")


def with_business_category(raw: DataFrame) -> DataFrame:
    """Add ``business_category`` and ``match_kind``: listed, alias, missing or unlisted."""
    listed = {name.lower(): name for name in rules.CATEGORIES}
    aliases = {alias.lower(): name for alias, name in rules.CATEGORY_ALIASES.items()}
    lookup_key = F.col("_category")
    match_kind = (
        F.when(lookup_key.isin(*listed), "listed")
        .when(lookup_key.isin(*aliases), "alias")
        .when(lookup_key != "", "unlisted")
        .otherwise("missing")
    )
    category = F.coalesce(
        _lookup(listed | aliases, lookup_key), F.lit(rules.UNCATEGORIZED)
    )
    return (
        raw.withColumn("_category", strip_and_lower("category"))
        .withColumns({"business_category": category, "match_kind": match_kind})
        .drop("_category")
    )


def _value_counts(
    raw: DataFrame, columns: list[str], name_col: str, value_col: str
) -> DataFrame:
    stringified = raw.select(*(F.col(column).cast("string") for column in columns))
    unpivoted = stringified.unpivot([], columns, name_col, value_col)
    return unpivoted.groupBy(name_col, value_col).agg(F.count("*").alias("row_count"))


def _lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), key
    )
