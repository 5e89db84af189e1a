"""Cluster merchant names that are transitively connected by an edit distance of one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import total
from tallymill.functions.predicates import has_named_merchant
from tallymill.operators.components import with_component
from tallymill.operators.joins import skew_aware_join
from tallymill.reports.summaries import count_and_volume
from tallymill.runtime.scratch import materialize


def without_character(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position``. Position 0 leaves ``text`` unchanged."""
    return F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, F.lit(1))
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count in a group, breaking ties by smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def cluster_names(fact_df: DataFrame) -> DataFrame:
    """Return each merchant name with its cluster's most common spelling, size and total volume."""
    totals = (
        fact_df.filter(has_named_merchant())
        .groupBy("merchant")
        .agg(*count_and_volume())
    )
    names = materialize(totals.withColumn("name_id", F.monotonically_increasing_id()))
    members = materialize(
        with_component(names, "name_id", _find_single_edit_edges(names))
    )
    clusters = members.groupBy("component").agg(
        most_frequent("merchant", "transaction_count").alias("canonical_merchant"),
        F.count("*").alias("cluster_names"),
        total("total_volume").alias("cluster_volume"),
    )
    return skew_aware_join(members, materialize(clusters), ["component"]).drop(
        "component", "name_id", "total_volume"
    )


def _find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect exactly the names one edit apart, without pairwise comparison.

    Each name is indexed by itself and by each of its single-character deletion variants. A name
    is one insertion away from all other names indexed by it, and names that share a variant and
    deletion position are one substitution apart. Each such group is linked to one anchor member.
    Variants are keyed by a 128-bit hash, so the cost per character does not grow with name length.
    """
    position = F.explode(F.sequence(F.lit(0), F.length("merchant"))).alias("position")
    variant = without_character(F.col("merchant"), F.col("position"))
    deletion_index = names.select("name_id", "merchant", position).select(
        "name_id",
        "position",
        *(F.xxhash64(F.lit(h), variant).alias(h) for h in ("high", "low"))
    )
    exact_match_id = F.max(F.when(F.col("position") == 0, F.col("name_id")))
    anchor = F.coalesce(
        exact_match_id.over(Window.partitionBy("high", "low")),
        F.min("name_id").over(Window.partitionBy("high", "low", "position")),
    )
    return deletion_index.select("name_id", anchor.alias("anchor"))
