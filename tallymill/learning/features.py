"""Fixed-width feature encodings, independent of the number of rows, merchants and accounts.

Low-cardinality features are one-hot encoded. High-cardinality features are counted over the
training rows and joined back, which avoids the collisions of feature hashing.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_aware_join
from tallymill.operators.skew import find_crowded
from tallymill.runtime.parallel import run_in_parallel
from tallymill.runtime.scratch import materialize

# Amount buckets for a typical payment (about 400 to 1,100) and for one of about ten million.
_USUAL_BAND, _TOP_BAND = 6, 16


def build_count_tables(
    train_df: DataFrame, feature_cols: Sequence[str], count_expr: Column
) -> dict[str, DataFrame]:
    """Materialize a table per feature column, with ``count_expr`` aggregated by value."""
    tables = (
        train_df.groupBy(name).agg(count_expr.alias(f"{name}_counts"))
        for name in feature_cols
    )
    materialized = run_in_parallel(
        train_df.sparkSession, *(partial(materialize, table) for table in tables)
    )
    return dict(zip(feature_cols, materialized))


def with_count_features(
    df: DataFrame, count_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each feature's count table. Values not seen in training get nulls."""
    joined_df = df
    for name, table in count_tables.items():
        # Detect skewed keys on the input; using the joined rows would recompute every earlier join.
        joined_df = skew_aware_join(
            joined_df, table, [name], "left", partial(find_crowded, df, [name])
        )
    return joined_df


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast("double")


def one_hot(value: Column, levels: Sequence[str]) -> list[Column]:
    """One-hot encode ``value`` over ``levels``. Any other value is encoded as all zeros."""
    return [indicator(value == level) for level in levels]


def amount_bucket() -> Column:
    """Return the floor of the natural log of the absolute amount; null if it is null or zero."""
    return F.floor(F.log(F.abs("amount")))


def encode_amount_ordinal() -> list[Column]:
    """Thermometer-encode the amount, with a 1 for each step from the typical bucket to its own.

    This lets a rare bucket build on the weights learned for the buckets in between.
    """
    bucket = amount_bucket()
    below = [indicator(bucket <= bound) for bound in range(_USUAL_BAND)]
    return below + [
        indicator(bucket > bound) for bound in range(_USUAL_BAND, _TOP_BAND)
    ]
