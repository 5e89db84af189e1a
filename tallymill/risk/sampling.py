"""Audit sampling. Both methods are exact and deterministic, regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.predicates import has_valid_amount, is_flagged
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.ordered import (
    with_large_group_measures,
    running_count,
    running_sum,
)
from tallymill.runtime.scratch import materialize
from tallymill.schemas import MONEY_TOTAL

# Number of leading hash bits that identify a row's block. The same number of subsequent bits
# identifies its band within that block.
_BLOCK_BITS = 8


def sample_by_monetary_unit(
    fact_df: DataFrame,
    interval: Decimal = Decimal("500000.00"),
    first_point: Decimal = Decimal("250000.00"),
) -> DataFrame:
    """Sample a row at every ``interval`` of the cumulative positive amount, ordered by date and id.

    Selection probability grows with the amount. ``hit_count`` is the number of sampling points
    that fall within the row.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first point must lie in the first interval")
    valid_df = fact_df.filter(has_valid_amount()).select(
        "transaction_id", "date", "amount"
    )
    sort_cols = [F.asc_nulls_last("date"), F.asc_nulls_last("transaction_id"), "amount"]
    cumulative_df = with_large_group_measures(
        valid_df, [], sort_cols, reach=running_sum("amount")
    )

    def count_points_up_to(position: Column) -> Column:
        return F.call_function(
            "div", position + (interval - first_point), F.lit(interval)
        )

    hit_count = count_points_up_to(F.col("reach")) - count_points_up_to(
        F.col("reach") - F.col("amount")
    )
    return cumulative_df.select(
        F.col("reach").cast(MONEY_TOTAL).alias("cumulative_amount"),
        *valid_df.columns,
        hit_count.alias("hit_count"),
    ).filter("hit_count > 0")


def sample_stratified(
    fact_df: DataFrame,
    flagged_fraction: Decimal = Decimal("0.10"),
    unflagged_fraction: Decimal = Decimal("0.01"),
    seed: int = 42,
) -> DataFrame:
    """Sample an exact fraction, rounded up, of each category's flagged and unflagged rows.

    A row hash orders each stratum pseudo-randomly and splits it into blocks. Each block fills its
    quota starting at a random offset, wrapping around at the end. All rows in a stratum therefore
    have the same selection probability, and a large group of duplicates, which share a hash, is
    not selected all-or-nothing. The result includes sampling weights.

    To avoid a full sort, rows are counted in narrow hash ranges (bands), and only the bands where
    a block's selection starts or ends are ranked.
    """
    stratum_cols = ["category", "is_large_transaction"]
    output_cols = ["transaction_id", "date", "account_id", "amount"]
    row_hash = F.xxhash64(F.lit(seed), *output_cols).alias("lot")
    hashed_df = fact_df.select(
        *stratum_cols,
        *output_cols,
        row_hash,
        F.shiftright(row_hash, 64 - 2 * _BLOCK_BITS).alias("band"),
    )

    block = F.shiftright("band", _BLOCK_BITS)
    stratum_window = Window.partitionBy(*stratum_cols)
    block_window = Window.partitionBy(*stratum_cols, block)
    stratum_rows = F.col("stratum_rows")
    band_rows = F.col("count")
    block_rows = F.col("block_rows")
    sample_size = F.ceil(
        stratum_rows
        * F.when(is_flagged(), flagged_fraction).otherwise(unflagged_fraction)
    ).cast("long")

    def compute_cumulative_quota(row_count: Column) -> Column:
        offset = F.pmod(F.xxhash64(F.lit(seed), *stratum_cols), stratum_rows)
        return F.call_function(
            "div", row_count.cast("decimal(18,0)") * sample_size + offset, stratum_rows
        )

    cumulative_rows = F.col("through_block")
    band_offset = F.col("turn")
    quota = F.col("quota")
    rows_before_band = F.sum(band_rows).over(block_window.orderBy("band")) - band_rows
    random_offset = F.pmod(F.xxhash64(F.lit(seed), *stratum_cols, block), block_rows)
    bands_df = materialize(
        hashed_df.groupBy(*stratum_cols, "band")
        .count()
        .withColumn("stratum_rows", F.sum(band_rows).over(stratum_window))
        .withColumn(
            "through_block", F.sum(band_rows).over(stratum_window.orderBy(block))
        )
        .withColumn("block_rows", F.sum(band_rows).over(block_window))
        .withColumn("turn", (rows_before_band + random_offset) % block_rows)
        .withColumn(
            "quota",
            compute_cumulative_quota(cumulative_rows)
            - compute_cumulative_quota(cumulative_rows - block_rows),
        )
        .filter(
            (quota > 0)
            & ((band_offset < quota) | (band_offset + band_rows > block_rows))
        )
    )
    candidates_df = materialize(
        skew_aware_join(hashed_df, bands_df, [*stratum_cols, "band"])
    )
    is_fully_sampled = band_offset + band_rows <= quota
    ranked_df = with_large_group_measures(
        candidates_df.filter(~is_fully_sampled),
        [*stratum_cols, "band"],
        ["lot", *output_cols],
        place=running_count(),
    )
    boundary_sample_df = ranked_df.filter(
        (band_offset + F.col("place") - 1) % block_rows < quota
    ).drop("place")
    sample_df = candidates_df.filter(is_fully_sampled).unionByName(boundary_sample_df)
    return sample_df.select(
        *stratum_cols,
        stratum_rows,
        (stratum_rows / sample_size).alias("weight"),
        *output_cols,
    )
