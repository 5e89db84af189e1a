"""A Bloom filter of the warehouse's ids, stored as a table.

A monolithic filter is too large to broadcast at a few billion ids, so this is a blocked Bloom
filter (Putze, Sanders and Singler, 2007): an id sets one bit in each of the eight words of a single
row. It is built with an aggregation and probed with a join. It uses under two bytes per id, with a
false positive rate of about 0.3% and no false negatives.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import has_values

_WORDS_PER_BLOCK = 8
_IDS_PER_BLOCK = 40


def build_bloom_filter(fact_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of all non-null transaction ids, with one row per block."""
    ids_df = fact_df.filter(has_values("transaction_id"))
    block_count = ids_df.count() // _IDS_PER_BLOCK + 1
    words = (F.bit_or(mask).alias(name) for name, mask in _bits().items())
    blocks_df = ids_df.groupBy(_block_index(block_count)).agg(*words)
    return blocks_df.withColumn("block_count", F.lit(block_count).cast("long"))


def probe_bloom_filter(df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return each distinct non-null id with ``maybe_stored``, which is false only for new ids."""
    first_block = blocks_df.select("block_count").first()
    block_index = _block_index(first_block.block_count if first_block else 1)
    ids_df = df.filter(has_values("transaction_id")).select("transaction_id").distinct()
    all_bits_set = reduce(
        and_, (F.col(name).bitwiseAND(mask) != 0 for name, mask in _bits().items())
    )
    return (
        ids_df.select("transaction_id", block_index)
        .join(blocks_df, "block", "left")
        .select(
            "transaction_id",
            F.coalesce(all_bits_set, F.lit(False)).alias("maybe_stored"),
        )
    )


def _block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(block_count)).alias("block")


def _bits() -> dict[str, Column]:
    """Return a single-bit mask for each word, positioned by six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), "transaction_id")
    positions = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("long")
    return {
        f"word_{i}": F.call_function("shiftleft", one, pos)
        for i, pos in enumerate(positions)
    }
