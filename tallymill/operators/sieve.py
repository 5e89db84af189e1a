"""Bloom filter pre-filtering that keeps non-matching rows out of a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.runtime.scratch import materialize

# Each key sets three bits in one 64-bit word. This many keys per word gives 1% false positives.
_KEYS_PER_WORD = 4

# Caps the broadcast size. Exceeding the filter's capacity only raises the false positive rate.
_MOST_WORDS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and non-matches on ``keys`` in the stored ``table``.

    ``rows`` is checked against a broadcast Bloom filter of the table's keys, without a shuffle.
    The first DataFrame contains every null-safe match, plus a few false positives that the
    downstream join resolves. Pass ``table_rows`` to avoid counting the table.
    """
    # Cast to a common type, since equal values of different types can hash differently.
    key_types = rows.select(*keys).union(table.select(*keys)).dtypes
    cast_keys = ", ".join(f"CAST(`{key}` AS {dtype})" for key, dtype in key_types)
    key_hash = f"xxhash64({cast_keys})"
    key_count = table.count() if table_rows is None else table_rows
    num_words = min(key_count // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.expr(f"shiftrightunsigned({key_hash}, 18) % {num_words}")
    bit_positions = (
        f"int(shiftrightunsigned({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    words_df = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bloom_df = F.broadcast(materialize(words_df))
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, may_match, "left_semi"), rows.join(
        bloom_df, may_match, "left_anti"
    )
