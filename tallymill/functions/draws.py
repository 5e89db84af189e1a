"""Deterministic pseudorandom values derived from a seed and row keys.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Draw a uniform value strictly between 0 and 1. Different salts give independent draws."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), 12)
    return (bits + 0.5) / float(2**52)


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return (F.floor(draw * (high - low + 1)) + low).cast("int")


def uniform_choice(draw: Column, values: Sequence) -> Column:
    """Map a uniform draw to one of ``values`` with equal probability."""
    return F.element_at(F.lit(list(values)), uniform_int(draw, 1, len(values)))


def weighted_choice(draw: Column, weights: Mapping) -> Column:
    """Map a uniform draw to a key of ``weights``, whose values must sum to 1."""
    *thresholds, (last_value, _) = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *(F.when(draw < bound, value) for value, bound in thresholds), F.lit(last_value)
    )
