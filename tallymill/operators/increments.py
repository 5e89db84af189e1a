"""Split a stored table into batches that simulate incremental loads."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_increments(
    df: DataFrame, split_col: Column, num_splits: int = 2
) -> list[DataFrame]:
    """Split into up to ``num_splits`` equal-width ascending ranges of the integer ``split_col``."""
    if num_splits < 1:
        raise ValueError(f"cannot cut a table into {num_splits} increments")
    min_val, max_val = df.agg(F.min(split_col), F.max(split_col)).first()
    if min_val is None:
        return [df]
    bounds = {
        min_val + (max_val + 1 - min_val) * i // num_splits
        for i in range(num_splits + 1)
    }
    return [
        df.filter(split_col.between(start, end - 1))
        for start, end in pairwise(sorted(bounds))
    ]
