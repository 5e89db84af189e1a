"""Line numbering for files that are split across tasks.

Spark splits a file into blocks and reads each block sequentially in one task. A line's number is
therefore its position within its block plus the line count of all preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.runtime.scratch import materialize

PATH, _BLOCK_START = _BLOCK = ["_path", "_block_start"]
_SCAN_ORDER = "_scan_order"


def with_file_block(df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each row of a file scan or file stream."""
    block_cols = {
        PATH: F.col("_metadata.file_path"),
        _BLOCK_START: F.col("_metadata.file_block_start"),
    }
    return df.withColumns(block_cols)


def with_scan_order(df: DataFrame) -> DataFrame:
    """Add each row's read order within its task. ``df`` must come directly from a file scan."""
    return df.withColumn(_SCAN_ORDER, F.monotonically_increasing_id())


def file_order() -> Column:
    """Return a sort key that orders files by name, and Spark part files in write order."""
    file_name = F.substring_index(PATH, "/", -1)
    # Part numbers can exceed their zero padding, so a longer number must sort after a shorter one.
    width = F.when(
        file_name.startswith("part-"), F.length(F.substring_index(file_name, "-", 2))
    )
    return F.struct(width.alias("width"), PATH)


def block_order() -> Column:
    """Return a sort key that orders blocks by file, then by offset."""
    return F.struct(file_order().alias("file"), _BLOCK_START)


def summarize_blocks(lines_df: DataFrame, column: str) -> DataFrame:
    """Return one row per block, with its ``PATH`` and the ``column`` value of its first line.

    ``lines_df`` must be the unfiltered output of ``with_file_block`` and ``with_scan_order``. It
    must also be materialized, since a second scan might split the files differently.
    """
    return lines_df.groupBy(*_BLOCK).agg(
        F.count("*").alias("_lines"),
        F.max(_SCAN_ORDER).alias("_last_mark"),
        F.min_by(column, _SCAN_ORDER).alias(column),
    )


def number_lines(
    lines_df: DataFrame, blocks_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``line_no`` that runs across the files of each key, without sorting lines.

    ``blocks_df`` is the ``summarize_blocks`` output for ``lines_df``, extended with ``keys`` and
    any extra columns. These columns are also joined onto the lines.
    """
    last_line_no = F.sum("_lines").over(
        Window.partitionBy(*keys).orderBy(block_order())
    )
    offsets_df = blocks_df.withColumn("_shift", last_line_no - F.col("_last_mark"))
    return (
        lines_df.join(materialize(offsets_df.drop("_lines", "_last_mark")), _BLOCK)
        .withColumn("line_no", F.col(_SCAN_ORDER) + F.col("_shift"))
        .drop(*_BLOCK, _SCAN_ORDER, "_shift")
    )
