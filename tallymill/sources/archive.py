"""The archive of past deliveries, which stores each CSV file as one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.deliveries import FILE_KEYS
from tallymill.operators.ordered import (
    with_large_group_measures,
    running_count,
    repartition_by_range_evenly,
)

_LINE_KEY_COLUMNS = schemas.LINE_KEY.names


def restore_deliveries(archive_df: DataFrame, landing_path: str) -> None:
    """Write archived deliveries back to a landing area as files for reprocessing.

    A large delivery is split into part files so that no single task has to write all of it.
    """
    sorted_df = repartition_by_range_evenly(
        archive_df, _LINE_KEY_COLUMNS
    ).sortWithinPartitions(*_LINE_KEY_COLUMNS)
    writer = (
        sorted_df.select(*FILE_KEYS, "line_text")
        .write.mode("append")
        .partitionBy(*FILE_KEYS)
    )
    writer.text(landing_path, lineSep="\r\n")


def with_archived_line_numbers(
    records_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Replace ``line_no`` in records from restored files with the archived line number.

    The two differ only if the archived numbers are not contiguous from 1.
    """
    contiguity_df = archive_df.groupBy(*FILE_KEYS).agg(
        ((F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))).alias("unbroken")
    )
    if contiguity_df.filter("NOT unbroken").isEmpty():
        return records_df
    line_mapping_df = with_large_group_measures(
        archive_df.select(*_LINE_KEY_COLUMNS),
        FILE_KEYS,
        ["line_no"],
        place=running_count(),
    )
    renamed_df = records_df.withColumnRenamed("line_no", "place")
    return renamed_df.join(line_mapping_df, [*FILE_KEYS, "place"]).select(
        *records_df.columns
    )
