"""The landing area, where source systems deliver CSV files: ``<root>/<run date>/<file name>``.

Each file is a delivery with its own header. For files in subfolders, the delivery name includes
the subfolder path. The exception is a folder named ``file_name=<name>``, which holds one large
multipart delivery: its parts are concatenated in order, with a single header at the start.

Files are scanned once, as text, so that they can be split across tasks. Empty files and files that
Spark skips because of their names are reported as rejected rather than silently ignored.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill import schemas
from tallymill.operators import deliveries
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize
from tallymill.sources import line_numbers
from tallymill.sources.line_numbers import PATH
from tallymill.sources.run_folders import RUN_FOLDER_PATTERN, list_runs
from tallymill.sources.tables import create_small_dataframe

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# File names that Spark skips, and the marker and metadata files that tools write next to data.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|.*\._COPYING_"
    r"|\..*\.crc|\.spark-staging-.*|\.DS_Store"
)


def read_deliveries(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """Read all delivery lines in the landing area ``root``, or only those in ``folders``.

    Each row has its line key, validation status and typed fields. Lines are split once and
    materialized, so the result is cheap to reuse.
    """
    text_df = line_numbers.with_file_block(
        spark.read.options(**_TEXT_READ_OPTIONS).text(list(folders) or root)
    )
    parsed_df = parse_materialized_lines(materialize(split_text(text_df)), root)
    skipped_df = find_skipped_files(spark, root, *folders)
    return (
        parsed_df
        if skipped_df is None
        else parsed_df.unionByName(skipped_df, allowMissingColumns=True)
    )


def read_runs(spark: SparkSession, root: str, run_dates: Sequence[date]) -> DataFrame:
    """Call ``read_deliveries`` on only the folders for ``run_dates``."""
    folders = list_runs(spark, root)
    if missing := [
        run_date.isoformat() for run_date in run_dates if run_date not in folders
    ]:
        raise FileNotFoundError(f"no folder for {', '.join(missing)} in {root}")
    if not run_dates:
        return create_small_dataframe(spark, [], deliveries.PARSED)
    return read_deliveries(spark, root, *(folders[run_date] for run_date in run_dates))


def read_text_stream(reader: DataStreamReader, root: str) -> DataFrame:
    """Stream new deliveries as text, to be passed to ``split_text`` per micro-batch."""
    return line_numbers.with_file_block(reader.options(**_TEXT_READ_OPTIONS).text(root))


def split_text(text_df: DataFrame) -> DataFrame:
    """Record scan order, strip trailing carriage returns and split lines. No header is needed."""
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    lines_df = (
        line_numbers.with_scan_order(text_df)
        .withColumn("line_text", stripped_line)
        .drop("value")
    )
    return deliveries.split_lines(lines_df)


def parse_materialized_lines(lines_df: DataFrame, root: str) -> DataFrame:
    """Number the materialized ``split_text`` lines and parse each using its delivery's header."""
    blocks_df = line_numbers.summarize_blocks(lines_df, "heading")
    delivery_window = Window.partitionBy(*deliveries.FILE_KEYS).orderBy(
        line_numbers.block_order()
    )
    blocks_df = _with_delivery_metadata(blocks_df, root).withColumn(
        "line_text", F.first("heading").over(delivery_window)
    )
    headers_df = deliveries.describe_headers(blocks_df.drop("heading"))
    numbered_df = line_numbers.number_lines(
        lines_df.drop("heading"), headers_df, deliveries.FILE_KEYS
    )
    return deliveries.parse_records(numbered_df)


def find_skipped_files(
    spark: SparkSession, root: str, *folders: str
) -> DataFrame | None:
    """Return a rejection record for each empty or hidden file, or ``None`` if there are none.

    Each record is represented as the file's first line.
    """

    def iter_skipped_files(folder: str, is_parent_hidden: bool) -> Iterator[dict]:
        entries = storage.list_entries(spark, folder)
        is_multipart = re.search(rf"/{RUN_FOLDER_PATTERN}/file_name=[^/]+$", folder)
        has_nonempty_parts = is_multipart and any(entry.size for entry in entries)
        for entry in entries:
            is_hidden = is_parent_hidden or bool(
                _HIDDEN_FILE_PATTERN.fullmatch(entry.name)
            )
            if _MARKER_FILE_PATTERN.fullmatch(entry.name):
                continue
            if entry.is_folder:
                yield from iter_skipped_files(f"{folder}/{entry.name}", is_hidden)
            elif is_hidden or (entry.size == 0 and not has_nonempty_parts):
                yield {PATH: entry.uri, "is_hidden": is_hidden}

    files = [
        file
        for folder in folders or [root]
        for file in iter_skipped_files(folder, False)
    ]
    if not files:
        return None
    files_df = create_small_dataframe(
        spark, files, schemas.layout(_path=schemas.TEXT, is_hidden=schemas.BOOLEAN)
    )
    return deliveries.reject_unread_files(
        _with_delivery_metadata(files_df, root).drop(PATH).distinct()
    )


def _with_delivery_metadata(files_df: DataFrame, root: str) -> DataFrame:
    """Add the delivery's ``run_date`` and ``file_name``, parsed from ``PATH``."""
    # The run date folder is a direct child of ``root`` or, failing that, ``root`` itself.
    depth = storage.depth(files_df.sparkSession, root)
    prefix_pattern = rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{max(depth - 1, 0)},{depth}}}"
    path_pattern = (
        rf"{prefix_pattern}/{RUN_FOLDER_PATTERN}/(?:file_name=([^/]+)/[^/]+|(.+))\z"
    )
    run_date, multipart_name, file_name = (
        F.regexp_extract(PATH, path_pattern, group) for group in (1, 2, 3)
    )
    invalid_path_error = F.raise_error(
        F.concat(F.lit("not in a run date's folder: "), PATH)
    )
    metadata_cols = {
        "run_date": F.when(run_date == "", invalid_path_error).otherwise(
            run_date.cast("date")
        ),
        "file_name": _url_decode_name(
            F.when(file_name != "", file_name).otherwise(
                _url_decode_name(multipart_name)
            )
        ),
    }
    return files_df.withColumns(metadata_cols)


def _url_decode_name(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
