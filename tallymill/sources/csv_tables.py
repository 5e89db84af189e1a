"""CSV tables passed between pipeline stages or exported to users.

``write_csv`` and ``read_csv`` round-trip losslessly, preserving whitespace, quotes, line breaks,
arbitrary characters, microseconds, and null (an empty field) versus the empty string (``""``).
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.runtime import storage

# Files that may contain quoted line breaks are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

# Empty marker file that identifies a folder of these size-capped multi-line files.
_MULTI_LINE_MARKER = "_MULTI_LINE"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with ``rows`` as CSV files with headers, preserving order."""
    rows.write.options(
        **_CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode="overwrite")
    storage.create_text_file(rows.sparkSession, f"{path}/{_MULTI_LINE_MARKER}", "")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files using ``schema``, or with all columns as strings if none is given.

    By default, large files are split across tasks and a quoted line break fails the read. With
    ``multi_line``, or for ``write_csv`` output, quoted line breaks are preserved and each file is
    read by one task. Types are never inferred, as that would take an extra pass and turn the id
    ``001`` into 1. A mismatched header fails the read instead of populating the wrong columns.
    """
    multi_line = multi_line or storage.exists(spark, f"{path}/{_MULTI_LINE_MARKER}")
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        # A record split by a line break is only detected if all of its fields are parsed.
        columnPruning=multi_line,
        # Without an explicit nullValue, "" is read as null. Use a sentinel no file will contain.
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path, schema)
