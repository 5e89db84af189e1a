"""Parse the lines of delivered CSV files into typed records, using each file's own header.

``split_lines`` splits lines into fields, ``describe_headers`` derives a column layout from a header
line, and ``parse_records`` applies that layout to the file's lines. The remaining functions filter
and aggregate the parsed lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.csv_records import split_record, unquote, nullify_tokens
from tallymill.functions.money import parse_money, sum_or_zero
from tallymill.runtime.scratch import materialize

FILE_KEYS = ("run_date", "file_name")

# Parse outcomes for a line, stored in the verdict column.
HEADER = "header"
EMPTY = "empty"
LANDED = "landed"
REFUSED_FILE, EMPTY_FILE, HIDDEN_FILE = REFUSALS = (
    "refused_file",
    "empty_file",
    "hidden_file",
)
BROKEN_QUOTING, SURPLUS_FIELDS = MALFORMED = ("broken_quoting", "surplus_fields")

QUARANTINE = schemas.layout(
    schemas.DELIVERED_LINES, verdict=schemas.TEXT, missing_required=schemas.TEXT
)
PARSED = schemas.layout(QUARANTINE, schemas.PAYMENT)
FILE_STATISTICS = schemas.layout(
    schemas.subset(schemas.LINE_KEY, *FILE_KEYS),
    accepted=schemas.BOOLEAN,
    landed_rows=schemas.LONG,
    quarantined_lines=schemas.LONG,
    landed_amount=schemas.MONEY_TOTAL,
)


@dataclass(frozen=True)
class IngestResult:
    """Ingestion metrics for a set of delivered files."""

    landed_rows: int = 0
    quarantined_lines: int = 0
    refused_files: int = 0
    lacking: Sequence[str] = ()
    """Distinct sets of required columns missing from rejected files, each comma-separated."""

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions that compute these fields from parsed lines."""
        is_rejected_file = _has_verdict(*REFUSALS) & (F.col("line_no") == 1)
        missing_cols = F.collect_set(
            F.when(is_rejected_file, F.col("missing_required"))
        )
        return [
            *_line_counts(),
            F.count_if(is_rejected_file).alias("refused_files"),
            F.sort_array(missing_cols).alias("lacking"),
        ]


def check_headers(lines: DataFrame) -> DataFrame:
    """Check headers for required columns and schema drift, returning one row per file.

    ``lines`` is a table of numbered lines. A file's header is its lowest-numbered line.
    """
    files = lines.groupBy(*FILE_KEYS).agg(
        F.min("line_no").alias("line_no"),
        F.count_if(F.col("line_text") != "").alias("filled"),
    )
    extra_cols = F.filter("names", lambda name: ~name.isin(schemas.PAYMENT.names))
    return _with_header_names(
        lines.join(materialize(files), [*FILE_KEYS, "line_no"])
    ).select(
        *FILE_KEYS,
        (F.col("missing_required") == "").alias("is_valid"),
        "missing_required",
        _missing_columns(schemas.OPTIONAL_COLUMNS).alias("missing_optional"),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        (F.col("filled") - (F.col("line_text") != "").cast("long")).alias("data_lines"),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into ``fields`` and add ``field_count``, which is 0 for an empty line.

    Both are null if the quoting is malformed, and only then is ``line_text`` retained. A line that
    contains any required column name is also copied to ``heading``, so that headers can be found
    without scanning the records.
    """
    line = F.col("line_text")
    has_required_name = reduce(
        or_, (line.contains(name) for name in schemas.REQUIRED_COLUMNS)
    )
    return lines.withColumn("fields", split_record(line)).withColumns(
        {
            "field_count": F.when(line == "", 0).otherwise(F.array_size("fields")),
            "heading": F.when(has_required_name, line),
            "line_text": F.when(F.col("fields").isNull(), line),
        }
    )


def describe_headers(headers: DataFrame) -> DataFrame:
    """Replace each header's ``line_text`` with its column layout.

    The layout consists of the ``missing_required`` column names, ``width`` (the field count) and
    ``places`` (the zero-based indices of the nine payment columns, null where absent). A duplicate
    column name resolves to its first occurrence.
    """
    indices = [
        F.nullif(F.array_position("names", n), F.lit(0)) - 1
        for n in schemas.PAYMENT.names
    ]
    layout = {"width": F.size("names"), "places": F.array(*indices).cast("array<int>")}
    return _with_header_names(headers).withColumns(layout).drop("names", "line_text")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into the nine payment columns and assign each line a ``verdict``.

    ``lines`` must be split, numbered and joined to their file's layout. A file missing a required
    column is rejected entirely. In other files, lines with malformed quoting or too many fields
    are quarantined, and short lines are padded with nulls. ``line_text`` is null for landed lines.
    """
    field_count = F.col("field_count")
    verdict = (
        F.when(F.col("missing_required") != "", REFUSED_FILE)
        .when(F.col("line_no") == 1, HEADER)
        .when(field_count == 0, EMPTY)
        .when(field_count.isNull(), BROKEN_QUOTING)
        .when(field_count > F.col("width"), SURPLUS_FIELDS)
        .otherwise(LANDED)
    )
    names = schemas.PAYMENT.names
    raw_line = F.coalesce("line_text", F.array_join("fields", ","))
    return (
        lines.withColumn("verdict", verdict)
        .withColumns(
            {name: F.expr(f"get(fields, places[{i}])") for i, name in enumerate(names)}
        )
        .withColumns({name: unquote(F.col(name)) for name in names})
        .withColumns(nullify_tokens(names))
        .withColumns(
            {name: parse_money(F.col(name)) for name in ("amount", "fee_amount")}
        )
        .withColumn("line_text", F.when(~_has_verdict(LANDED), raw_line))
        .select(*PARSED.names)
    )


def reject_unread_files(files: DataFrame) -> DataFrame:
    """Create a line 1 rejection record, hidden or empty, for each file that yielded no lines."""
    verdict = F.when(F.col("is_hidden"), HIDDEN_FILE).otherwise(EMPTY_FILE)
    return files.select(
        *FILE_KEYS, F.lit(1).cast("long").alias("line_no"), verdict.alias("verdict")
    )


def landed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records with their source file and line number."""
    return parsed_df.filter(_has_verdict(LANDED)).select(*schemas.LANDED.names)


def quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines and all lines of rejected files, with their original text."""
    return parsed_df.filter(_has_verdict(*REFUSALS, *MALFORMED)).select(
        *QUARANTINE.names
    )


def file_statistics(parsed_df: DataFrame) -> DataFrame:
    """Return each file's acceptance status, landed and quarantined counts, and landed amount."""
    return parsed_df.groupBy(*FILE_KEYS).agg(
        F.bool_and(~_has_verdict(*REFUSALS)).alias("accepted"),
        *_line_counts(),
        sum_or_zero("amount", _has_verdict(LANDED)).alias("landed_amount"),
    )


def _has_verdict(*verdicts: str) -> Column:
    return F.col("verdict").isin(*verdicts)


def _line_counts() -> list[Column]:
    return [
        F.count_if(_has_verdict(LANDED)).alias("landed_rows"),
        F.count_if(_has_verdict(*MALFORMED)).alias("quarantined_lines"),
    ]


def _with_header_names(headers: DataFrame) -> DataFrame:
    """Add the column names parsed from each header. An empty or malformed header has none."""
    text = F.regexp_replace("line_text", r"\A\x{FEFF}", "")
    names = F.when(text != "", F.transform(split_record(text), unquote))
    parsed_df = headers.withColumn(
        "names", F.coalesce(names, F.array().cast("array<string>"))
    )
    return parsed_df.withColumn(
        "missing_required", _missing_columns(schemas.REQUIRED_COLUMNS)
    )


def _missing_columns(expected: Sequence[str]) -> Column:
    return F.array_join(F.array_except(F.lit(list(expected)), "names"), ",")
