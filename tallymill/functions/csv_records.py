"""Field parsing for single-line RFC 4180 CSV records.

Spark's CSV reader applies one header to a whole directory and silently repairs malformed quoting.
Each input file has its own header and malformed lines must be reported, so regexes are used here.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that represent null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    unquoted_fields = F.when(~line.contains('"'), F.split(line, ","))
    return unquoted_fields.when(line.rlike(_RECORD), quoted_fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a ``split_record`` field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def nullify_tokens(
    columns: Iterable[str], tokens: Sequence[str] = NULL_TOKENS
) -> dict[str, Column]:
    """Build ``withColumns`` expressions that replace ``tokens`` with null in string ``columns``.

    ``DataFrame.replace`` generates a branch per token and column, exceeding JVM compilation limits.
    """
    null_tokens = F.lit(list(tokens)).cast("array<string>")
    return {
        name: F.when(~F.array_contains(null_tokens, F.col(name)), F.col(name))
        for name in columns
    }
