"""Strict date parsing. Invalid dates become null instead of being rolled over or inferred."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# There is no year 0000.
_YEAR = r"(?!0000)\d{4}"

# Date formats used by source systems: format -> regex.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"\A{_YEAR}-\d\d-\d\d(?:[ T]|\z)",
    "MM/dd/yyyy": rf"\A\d\d/\d\d/{_YEAR}\z",
    "dd.MM.yyyy": rf"\A\d\d\.\d\d\.{_YEAR}\z",
    "yyyyMMdd": rf"\A{_YEAR}\d\d\d\d\z",
}


def parse_iso_date(text: Column | str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date."""
    prefix = F.substring(text, 1, 10)
    return F.when(prefix.rlike(DATE_FORMATS["yyyy-MM-dd"]), prefix.try_cast("date"))


def date_layout(text: Column) -> Column:
    """Detect the date format of ``text`` without checking that the date is valid."""
    return F.coalesce(
        *(F.when(text.rlike(pattern), fmt) for fmt, pattern in DATE_FORMATS.items())
    )


def parse_date_with_format(text: Column, date_format: Column) -> Column:
    """Parse ``text`` as a date using the format returned by ``date_layout``."""

    def to_iso_string(fmt: str) -> Column:
        parts = (
            F.substring(text, fmt.index(p) + 1, len(p)) for p in ("yyyy", "MM", "dd")
        )
        return F.when(date_format == fmt, F.concat_ws("-", *parts))

    return F.coalesce(*map(to_iso_string, DATE_FORMATS)).try_cast("date")


def month_start(date_col: Column | str = "date") -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def period_labels(date_col: Column | str) -> dict[str, Column]:
    """Return a date's period labels by granularity, from month (``2024-03``) up to ``all``."""
    return {
        "month": F.date_format(date_col, "yyyy-MM"),
        "quarter": F.date_format(date_col, "yyyy-'Q'Q"),
        "year": F.date_format(date_col, "yyyy"),
        "all": F.lit("all"),
    }
