"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column
from tallymill.schemas import MONEY, MONEY_TOTAL

_DIGITS = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = _DIGITS + r"(?:[eE][+-]?+0*\d{1,5})? *\z"
_UNDERFLOW = _DIGITS + r"[eE]-0*+\d{6,} *\z"
_ZERO = r"\A *+[+-]?+(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++ *\z"


def parse_money(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to cents; null if invalid or on overflow.

    Accepts a sign, an exponent, surrounding spaces and a trailing decimal point. Values with an
    extreme exponent that round to zero are matched by regex, as the cast would fail or be slow.
    """
    return F.coalesce(
        F.when(text.rlike(_NUMBER), text.try_cast(MONEY)),
        F.when(text.rlike(f"{_UNDERFLOW}|{_ZERO}"), F.lit(0).cast(MONEY)),
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(19,0)") / 100).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts; null if all amounts are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a group's amounts, optionally filtered by ``where``; 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TOTAL)


def mean_amount(volume: Column | str, count: Column | str) -> Column:
    """Divide ``volume`` by ``count``, rounding once to cents; null if ``count`` is 0."""
    return _rounded_quotient(as_column(volume), as_column(count)).cast(MONEY)


def percentage(numerator: Column | str, denominator: Column) -> Column:
    """Compute a percentage, rounding once to two decimal places; null if ``denominator`` is 0."""
    return _rounded_quotient(as_column(numerator) * 100, denominator).try_cast(
        "decimal(9,2)"
    )


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a ratio as an unrounded double; null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _rounded_quotient(numerator: Column, denominator: Column) -> Column:
    # Decimal division already rounds its result, and double rounding can be off by a cent.
    # Truncating to a multiple of 0.005 keeps enough precision for a single half-up rounding.
    half_hundredths = F.call_function(
        "div", numerator * 200, F.when(denominator != 0, denominator)
    )
    return F.round(half_hundredths.cast("decimal(19,0)") / 200, 2)
