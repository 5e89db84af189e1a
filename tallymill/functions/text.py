"""Text normalization for names, currency codes and statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Matches a pipe, or an uncased non-space character immediately before a cased one.
_BAR_OR_WORD_BREAK = rf"[^a-z](?:(?<=\|)|(?<![ {_CASED}])(?=[{_CASED}]))"

# Fast path: most names are ASCII and already stripped and title-cased.
_ALREADY_NORMALIZED = r"\A[A-Z][a-z]*+(?:[ -@]++[A-Z][a-z]*+)*+[!-@]*+\z"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces.

    Trimming by a character list is slow, so it is skipped when both ends are visible ASCII.
    """
    text = as_column(text)
    is_stripped = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_stripped, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def title_case(text: Column) -> Column:
    """Convert each run of cased letters to title case, e.g. ``O'Neil``, ``B2B``.

    ``initcap`` only splits words on spaces, so a temporary ``"| "`` marker is inserted at other
    word boundaries. Existing pipes are also marked so that they are not mistaken for markers.
    """
    delimited = F.regexp_replace(text, _BAR_OR_WORD_BREAK, "$0| ")
    return F.replace(F.initcap(delimited), F.lit("| "), F.lit(""))


def standard_name(text: Column | str) -> Column:
    """Normalize a merchant or category name to its warehouse form: stripped and title-cased."""
    text = as_column(text)
    return F.when(text.rlike(_ALREADY_NORMALIZED), text).otherwise(
        title_case(strip(text))
    )


def initcap_name(text: Column | str) -> Column:
    """Trim and apply SQL ``initcap``, which only splits words on spaces: ``O'neil``, ``B2b``."""
    return F.initcap(F.trim(text))


def normalize_currency_code(text: Column | str = "currency") -> Column:
    """Strip and uppercase a currency code."""
    return F.upper(strip(text))


def strip_and_lower(text: Column | str) -> Column:
    """Strip and lowercase text, for status values and case-insensitive comparisons."""
    return F.lower(strip(text))
