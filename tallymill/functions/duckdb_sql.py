"""DuckDB SQL equivalents of the column expressions, for other packages' ``duckdb_sql`` modules.

Those modules provide a simple reference implementation of each query and are not meant to scale.
They are used only by the tests, to verify the Spark results.
"""

_SPACE = r"[\x09-\x0D\x{85}\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def strip_and_lower(text: str) -> str:
    """Strip and lowercase ``text``."""
    return f"lower({strip(text)})"


def normalize_name(text: str) -> str:
    """Strip ``text`` and capitalize each run of cased letters."""
    tokens = f"regexp_extract_all({strip(text)}, '[{_CASED}]+|[^{_CASED}]+')"
    title_cased = (
        f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {tokens}], '')"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({title_cased}, '') END"


def parse_iso_date(text: str) -> str:
    """Parse the first ten characters of ``text`` as an ISO date; null if invalid."""
    matches_format = (
        rf"regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN try_cast(left({text}, 10) AS DATE) END"


def divide_half_up(numerator: str, denominator: str, precision: int = 18) -> str:
    """Divide numbers with at most two decimals, rounding half away from zero to two places."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    hundredths = f"(200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    signed = f"(sign({dividend}) * sign({divisor}) * ({hundredths}))::DECIMAL(30, 0)"
    return f"try_cast({signed} * 0.01 AS DECIMAL({precision}, 2))"


def total(amount: str) -> str:
    """Sum ``amount`` as ``DECIMAL(28, 2)``; null if there are no non-null values."""
    return f"sum({amount})::DECIMAL(28, 2)"


def sum_or_zero(amount: str, where: str = "true") -> str:
    """Sum ``amount`` over rows matching ``where``; 0 if there are no non-null values."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28, 2)"


MONTH_START = "date_trunc('month', date)::DATE"
COUNT_AND_VOLUME = f"count(*) AS transaction_count, {total('amount')} AS total_volume"
