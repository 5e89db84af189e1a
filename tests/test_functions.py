"""Test column expressions against Python equivalents and known examples."""

import csv
import io
from datetime import date
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions import dates, money, text
from tallymill.functions.csv_records import split_record, unquote
from tallymill.sources.tables import create_small_dataframe
from tests.support import column

VALUE_COLUMN = "value"


def evaluate(spark, expression, values) -> dict:
    """Evaluate ``expression`` on string ``values`` in ``VALUE_COLUMN``; map inputs to results."""
    values = list(values)
    df = create_small_dataframe(
        spark, ({VALUE_COLUMN: v} for v in values), schemas.layout(value=schemas.TEXT)
    )
    return dict(zip(values, column(df.select(expression.alias("result")), "result")))


def generate_random_strings(alphabet: str, count: int = 3000) -> list[str]:
    rng = Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_standard_name_matches_python_strip_and_title(spark):
    values = generate_random_strings("abAB  '-.&|2éÉяЯ商ǆ\U0001f600\t\n\u00a0\u3000")
    expected = {value: value.strip().title() for value in values}
    assert evaluate(spark, text.standard_name(VALUE_COLUMN), values) == expected


def test_standard_and_initcap_names_differ_after_punctuation_and_digits(spark):
    names = ["o'neil", "ACH b2b", "\tacme ", None]
    standard_names = evaluate(spark, text.standard_name(VALUE_COLUMN), names)
    initcap_names = evaluate(spark, text.initcap_name(VALUE_COLUMN), names)
    assert list(standard_names.values()) == ["O'Neil", "Ach B2B", "Acme", None]
    assert list(initcap_names.values()) == ["O'neil", "Ach B2b", "\tacme", None]


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        c for c in map(chr, range(0x3100)) if c.isspace() and c not in separators
    ]
    expected = {f"{c}a{c}b{c}{c}": f"a{c}b" for c in whitespace}
    expected |= {f"{c}a{c}": f"{c}a{c}" for c in separators + "\u200b\ufeff~"}
    assert evaluate(spark, text.strip(VALUE_COLUMN), expected) == expected


def test_parse_iso_date_requires_valid_date_in_first_ten_characters(spark):
    leap_day = date(2024, 2, 29)
    expected = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29x"], leap_day
    )
    expected |= dict.fromkeys(
        ["2023-02-29", " 2024-02-29", "2024-2-9", "2024", "", None]
    )
    assert evaluate(spark, dates.parse_iso_date(VALUE_COLUMN), expected) == expected


def test_date_formats_are_parsed_without_swapping_day_and_month(spark):
    date_strings = [
        "2024-03-04",
        "2024-03-04T10",
        "03/04/2024",
        "04.03.2024",
        "20240304",
    ]
    expected = dict.fromkeys(date_strings, date(2024, 3, 4))
    expected |= dict.fromkeys(
        ["13/04/2024", "31.04.2024", "3/4/2024", "2024-03-04x", "٢٠٢٤٠٣٠٤"]
    )
    date_expr = dates.parse_date_with_format(
        F.col(VALUE_COLUMN), dates.date_layout(F.col(VALUE_COLUMN))
    )
    assert evaluate(spark, date_expr, expected) == expected


def test_parse_money_rounds_half_away_from_zero_and_returns_null_if_invalid(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +7. ": "7",
        ".5": "0.5",
        "2.5E-2": "0.03",
    }
    valid_cases |= {
        "0.004": "0",
        "1e-9999999": "0",
        "0e9999999": "0",
        "9" * 16: "9" * 16,
    }
    expected = {value: Decimal(amount) for value, amount in valid_cases.items()}
    expected |= dict.fromkeys(
        ["1,000", "$5", "1e30", "9" * 17, "NaN", "\t5", "5d", ".", "", None]
    )
    assert evaluate(spark, money.parse_money(F.col(VALUE_COLUMN)), expected) == expected


def test_mean_amount_avoids_double_rounding(spark):
    mean_expr = money.mean_amount(
        F.col(VALUE_COLUMN).cast(schemas.MONEY_TOTAL), F.lit(4_000_000)
    )
    expected = {"4019999.99": "1.00", "4020000.00": "1.01", "-4020000.00": "-1.01"}
    assert evaluate(spark, mean_expr, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_percentage_is_null_for_zero_denominator(spark):
    percentage_expr = money.percentage(
        F.lit(Decimal("1.00")), F.col(VALUE_COLUMN).cast(schemas.MONEY_TOTAL)
    )
    assert evaluate(spark, percentage_expr, ["0", "3"]) == {
        "0": None,
        "3": Decimal("33.33"),
    }


def test_split_record_round_trips_csv_fields(spark):
    fields = generate_random_strings('ab ,"\\é', 1500)
    expected = {}
    for index, record in enumerate(zip(fields[::3], fields[1::3], fields[2::3])):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if index % 2 else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        expected[buffer.getvalue()] = list(record)
    expected['"' + 'x""' * 50_000 + '"'] = ['x"' * 50_000]
    # Synthetic lines with deliberately malformed quoting.
    expected |= dict.fromkeys(['"open', 'a"b,c', '"a"b', ' "a"', '"a" ,b', 'a,"b""'])
    assert (
        evaluate(
            spark, F.transform(split_record(F.col(VALUE_COLUMN)), unquote), expected
        )
        == expected
    )
