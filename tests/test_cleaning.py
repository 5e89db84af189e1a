"""Test validation, cleaning and merging on small synthetic DataFrames."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill import schemas
from tallymill.operators import cleaning, merge
from tallymill.operators.dedup import first_per_key, latest_staged
from tallymill.reports import summaries
from tests.support import (
    DAY,
    NOON,
    to_multiset,
    column,
    create_fact_df,
    raw_rows,
    records,
    staged_rows,
)


def test_validation_reports_all_missing_columns(spark):
    raw_df = raw_rows(spark, {})
    assert schemas.require_columns(raw_df) is raw_df
    with pytest.raises(ValueError, match="missing columns: amount, status$"):
        schemas.require_columns(
            raw_df.drop("amount").withColumnRenamed("status", "Status")
        )


def test_conform_reorders_casts_and_drops_columns(spark):
    fact_df = create_fact_df(spark, {})
    string_df = fact_df.selectExpr(
        "1 AS extra", *(f"string({c}) AS {c}" for c in fact_df.columns[::-1])
    )
    conformed_df = schemas.conform(string_df, schemas.FACT)
    assert conformed_df.dtypes == fact_df.dtypes
    assert records(conformed_df) == records(fact_df)


def test_clean_converts_dirty_row_to_fact_row(spark):
    dirty_row = {
        "date": "2024-06-05 10:00:00",
        "merchant": "\to'neil b2b\u00a0",
        "category": "ACH Payment",
        "amount": 75000,
        "currency": " usd",
        "status": "Completed ",
        "fee_amount": "75.50",
    }
    assert records(cleaning.clean(raw_rows(spark, dirty_row), processed_at=NOON)) == [
        {
            "transaction_id": "T1",
            "date": date(2024, 6, 5),
            "merchant": "O'Neil B2B",
            "category": "Ach Payment",
            "amount": 75000,
            "currency": "USD",
            "status": "completed",
            "account_id": "ACC1",
            "fee_amount": Decimal("75.50"),
            "net_amount": Decimal("74924.50"),
            "is_large_transaction": 1,
            "transaction_year": 2024,
            "transaction_month": 6,
            "transaction_quarter": 2,
            "processed_at": NOON,
        }
    ]


@pytest.mark.parametrize("partitions", [1, 4])
def test_dedup_keeps_first_row_and_treats_null_ids_as_equal(spark, partitions):
    ids = ["a", None, "a", "A", None, "a"]
    raw_df = raw_rows(spark, *({"transaction_id": value} for value in ids))
    assert sorted(
        column(first_per_key(raw_df.repartition(partitions)), "ingest_seq")
    ) == [1, 2, 4]


def test_clean_deduplicates_then_keeps_positive_completed_rows(spark):
    raw_df = raw_rows(
        spark,
        {"transaction_id": "kept", "amount": "0.01"},
        *({"amount": amount} for amount in (0, -1, None)),
        *({"status": status} for status in ("pending", "failed", "", None)),
        {"transaction_id": "resent", "amount": -5},
        {"transaction_id": "resent", "amount": 20},
    )
    assert column(cleaning.clean(raw_df), "transaction_id") == ["kept"]


def test_clean_imputes_null_names_but_not_blank_names(spark):
    raw_df = raw_rows(
        spark, {"merchant": None, "category": None}, {"merchant": "  ", "category": ""}
    )
    names = to_multiset(cleaning.clean(raw_df), "merchant", "category")
    assert names == Counter([("Unknown Merchant", "Uncategorized"), ("", "")])


def test_row_with_missing_fee_and_invalid_date_is_kept_with_nulls(spark):
    cleaned_df = cleaning.clean(
        raw_rows(spark, {"fee_amount": None, "date": "2024-02-30"})
    )
    assert list(
        to_multiset(cleaned_df, "net_amount", "date", "transaction_quarter")
    ) == [(None, None, None)]


def test_strict_parsing_raises_on_invalid_date_but_allows_null(spark):
    def parse_strict(date_str):
        rule = cleaning.DateRule(strict=True)
        return (
            cleaning.clean(raw_rows(spark, {"date": date_str}), dates=rule).first().date
        )

    assert parse_strict(None) is None
    with pytest.raises(SparkRuntimeException, match="2024-02-30"):
        parse_strict("2024-02-30")


@pytest.mark.parametrize(
    ("layout", "days"),
    [("yyyy-MM-dd", [DAY, None]), ("MM/dd/yyyy", [None, DAY]), ("any", [DAY, DAY])],
)
def test_dates_are_parsed_with_configured_format(spark, layout, days):
    raw_df = raw_rows(spark, {"date": "2024-03-15"}, {"date": "03/15/2024"})
    assert (
        column(cleaning.read_dates(raw_df, cleaning.DateRule(layout)), "date") == days
    )


def test_large_transaction_threshold_is_inclusive_and_configurable(spark):
    fact_df = create_fact_df(
        spark, *({"amount": amount} for amount in (500, "49999.99", 50000, None))
    )
    assert column(cleaning.enrich(fact_df), "is_large_transaction") == [0, 0, 1, 0]
    assert column(cleaning.enrich(fact_df, Decimal(500)), "is_large_transaction") == [
        1,
        1,
        1,
        0,
    ]


def test_upsert_uses_latest_staged_row_and_is_idempotent(spark):
    def build_rows(*pairs):
        return ({"transaction_id": key, "amount": amount} for key, amount in pairs)

    target_df = create_fact_df(
        spark, *build_rows(("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 6))
    )
    batch_df = latest_staged(
        staged_rows(spark, *build_rows(("b", 3), ("b", 4), ("c", 5), (None, 7)))
    )
    merged_df = merge.upsert(target_df, batch_df)
    expected = Counter([("a", 1), ("a", 1), ("b", 4), ("c", 5), (None, 7)])
    assert to_multiset(merged_df, "transaction_id", "amount") == expected
    assert (
        to_multiset(merge.upsert(merged_df, batch_df), "transaction_id", "amount")
        == expected
    )


def test_empty_batch_clears_target_date_and_preserves_null_dates(spark):
    target_df = create_fact_df(
        spark, {"date": DAY}, {"date": None}, {"date": DAY + timedelta(1)}
    )
    result_df = merge.replace_dates(target_df, staged_rows(spark), [DAY])
    assert sorted(column(result_df, "transaction_id")) == ["T2", "T3"]


def test_reports_sort_by_amount_desc_then_name_nulls_last(spark):
    amount_by_name = {"b": 5, None: 5, "Z": 5, "a": 1, "Unknown Merchant": 9}
    fact_df = create_fact_df(
        spark,
        *(
            dict.fromkeys(["transaction_id", "merchant", "category"], name)
            | {"amount": amount, "is_large_transaction": 1}
            for name, amount in amount_by_name.items()
        ),
    )
    expected_order = ["Unknown Merchant", "Z", "b", None, "a"]
    assert column(summaries.summarize_categories(fact_df), "category") == expected_order
    assert (
        column(summaries.get_flagged_transactions(fact_df), "transaction_id")
        == expected_order
    )
    merchants_df = summaries.summarize_merchants(fact_df)
    assert column(summaries.get_top_merchants(merchants_df, 1), "merchant") == ["Z"]
    with pytest.raises(ValueError):
        summaries.get_top_merchants(merchants_df, -1)


def test_empty_warehouse_summary_has_zeros_and_no_top_merchant(spark):
    assert list(
        to_multiset(summaries.compute_executive_summary(create_fact_df(spark)))
    ) == [(0, 0, 0, 0, None, None)]
