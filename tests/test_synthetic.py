"""Test that synthetic payments and injected defects are deterministic and match the expected rates."""

from collections import Counter
from decimal import Decimal
from math import exp

import pytest

from tallymill import rules
from tallymill.operators import queries, synthetic
from tallymill.plans.queries import synthetic_extract_job
from tallymill.sources.tables import read_staged
from tests.support import to_multiset, group_rows, is_within_binomial_tolerance, records


def test_generated_payments_match_expected_distributions(spark, data):
    rows = records(queries.generate_transactions(spark, data.folder))
    count = len(data.table("raw_transactions"))
    assert [row["transaction_id"] for row in rows] == [
        f"TXN{i:08d}" for i in range(count)
    ]
    for row in rows:
        assert "2024-01-01" <= row["date"] <= "2024-12-30"
        assert "ACC1000" <= row["account_id"] <= "ACC9998"
        assert row["fee_amount"] >= row["amount"] * rules.LOWEST_FEE_RATE - Decimal(
            "0.005"
        )
        assert row["fee_amount"] <= row["amount"] * rules.HIGHEST_FEE_RATE + Decimal(
            "0.005"
        )

    expected = {
        "currency": {"USD": 0.70, "EUR": 0.12, "GBP": 0.08, "CAD": 0.06, "JPY": 0.04},
        "status": {"completed": 0.6, "pending": 0.2, "failed": 0.2},
        "merchant": dict.fromkeys(synthetic.MERCHANTS, 1 / 15),
        "category": dict.fromkeys(rules.CATEGORIES, 1 / 6),
    }
    for name, rates in expected.items():
        observed = Counter(row[name] for row in rows)
        assert set(observed) <= set(rates)
        assert all(
            is_within_binomial_tolerance(observed[value], count, rate)
            for value, rate in rates.items()
        )
    for threshold in (100, 2_000, 50_000):
        tail_prob = (
            0.8 * exp(-threshold / 500)
            + 0.15 * exp(-threshold / 5_000)
            + 0.05 * exp(-threshold / 75_000)
        )
        assert is_within_binomial_tolerance(
            sum(row["amount"] > threshold for row in rows), count, tail_prob
        )


def test_synthetic_extract_appends_duplicates_and_matches_defect_rates(spark, data):
    landed_df = synthetic_extract_job(spark, data.folder)
    count = len(data.table("raw_transactions"))
    assert to_multiset(landed_df) == to_multiset(synthetic.generate_feed(spark, count))

    rows = sorted(records(landed_df), key=lambda row: row["ingest_seq"])
    assert [row["ingest_seq"] for row in rows[:count]] == list(range(count))
    assert len({row["ingest_seq"] for row in rows}) == len(rows)
    for duplicate in rows[count:]:
        original = rows[int(duplicate["transaction_id"][3:])]
        assert all(
            duplicate[name] == original[name]
            for name in ("date", "account_id", "fee_amount")
        )
    assert is_within_binomial_tolerance(len(rows) - count, count, 0.03)
    assert is_within_binomial_tolerance(
        sum(row["merchant"] is None for row in rows), count, 0.04
    )
    assert is_within_binomial_tolerance(
        sum(row["category"] is None for row in rows), count, 0.02
    )
    assert is_within_binomial_tolerance(
        sum(row["amount"] < 0 for row in rows), count, 0.01
    )


def test_generated_rows_depend_only_on_index_and_seed(spark):
    baseline_rows = records(synthetic.generate_payments(spark, 101))
    assert records(synthetic.generate_payments(spark, 1001))[:101] == baseline_rows
    assert records(synthetic.generate_payments(spark, 101, seed=1)) != baseline_rows
    with pytest.raises(ValueError):
        synthetic.generate_payments(spark, -1)


def test_injected_defects_match_marker_columns(spark, data):
    staged_by_seq = {row["stage_seq"]: row for row in data.table("staged_transactions")}
    rows = records(queries.inject_defects(spark, data.folder))
    assert sorted(row["stage_seq"] for row in rows if row["copy_no"] == 0) == sorted(
        staged_by_seq
    )
    for row in rows:
        source = staged_by_seq[row["stage_seq"]]
        assert row["merchant"] == (
            None if row["merchant_nulled"] else source["merchant"]
        )
        assert row["category"] == (
            None if row["category_nulled"] else source["category"]
        )
        amount = source["amount"]
        assert row["amount"] == (-abs(amount) if row["amount_negated"] else amount)
        assert all(
            row[name] == source[name] for name in ("transaction_id", "fee_amount")
        )
        row["run_date"] = source["run_date"]

    markers = ("copy_no", "merchant_nulled", "category_nulled", "amount_negated")
    for group in [rows, *group_rows(rows, "run_date").values()]:
        original_count = sum(row["copy_no"] == 0 for row in group)
        for marker, rate in zip(markers, (0.03, 0.04, 0.02, 0.01)):
            assert is_within_binomial_tolerance(
                sum(row[marker] for row in group), original_count, rate
            )


@pytest.mark.parametrize(
    ("query", "rates"),
    [
        (queries.inject_duplicates, {"copy_no": 0.03}),
        (queries.inject_nulls, {"merchant_nulled": 0.04, "category_nulled": 0.02}),
        (queries.inject_invalid_amounts, {"amount_negated": 0.01}),
    ],
)
def test_each_defect_type_preserves_rows_and_matches_expected_rate(
    spark, data, query, rates
):
    staged = data.table("staged_transactions")
    rows = records(query(spark, data.folder))
    assert {row["stage_seq"] for row in rows} == {row["stage_seq"] for row in staged}
    for marker, rate in rates.items():
        assert is_within_binomial_tolerance(
            sum(row[marker] for row in rows), len(staged), rate
        )


def test_defect_injection_is_independent_of_partitioning(spark, data):
    staged_df = read_staged(spark, data.folder)
    corrupted_dfs = [
        synthetic.add_defects(staged_df.repartition(n), "stage_seq") for n in (1, 7)
    ]
    assert to_multiset(corrupted_dfs[0]) == to_multiset(corrupted_dfs[1])
