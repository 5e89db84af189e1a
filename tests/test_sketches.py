"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallymill.sketches import estimates, queries
from tests.support import DAY, group_rows, records


def test_approx_active_accounts_is_close_to_exact_distinct_count(spark, data):
    accounts_by_group = defaultdict(list)
    for row in data.table("fact_transactions"):
        if (day := row["date"]) and row["account_id"] is not None:
            for label in (f"{day:%Y-%m}", f"{day.year}-Q{(day.month + 2) // 3}", "all"):
                accounts_by_group[row["category"], label].append(row["account_id"])

    result = records(queries.approx_active_accounts(spark, data.folder))
    assert len(result) == len(accounts_by_group)
    for row in result:
        account_ids = accounts_by_group[row["category"], row["period_label"]]
        assert row["transaction_count"] == len(account_ids)
        assert (
            abs(row["active_accounts"] - len(set(account_ids)))
            <= 0.05 * len(set(account_ids)) + 1
        )


def test_account_sketch_has_bounded_size_and_ignores_duplicates(spark):
    def build_sketch(num_copies: int):
        df = spark.range(0, 100_000 * num_copies, 1, 3 * num_copies)
        account_id = (F.col("id") % 100_000).cast("string")
        columns = {
            "account_id": account_id,
            "date": F.lit(DAY),
            "category": F.lit("Card"),
        }
        return estimates.build_account_sketches(df.withColumns(columns))

    baseline, with_duplicates = (
        estimates.active_accounts(build_sketch(n)).first().active_accounts
        for n in (1, 3)
    )
    assert baseline == with_duplicates and abs(baseline - 100_000) < 5_000
    assert len(build_sketch(1).first().accounts) < 70_000


def test_quantiles_are_input_values_within_rank_error(spark, data):
    groups = group_rows(data.table("fact_transactions"), "merchant", "currency")
    result = records(queries.approx_amount_quantiles(spark, data.folder))
    assert len(result) == len(groups)
    for row in result:
        amounts = [
            fact_row["amount"] for fact_row in groups[row["merchant"], row["currency"]]
        ]
        assert row["transaction_count"] == len(amounts)
        assert row["p50"] <= row["p95"] <= row["p99"]
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(a < row[name] for a in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(a <= row[name] for a in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    df = spark.range(0, 200_000, 1, 9).selectExpr(
        "'hot' AS key", "decimal(id) AS amount"
    )
    row = estimates.estimate_amount_quantiles(df, ["key"]).first()
    for name, quantile in estimates.QUANTILES.items():
        assert abs(row[name] - Decimal(quantile * 200_000)) <= 0.005 * 200_000


def test_heavy_hitters_include_frequent_accounts_and_exclude_rare_ones(spark, data):
    counts = Counter(row["account_id"] for row in data.table("raw_transactions"))
    del counts[None]
    error_bound = counts.total() / 1000
    heavy_hitters = dict(queries.approx_heavy_accounts(spark, data.folder).collect())
    assert {
        account for account, count in counts.items() if count >= 2 * error_bound
    } <= set(heavy_hitters)
    for account, estimate in heavy_hitters.items():
        assert (
            counts[account] >= error_bound
            and abs(estimate - counts[account]) <= error_bound
        )


def test_heavy_hitters_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    account_expr = """CASE WHEN id % 500 = 0 THEN 'just heavy' WHEN id % 1010 = 1 THEN 'just light'
                      WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS account_id"""
    raw_df = spark.range(0, 300_000, 1, 9).selectExpr(account_expr)
    heavy_hitters = dict(estimates.find_heavy_hitter_accounts(raw_df).collect())
    assert set(heavy_hitters) == {"hot", "just heavy"}
    assert abs(heavy_hitters["just heavy"] - 600) <= 300


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, data):
    stored_ids = {row["transaction_id"] for row in data.table("fact_transactions")}
    incoming_ids = {row["transaction_id"] for row in data.table("raw_transactions")} - {
        None
    }
    result = records(queries.approx_known_ids(spark, data.folder))
    assert sorted(row["transaction_id"] for row in result) == sorted(incoming_ids)
    assert {row["maybe_stored"] for row in result} <= {True, False}
    candidate_ids = {row["transaction_id"] for row in result if row["maybe_stored"]}
    assert incoming_ids & stored_ids <= candidate_ids
    assert len(candidate_ids - stored_ids) <= 0.01 * len(incoming_ids - stored_ids) + 10
