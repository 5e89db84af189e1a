"""Tests for the iterative and sampling compliance jobs against brute-force Python references."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from math import ceil
from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F

from tallymill.risk import networks, queries, sampling, thresholds
from tallymill.schemas import REVIEWS
from tallymill.sources.tables import read_fact, create_small_dataframe
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_fact_df,
    group_rows,
    find_components_brute_force,
    is_within_binomial_tolerance,
    records,
)

MISSING_MERCHANT_VALUES = (None, "", "Unknown Merchant")


def are_linked(left: dict, right: dict) -> bool:
    if None in (left["date"], right["date"]):
        return False
    days_apart = abs((left["date"] - right["date"]).days)
    same_account = (
        left["account_id"] is not None and left["account_id"] == right["account_id"]
    )
    same_merchant = (
        left["merchant"] not in MISSING_MERCHANT_VALUES
        and left["merchant"] == right["merchant"]
    )
    return (same_account and days_apart <= 3) or (same_merchant and days_apart == 0)


def test_risk_cases_match_connected_components_of_linked_transactions(spark, data):
    flagged_rows = [
        row
        for row in data.table("fact_transactions")
        if row["is_large_transaction"] == 1 and row["transaction_id"] is not None
    ]
    pairs = (pair for pair in combinations(flagged_rows, 2) if are_linked(*pair))
    edges = [(left["transaction_id"], right["transaction_id"]) for left, right in pairs]
    expected = [
        {"transaction_id": member, "case_id": min(case), "case_size": len(case)}
        for case in find_components_brute_force(
            {row["transaction_id"] for row in flagged_rows}, edges
        )
        for member in case
    ]
    assert_same_rows(records(queries.linked_risk_cases(spark, data.folder)), expected)


def test_risk_propagation_matches_ten_personalized_pagerank_iterations(spark, data):
    suspicious_ids = {
        r["transaction_id"] for r in data.table("risk_reviews") if r["suspicious"] == 1
    }
    neighbours, seeds = defaultdict(Counter), set()
    for row in data.table("fact_transactions"):
        if (
            row["account_id"] is not None
            and row["merchant"] not in MISSING_MERCHANT_VALUES
        ):
            account = ("account", row["account_id"])
            merchant = ("merchant", row["merchant"])
            neighbours[account][merchant] += 1
            neighbours[merchant][account] += 1
            if row["transaction_id"] in suspicious_ids:
                seeds.add(account)

    scores = initial_scores = {
        node: 1 / len(seeds) if node in seeds else 0.0 for node in neighbours
    }
    for _ in range(10):
        contributions = defaultdict(float)
        for node, weights in neighbours.items():
            score_per_weight = scores[node] / weights.total()
            for neighbour, weight in weights.items():
                contributions[neighbour] += score_per_weight * weight
        scores = {
            node: 0.85 * contributions[node] + 0.15 * initial_scores[node]
            for node in neighbours
        }

    expected = [
        {
            "node_kind": node[0],
            "node_name": node[1],
            "is_seed": node in seeds,
            "risk_score": score,
        }
        for node, score in scores.items()
    ]
    assert_same_rows(records(queries.risk_propagation(spark, data.folder)), expected)


def test_risk_scores_are_zero_without_seed_accounts(spark):
    scores_df = networks.propagate_risk(
        create_fact_df(spark, {}), create_small_dataframe(spark, [], REVIEWS), steps=1
    )
    assert to_multiset(scores_df, "is_seed", "risk_score") == {(False, 0): 2}


def clip(amounts: list) -> dict:
    inliers, iterations, converged = amounts, 0, False
    while iterations < 10 and not converged:
        threshold = mean(inliers) + 4 * pstdev(inliers)
        converged = max(inliers) <= threshold
        inliers, iterations = [
            amount for amount in inliers if amount <= threshold
        ], iterations + 1
    return {
        "transaction_count": len(amounts),
        "threshold": float(threshold),
        "above_count": len(amounts) - len(inliers),
        "rounds": iterations,
        "converged": converged,
    }


def compute_expected_thresholds(fact_rows: list[dict]) -> list[dict]:
    return [
        {
            "category": category,
            "currency": currency,
            **clip([row["amount"] for row in rows]),
        }
        for (category, currency), rows in group_rows(
            fact_rows, "category", "currency"
        ).items()
    ]


def test_thresholds_match_exact_sigma_clipping(spark, data):
    expected = compute_expected_thresholds(data.table("fact_transactions"))
    assert_same_rows(
        records(queries.adaptive_large_thresholds(spark, data.folder)), expected
    )


def test_sigma_clipping_handles_edge_cases(spark):
    groups = {
        "equal": ["1234567.89"] * 3,
        "exactly on the threshold": ["0.10"] * 16 + ["0.33"],
        "never settles": [1] * 30 + [10**power for power in range(2, 15)],
    }
    fact_df = create_fact_df(
        spark, *({"category": c, "amount": a} for c in groups for a in groups[c])
    )
    actual = records(thresholds.compute_sigma_clipped_thresholds(fact_df))
    assert_same_rows(actual, compute_expected_thresholds(records(fact_df)))


def test_stratified_sample_draws_exact_fraction_from_each_stratum(spark, data):
    stratum_cols = ("category", "is_large_transaction")
    output_cols = ("transaction_id", "date", "account_id", "amount")
    strata = group_rows(data.table("fact_transactions"), *stratum_cols)
    samples = group_rows(
        records(queries.stratified_review_sample(spark, data.folder)), *stratum_cols
    )
    assert samples.keys() == strata.keys()

    range_predicates = [
        lambda row: row["amount"] > 400,
        lambda row: (row["date"] or date.min).year > 2023,
    ]
    for (category, flag), rows in strata.items():
        sample = samples[category, flag]
        assert len(sample) == ceil(len(rows) / (10 if flag == 1 else 100))
        assert {row["stratum_rows"] for row in sample} == {len(rows)}
        assert sum(row["weight"] for row in sample) == pytest.approx(len(rows))
        population = group_rows(rows, *output_cols)
        assert all(
            len(group) <= len(population[key])
            for key, group in group_rows(sample, *output_cols).items()
        )
        for is_in_range in range_predicates:
            fraction = sum(map(is_in_range, rows)) / len(rows)
            assert is_within_binomial_tolerance(
                sum(map(is_in_range, sample)), len(sample), fraction
            )


def test_duplicate_rows_are_sampled_proportionally(spark):
    id_expr = (
        "explode(transform(sequence(1, 300000), n -> string(IF(n % 3 = 0, -1, n))))"
    )
    fact_df = create_fact_df(spark, {"is_large_transaction": 1}).withColumn(
        "transaction_id", F.expr(id_expr)
    )
    sample_counts = to_multiset(sampling.sample_stratified(fact_df), "transaction_id")
    assert sample_counts.total() == 30_000
    assert is_within_binomial_tolerance(
        sample_counts.pop(("-1",)), 30_000, 1 / 3
    ) and set(sample_counts.values()) == {1}


def test_sample_is_independent_of_partitioning(spark, data):
    fact_df = read_fact(spark, data.folder)
    assert to_multiset(sampling.sample_stratified(fact_df)) == to_multiset(
        sampling.sample_stratified(fact_df.repartition(7))
    )
