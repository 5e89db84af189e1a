"""Tests for the ML models: edge cases, holdout accuracy and label leakage."""

from collections import Counter
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill.functions.draws import uniform
from tallymill.learning import anomalies, classifiers, fees, queries
from tallymill.learning.classifiers import CLASSES
from tallymill.learning.queries import FEED_CUT_OFF, WAREHOUSE_CUT_OFF
from tallymill.sources.tables import read_fact, read_table
from tests.support import (
    DAY,
    assert_same_rows,
    create_fact_df,
    group_rows,
    raw_rows,
    records,
)

IDENTIFYING_COLUMNS = ("transaction_id", "date", "amount")


def is_before_cutoff(row: dict) -> bool:
    return row["date"] is not None and row["date"] < WAREHOUSE_CUT_OFF


def count_row_keys(rows) -> Counter:
    return Counter(tuple(row[name] for name in IDENTIFYING_COLUMNS) for row in rows)


def compute_auc(rows: list[dict], label_col: str, score_col: str) -> float:
    ranks = pd.Series([float(row[score_col]) for row in rows]).rank()
    is_positive = np.array([row[label_col] == 1 for row in rows])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_predicts_valid_category_for_every_non_training_row(spark, data):
    fact_rows = data.table("fact_transactions")
    result = records(queries.category_prediction(spark, data.folder))
    non_training_rows = (
        row
        for row in fact_rows
        if not (is_before_cutoff(row) and row["category"] in CLASSES)
    )
    assert count_row_keys(result) == count_row_keys(non_training_rows)
    assert all(
        r["predicted_category"] in CLASSES and 0 <= r["confidence"] <= 1 for r in result
    )


def test_category_prediction_meets_minimum_holdout_accuracy(spark, large_data):
    result = records(queries.category_prediction(spark, large_data.folder))
    labelled_rows = [row for row in result if row["category"] in CLASSES]
    assert (
        mean(row["predicted_category"] == row["category"] for row in labelled_rows)
        >= 0.65
    )


def test_every_row_has_suspicion_score_and_latest_review_label(spark, data):
    labelled_reviews = [
        row for row in data.table("risk_reviews") if row["suspicious"] is not None
    ]
    labelled_reviews.sort(key=lambda row: (row["reviewed_at"], row["review_id"]))
    latest_labels = {
        row["transaction_id"]: row["suspicious"] for row in labelled_reviews
    }
    result = records(queries.suspicious_score(spark, data.folder))
    assert count_row_keys(result) == count_row_keys(data.table("fact_transactions"))
    assert all(
        row["review_label"] == latest_labels.get(row["transaction_id"])
        for row in result
    )
    assert all(0 <= row["score"] <= 1 for row in result)


def test_suspicion_holdout_auc_beats_amount_baseline(spark, large_data):
    scored_df = queries.suspicious_score(spark, large_data.folder)
    holdout_rows = records(scored_df.where(F.col("date") >= WAREHOUSE_CUT_OFF).dropna())
    baseline_auc = compute_auc(holdout_rows, "review_label", "amount")
    assert compute_auc(holdout_rows, "review_label", "score") > max(baseline_auc, 0.8)


def test_every_id_has_failure_probability_and_latest_outcome(spark, data):
    sorted_rows = sorted(
        data.table("raw_transactions"), key=lambda row: row["ingest_seq"]
    )
    label_by_status = {"failed": 1, "completed": 0}
    expected = [
        {
            "transaction_id": key,
            "run_date": rows[0]["run_date"],
            "failed": label_by_status.get((rows[-1]["status"] or "").strip().lower()),
        }
        for (key,), rows in group_rows(sorted_rows, "transaction_id").items()
        if key is not None
    ]
    result = records(queries.failure_prediction(spark, data.folder))
    assert all(0 <= row.pop("failure_probability") <= 1 for row in result)
    assert_same_rows(result, expected)


def test_failure_prediction_meets_holdout_auc_and_calibration_targets(
    spark, large_data
):
    scored_df = queries.failure_prediction(spark, large_data.folder)
    holdout_rows = records(scored_df.where(F.col("run_date") >= FEED_CUT_OFF).dropna())
    assert compute_auc(holdout_rows, "failed", "failure_probability") >= 0.7
    assert (
        abs(mean(row["failure_probability"] - row["failed"] for row in holdout_rows))
        <= 0.02
    )


def test_fee_imputation_preserves_existing_fees_and_fills_nulls(spark, data):
    positive_rows = [
        row for row in data.table("fact_transactions") if row["amount"] > 0
    ]
    result = records(queries.fee_imputation(spark, data.folder))
    non_training_rows = (
        row
        for row in positive_rows
        if not is_before_cutoff(row) or row["fee_amount"] is None
    )
    assert count_row_keys(result) == count_row_keys(non_training_rows)
    for row in result:
        estimated_fee = pytest.approx(
            float(row["amount"]) * row["predicted_rate"], abs=0.0051
        )
        stored_fee = row["fee_amount"]
        assert float(row["filled_fee"]) == (
            estimated_fee if stored_fee is None else float(stored_fee)
        )


def test_holdout_fee_rate_predictions_beat_median_baseline(spark, large_data):
    def compute_fee_rate(row):
        return float(row["fee_amount"] / row["amount"])

    fact_rows = large_data.table("fact_transactions")
    median_rate = median(
        compute_fee_rate(row)
        for row in fact_rows
        if is_before_cutoff(row) and row["fee_amount"] is not None
    )
    imputed_df = queries.fee_imputation(spark, large_data.folder)
    holdout_rows = records(imputed_df.where("fee_amount IS NOT NULL"))
    model_error = sum(
        abs(compute_fee_rate(row) - row["predicted_rate"]) for row in holdout_rows
    )
    assert model_error <= 0.6 * sum(
        abs(compute_fee_rate(row) - median_rate) for row in holdout_rows
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, data):
    fact_df = read_fact(spark, data.folder)
    reviews_df = read_table(spark, data.folder, "risk_reviews")
    # Nulling transaction_id prevents a row from joining to its review label.
    columns_to_mask = ("category", "fee_amount", "net_amount", "transaction_id")
    mask_exprs = {
        name: F.when(F.col("date") < WAREHOUSE_CUT_OFF, F.col(name))
        for name in columns_to_mask
    }
    models = {
        "confidence": (classifiers.predict_categories, ["category"]),
        "predicted_rate": (fees.impute_fees, ["fee_amount", "net_amount"]),
        "score": (
            lambda df, cutoff: classifiers.score_suspicion(df, reviews_df, cutoff),
            ["transaction_id"],
        ),
    }
    for output_col, (model, label_cols) in models.items():
        masked_df = fact_df.withColumns({name: mask_exprs[name] for name in label_cols})
        with_labels, without_labels = (
            sorted(model(df, WAREHOUSE_CUT_OFF).toArrow()[output_col].to_pylist())
            for df in (fact_df, masked_df)
        )
        assert with_labels == pytest.approx(without_labels)


def test_failure_prediction_ignores_initial_status_and_holdout_outcome(spark):
    training_rows = [
        {"merchant": "Shaky", "status": "failed"},
        {"merchant": "Sound"},
    ] * 20
    holdout_fields = {"merchant": "Shaky", "run_date": FEED_CUT_OFF}
    holdout_rows = [
        holdout_fields | {"status": status}
        for status in ("failed", "completed", "pending")
    ]
    scored_df = classifiers.predict_failures(
        raw_rows(spark, *training_rows, *holdout_rows), FEED_CUT_OFF
    )
    rows = group_rows(records(scored_df), "run_date")[FEED_CUT_OFF,]
    (probability,) = {row["failure_probability"] for row in rows}
    assert probability > 0.5


def get_counts_and_training_dates(fact_rows: list[dict]) -> tuple[Counter, list[date]]:
    """Return row counts by (category, date) and the date range minus its last four weeks."""
    counts = Counter((row["category"], row["date"]) for row in fact_rows if row["date"])
    days = sorted(day for _, day in counts) or [DAY]
    return counts, [
        days[0] + timedelta(n) for n in range((days[-1] - days[0]).days - 27)
    ]


def test_forecast_covers_four_weeks_for_each_training_category(spark, data):
    counts, training_dates = get_counts_and_training_dates(
        data.table("fact_transactions")
    )
    expected = [
        {"category": category, "date": day, "actual_count": counts[category, day]}
        for category in {
            category for category, day in counts if day <= training_dates[-1]
        }
        for day in (training_dates[-1] + timedelta(n) for n in range(1, 29))
    ]
    result = records(queries.daily_count_forecast(spark, data.folder))
    assert all(0 <= row.pop("forecast_count") < float("inf") for row in result)
    assert_same_rows(result, expected)


def test_forecast_beats_daily_mean_baseline(spark, large_data):
    counts, training_dates = get_counts_and_training_dates(
        large_data.table("fact_transactions")
    )
    result = records(queries.daily_count_forecast(spark, large_data.folder))
    daily_means = {
        c: mean(counts[c, day] for day in training_dates)
        for (c,) in group_rows(result, "category")
    }
    model_error = sum(
        abs(row["actual_count"] - row["forecast_count"]) for row in result
    )
    assert model_error <= 0.95 * sum(
        abs(row["actual_count"] - daily_means[row["category"]]) for row in result
    )


def test_amount_tiers_match_ten_expectation_maximization_iterations(spark, data):
    fact_rows = data.table("fact_transactions")
    amounts = np.array(
        [[float(row["amount"])] for row in fact_rows if row["amount"] > 0]
    )
    weights, means = np.array([0.80, 0.15, 0.05]), np.array([500.0, 5000.0, 75000.0])
    expected = []
    if len(amounts):
        for _ in range(10):
            log_joint = np.log(weights / means) - amounts / means
            responsibilities = np.exp(
                log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            )
            weights = responsibilities.mean(axis=0)
            means = (responsibilities * amounts).mean(axis=0) / weights
        expected = [
            {"tier": i + 1, "tier_share": weights[i], "mean_amount": means[i]}
            for i in range(3)
        ]
    assert_same_rows(records(queries.amount_tier_fit(spark, data.folder)), expected)


def test_account_features_match_exact_aggregates(spark, data):
    positive_rows = [
        row for row in data.table("fact_transactions") if row["amount"] > 0
    ]
    expected = [
        {
            "account_id": account_id,
            "transaction_count": len(rows),
            "mean_amount": float(mean(row["amount"] for row in rows)),
            "flagged_share": float(
                mean(row["is_large_transaction"] == 1 for row in rows)
            ),
        }
        for (account_id,), rows in group_rows(positive_rows, "account_id").items()
        if account_id is not None
    ]
    result = records(queries.account_segments(spark, data.folder))
    assert {row.pop("segment") for row in result} == set(range(5 if expected else 0))
    assert_same_rows(result, expected)


def test_segments_are_compact_and_accounts_map_to_nearest_centroid(spark, large_data):
    accounts = queries.account_segments(spark, large_data.folder).toArrow().to_pandas()
    features = np.log(accounts[["transaction_count", "mean_amount"]]).join(
        accounts.flagged_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(accounts.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() >= 0.98
    assert (
        squared_distances[accounts.index, accounts.segment].sum() <= 0.4 * features.size
    )


def test_account_level_outliers_rank_highest_with_correct_reason(spark):
    def build_history(
        account_id: str, merchant: str, amount: int, currency: str
    ) -> list[dict]:
        base_row = {
            "account_id": account_id,
            "merchant": merchant,
            "currency": currency,
        }
        return [base_row | {"amount": amount + offset} for offset in range(200)]

    low_value_rows = build_history("ACC1", "Bakery", 100, "USD")
    high_value_rows = build_history("ACC2", "Shipyard", 90_000, "EUR")
    outliers_by_reason = {
        "amount": low_value_rows[0] | {"amount": 90_000},
        "currency": high_value_rows[0] | {"currency": "USD"},
    }
    injected_rows = [
        row | {"transaction_id": reason} for reason, row in outliers_by_reason.items()
    ]
    ranked_df = anomalies.score_anomalies(
        create_fact_df(spark, *low_value_rows, *high_value_rows, *injected_rows)
    )
    top_rows = records(ranked_df.where("place <= 2"))
    assert {row["transaction_id"]: row["main_reason"] for row in top_rows} == {
        r: r for r in outliers_by_reason
    }


def test_first_payment_in_new_currency_is_anomalous_regardless_of_code(spark):
    normal_rows = [{"currency": "JPY", "amount": 100 + n % 9} for n in range(200)]
    ranked_df = anomalies.score_anomalies(
        create_fact_df(spark, *normal_rows, {"currency": "MAD", "amount": 104})
    )
    [top_row] = records(ranked_df.where("place = 1"))
    assert (top_row["currency"], top_row["main_reason"]) == ("MAD", "currency")


def test_own_review_label_does_not_leak_into_account_features(spark):
    # Each account has one payment, and the labels are independent of the model's features.
    fact_df = create_fact_df(spark, *({"account_id": f"A{n}"} for n in range(400)))
    labels_df = fact_df.selectExpr(
        "transaction_id", "int(substr(transaction_id, 2)) % 2 AS suspicious"
    )
    reviews_df = labels_df.selectExpr(
        "*", "1L AS review_id", "current_timestamp() AS reviewed_at"
    )
    scored_rows = records(
        classifiers.score_suspicion(fact_df, reviews_df, WAREHOUSE_CUT_OFF)
    )
    assert [row["score"] for row in scored_rows] == pytest.approx([0.5] * 400, abs=0.01)


def test_detects_anomalies_injected_into_warehouse_data(spark, large_data):
    # Inject anomalies into about 1% of payments: a much larger amount in a rare currency.
    is_injected = uniform(1, "plant", "transaction_id") < 0.01
    overrides = {
        "transaction_id": F.lit("planted"),
        "amount": F.col("amount") * 50,
        "currency": F.lit("JPY"),
    }
    fact_df = read_fact(spark, large_data.folder).withColumns(
        {
            name: F.when(is_injected, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    scored_df = anomalies.score_anomalies(fact_df)
    rows = records(
        scored_df.selectExpr("transaction_id <=> 'planted' AS planted", "anomaly_score")
    )
    assert compute_auc(rows, "planted", "anomaly_score") >= 0.85


def test_every_row_has_finite_anomaly_score_and_rank(spark, data):
    result = records(queries.unlabelled_anomaly_score(spark, data.folder))
    assert count_row_keys(result) == count_row_keys(data.table("fact_transactions"))
    result.sort(key=lambda row: row["place"])
    assert [row["place"] for row in result] == list(range(1, len(result) + 1))
    scores = [row["anomaly_score"] for row in result]
    assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
