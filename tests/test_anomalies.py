"""Test that anomaly scoring is consistent across join strategies and limits shuffle joins."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tallymill.learning import anomalies
from tallymill.runtime.session import overridden
from tests.support import DAY, MANY_SMALL_TASKS_CONFIG, create_fact_df, records


@pytest.fixture
def fact(spark):
    """Synthetic payments with nulls, duplicates and about a third of the rows on one account."""
    rng = Random(7)
    choices = {
        "account_id": ["A0"] * 30 + [None] * 5 + [f"A{n}" for n in range(1, 60)],
        "merchant": ["M0"] * 50 + [None] * 9 + [f"M{n}" for n in range(1, 100)],
        "category": ["Card Payment", "Wire Transfer", None],
        "currency": ["USD", "USD", "JPY", None],
        "date": [None, *(DAY + timedelta(n) for n in range(10))],
        "amount": range(-50, 5000),
    }
    rows = [
        {"transaction_id": f"T{n}"}
        | {name: rng.choice(values) for name, values in choices.items()}
        for n in range(600)
    ]
    return create_fact_df(spark, *rows, *rows[:20])


def compute_expected_scores(fact_df) -> dict[str, float]:
    """Compute the reference score for each transaction ID locally with pandas."""
    pdf = pd.DataFrame(records(fact_df))
    pdf["timing"] = [day and day.weekday() for day in pdf.date]
    log_amount, pdf = np.log1p(pdf.amount.astype(float).abs()), pdf.map(str)

    def sum_by(values, *keys):
        return values.groupby([pdf[key] for key in keys]).transform("sum")

    ones = pd.Series(1, pdf.index)
    smoothed_total = sum_by(ones, "account_id") - 1 + 5
    powers = (log_amount, log_amount**2)
    mean, mean_square = (
        (sum_by(x, "account_id") - x + 5 * x.mean()) / smoothed_total for x in powers
    )
    components = [
        ((log_amount - mean) ** 2 / (mean_square - mean**2).clip(lower=0.01) - 1) / 2
    ]
    for feature in ("merchant", "category", "currency", "timing"):
        smoothed_count = (
            sum_by(ones, "account_id", feature)
            - 1
            + 5 * sum_by(ones, feature) / len(pdf)
        )
        surprisal = -np.log(smoothed_count / smoothed_total)
        components.append(
            surprisal - sum_by(surprisal, "account_id") / sum_by(ones, "account_id")
        )
    return dict(
        zip(pdf.transaction_id, sum(c / max(c.std(ddof=0), 1) for c in components))
    )


def assert_scores_and_ranks(fact_df) -> None:
    ranked = sorted(
        records(anomalies.score_anomalies(fact_df)), key=lambda row: row["place"]
    )
    ids, scores = (
        [row[name] for row in ranked] for name in ("transaction_id", "anomaly_score")
    )
    assert Counter(ids) == Counter(row["transaction_id"] for row in records(fact_df))
    assert scores == pytest.approx(
        [*map(compute_expected_scores(fact_df).get, ids)], abs=1e-6
    )
    assert scores == sorted(scores, reverse=True)
    assert [row["place"] for row in ranked] == list(range(1, len(ranked) + 1))


def test_profiles_above_broadcast_threshold_avoid_shuffle_join(
    spark, fact, shuffled_rows
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert_scores_and_ranks(fact)
    assert shuffled_rows == []


def test_skewed_accounts_and_rare_merchants_match_reference_scores(
    spark, fact, monkeypatch
):
    monkeypatch.setattr(anomalies, "_BUSY_MERCHANTS", 10)
    with overridden(spark, MANY_SMALL_TASKS_CONFIG):
        assert_scores_and_ranks(fact)
