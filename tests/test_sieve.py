"""Tests that Bloom filtering avoids shuffling unmatched rows without changing join results."""

import pytest

from tallymill.learning import classifiers
from tallymill.learning.queries import WAREHOUSE_CUT_OFF
from tallymill.operators import sieve
from tallymill.runtime.session import overridden
from tests.support import to_multiset, column, create_fact_df


@pytest.mark.parametrize(("most_words", "most_passing"), [(1000, 700), (2, 5000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = spark.range(5000).selectExpr("int(nullif(id, 0)) AS key")
    lookup_df = spark.range(0, 6000, 10).selectExpr("nullif(id, 0) AS key")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(df, lookup_df, ["key"])
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(df)
    assert set(column(candidates_df, "key")) >= {None, *range(10, 5000, 10)}
    assert candidates_df.count() <= most_passing


def test_unreviewed_payments_are_scored_without_a_shuffle(spark, shuffled_rows):
    fields = (
        {"account_id": f"A{n % 251}", "amount": 1 + n % 997} for n in range(10_000)
    )
    fact_df = create_fact_df(
        spark, *fields, {"transaction_id": None}, {"transaction_id": "T10"}
    )
    reviews_df = spark.range(10, 10_000, 10).selectExpr(
        "concat('T', id) AS transaction_id",
        "int(id % 251 < 60) AS suspicious",
        "id AS review_id",
        "current_timestamp() AS reviewed_at",
    )

    def compute_scores() -> dict:
        scored_df = classifiers.score_suspicion(fact_df, reviews_df, WAREHOUSE_CUT_OFF)
        rows = to_multiset(
            scored_df, "transaction_id", "amount", "review_label", "score"
        )
        assert rows.total() == 10_002
        return {row[:-1]: row[-1] for row in rows}

    expected = compute_scores()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        assert compute_scores() == pytest.approx(expected, rel=1e-9)
    assert 0 < max(shuffled_rows) < 1500
