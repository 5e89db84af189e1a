"""Test that the duplicate ID audit shuffles only duplicates and is consistent across plans."""

from collections import Counter

import pytest

from tallymill.operators.skew import SKEW_THRESHOLD_CONF
from tallymill.quality.copies import find_duplicate_conflicts
from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import overridden
from tests.support import to_multiset, get_physical_plan, raw_rows, rows_moved

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_only_duplicates_are_shuffled_and_only_once(spark, broadcast_limit):
    updates = ({"transaction_id": f"T{n}", "amount": 5} for n in range(1, 101))
    raw_df = materialize(raw_rows(spark, *[{}] * 3000, *updates))
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        conflicts_df = find_duplicate_conflicts(raw_df)
        with rows_moved(spark) as metrics:
            assert to_multiset(conflicts_df, "copy_count", "differing_fields") == {
                (2, "amount"): 100
            }
    # Expect 200 duplicate rows and, without a broadcast, their 100 IDs and prefilter false positives.
    assert 200 <= metrics["shuffled"] <= (360 if broadcast_limit == "-1" else 200)
    assert "HashAggregate" not in get_physical_plan(conflicts_df)


@pytest.mark.parametrize(
    "ids",
    [["hot"] * 100 + [*range(300)], [*range(100)] * 2],
    ids=["crowded", "all resent"],
)
def test_high_volume_duplicates_are_partitioned_by_version(
    spark, many_small_tasks, ids
):
    raw_df = raw_rows(spark, *({"transaction_id": str(key)} for key in ids))
    shuffles = [
        line
        for line in get_physical_plan(find_duplicate_conflicts(raw_df)).splitlines()
        if "hashpartitioning" in line
    ]
    assert any("amount" in line for line in shuffles)
    assert any("_salt" in line for line in shuffles) == ("hot" in ids)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
@pytest.mark.parametrize("crowded_rows", ["25", "200000"])
def test_distinguishes_edge_case_ids_and_null_fields(
    spark, broadcast_limit, crowded_rows
):
    raw_df = raw_rows(
        spark,
        *({"transaction_id": key} for key in (None, None, "", "", "a", "A", "a ")),
        {"transaction_id": "a", "merchant": None, "status": "Completed"},
        *[{"transaction_id": "b", "merchant": None, "amount": None}] * 2,
        *({"transaction_id": "hot", "amount": n % 3} for n in range(60)),
        *[{}] * 100,
    )
    expected = [
        ("", 2, 1, "", 3, 4),
        ("a", 2, 2, "merchant,status", 5, 8),
        ("b", 2, 1, "", 9, 10),
        ("hot", 60, 3, "amount", 11, 70),
    ]
    with overridden(
        spark,
        {BROADCAST_THRESHOLD_KEY: broadcast_limit, SKEW_THRESHOLD_CONF: crowded_rows},
    ):
        assert to_multiset(find_duplicate_conflicts(raw_df)) == Counter(expected)


@pytest.mark.parametrize("ids", [[], [None, None], ["a", "b"]])
def test_no_conflicts_without_duplicate_ids(spark, ids):
    raw_df = materialize(raw_rows(spark, *({"transaction_id": key} for key in ids)))
    assert find_duplicate_conflicts(raw_df).isEmpty()
