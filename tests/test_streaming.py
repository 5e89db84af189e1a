"""Test that streams recover from crashes and that results are independent of micro-batch boundaries."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.sources.warehouse import get_fact_table
from tallymill.streaming import event_time, first_copies, ingest
from tallymill.streaming.replay import replay_rows
from tests.support import (
    DAY,
    CSV_HEADER,
    NOON,
    to_multiset,
    build_csv_line,
    write_landing_file,
    write_edge_case_landing_files,
    create_fact_df,
    raw_rows,
    staged_rows,
)


def crash_and_resume(job, source_path: str) -> None:
    """Fail after a micro-batch is written but before Spark commits it, then restart to replay it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(source_path)
    job.store = original_store
    job.catch_up(source_path)


def at(minutes: float, **fields) -> dict:
    return {"received_at": NOON + timedelta(minutes=minutes), **fields}


@pytest.mark.parametrize(
    ("kind", "figure", "expected"),
    [
        (first_copies.CleanStream, "transaction_id", ["a"]),
        (first_copies.DailySummaryStream, "transaction_count", [1]),
        (first_copies.TopMerchantsStream, "total_volume", [60000]),
        (first_copies.LargePaymentAlertStream, "ingest_seq", [1]),
        (event_time.AccountBurstStream, "row_count", [5]),
        (event_time.SettlementStream, "outcome_seq", [4]),
        (event_time.FeedHealthStream, "row_count", [5, 5]),
    ],
)
def test_micro_batch_replay_is_idempotent(spark, tmp_path, kind, figure, expected):
    large = {"transaction_id": "a", "amount": 60000}
    small = {"transaction_id": "b"}
    feed_df = raw_rows(spark, large, large, small | {"status": "pending"}, small, small)
    feed_df.write.parquet(f"{tmp_path}/feed")
    history_args = (
        [create_fact_df(spark)] if kind is first_copies.LargePaymentAlertStream else []
    )
    job = kind(spark, f"{tmp_path}/job", *history_args)
    crash_and_resume(job, f"{tmp_path}/feed")
    assert to_multiset(job.result(), figure) == Counter((value,) for value in expected)


def test_upsert_replay_is_idempotent(spark, tmp_path, folders):
    staged_rows(spark, {}, {"transaction_id": None}).write.parquet(f"{tmp_path}/feed")
    job = ingest.UpsertStream(
        spark, f"{tmp_path}/job", get_fact_table(spark, folders.warehouse)
    )
    crash_and_resume(job, f"{tmp_path}/feed")
    assert to_multiset(job.result(), "transaction_id") == {("T1",): 1, (None,): 1}


def test_files_are_ingested_exactly_once_across_crash_and_restart(
    spark, tmp_path, folders
):
    write_landing_file(
        folders.landing,
        DAY,
        "b.csv",
        CSV_HEADER,
        build_csv_line("1"),
        '"made up and cut',
    )
    crash_and_resume(ingest.FileIngestStream(spark, f"{tmp_path}/job"), folders.landing)
    write_landing_file(folders.landing, DAY, "a.csv", CSV_HEADER, build_csv_line("2"))
    job = ingest.FileIngestStream(spark, f"{tmp_path}/job")
    job.catch_up(folders.landing)
    assert to_multiset(job.raw.read(), "transaction_id") == {("1",): 1, ("2",): 1}
    assert to_multiset(job.quarantine.read(), "file_name", "line_no") == {
        ("b.csv", 3): 1
    }
    assert to_multiset(job.result(), "file_name", "landed_rows") == {
        ("a.csv", 1): 1,
        ("b.csv", 1): 1,
    }


def test_edge_case_files_are_landed_or_quarantined_exactly_once(
    spark, tmp_path, folders
):
    expected_landed, expected_quarantined = write_edge_case_landing_files(
        folders.landing
    )
    job = ingest.FileIngestStream(spark, f"{tmp_path}/job")
    job.catch_up(folders.landing)
    for name in ("later.csv", "latest.csv"):
        write_landing_file(folders.landing, DAY, name, CSV_HEADER)
    job.catch_up(folders.landing, max_bytes=1)
    assert (
        to_multiset(job.raw.read(), "run_date", "file_name", "amount")
        == expected_landed
    )
    assert (
        to_multiset(job.quarantine.read(), "file_name", "verdict")
        == expected_quarantined
    )
    assert to_multiset(job.result(), "accepted") == {(True,): 6, (False,): 2}


@pytest.mark.parametrize(
    ("kind", "state"),
    [
        (first_copies.TopMerchantsStream, "totals"),
        (event_time.AccountBurstStream, "runs"),
    ],
)
def test_smaller_batches_give_same_result_and_rewrite_only_affected_partitions(
    spark, tmp_path, kind, state
):
    rng, minutes_per_week = Random(1), 7 * 24 * 60
    rows = [
        at(
            rng.randrange(3) * minutes_per_week + rng.randrange(200),
            amount=rng.randint(1, 99),
        )
        | {"merchant": f"M{rng.randrange(14)}", "account_id": rng.choice("ab")}
        for _ in range(200)
    ]
    feed_df = raw_rows(spark, *rows)
    two_batch_df = replay_rows(kind(spark, f"{tmp_path}/two"), feed_df, "ingest_seq")
    job = kind(spark, f"{tmp_path}/seven")
    assert (
        to_multiset(replay_rows(job, feed_df, "ingest_seq", increments=7))
        == to_multiset(two_batch_df)
        != {}
    )

    previous_folders = getattr(job, state).current().folders.keys()
    late_df = raw_rows(spark, rows[0] | {"ingest_seq": 999, "transaction_id": "late"})
    late_df.write.parquet(f"{job.folder}/feed", mode="append")
    job.catch_up(f"{job.folder}/feed")
    assert (
        len(previous_folders - getattr(job, state).current().folders.keys())
        == 1
        < len(previous_folders)
    )


def test_max_bytes_splits_backlog_into_micro_batches(spark, tmp_path):
    for minute in range(3):
        raw_rows(spark, at(minute)).coalesce(1).write.parquet(
            f"{tmp_path}/feed", mode="append"
        )
    job = event_time.FeedHealthStream(spark, f"{tmp_path}/job")
    job.retires = True
    job.catch_up(f"{tmp_path}/feed", max_bytes=1)
    assert job.figures.current().step == 2
    assert spark.read.parquet(f"{job.figures.root}/data").count() == 2
    assert to_multiset(job.result(), "row_count") == {(3,): 2}


def test_late_record_merges_two_sessions_into_one_burst(spark, tmp_path):
    feed_df = raw_rows(
        spark, at(-20), at(-10), at(10), at(20), at(30.01), at(5000), at(0)
    )
    job = event_time.AccountBurstStream(spark, str(tmp_path))
    bursts_df = replay_rows(job, feed_df, "ingest_seq", increments=3)
    expected_bounds = (at(-20)["received_at"], at(20)["received_at"])
    assert to_multiset(bursts_df, "first_at", "last_at", "row_count") == {
        (*expected_bounds, 5): 1
    }


def test_settlement_matches_earliest_outcome_regardless_of_arrival_order(
    spark, tmp_path
):
    timeout_minutes = 72 * 60
    feed_df = raw_rows(
        spark,
        at(timeout_minutes, transaction_id="outcome first"),
        at(0, transaction_id="revised", status="pending"),
        at(0, transaction_id="too slow", status="pending"),
        at(9, transaction_id="revised"),
        at(timeout_minutes + 0.01, transaction_id="too slow"),
        at(-1, transaction_id="too slow"),
        at(0, transaction_id="outcome first", status="pending"),
        at(2, transaction_id="revised", status="failed"),
    )
    job = event_time.SettlementStream(spark, str(tmp_path))
    matches_df = replay_rows(job, feed_df, "ingest_seq", increments=3)
    assert to_multiset(matches_df, "transaction_id", "outcome", "wait_seconds") == {
        ("outcome first", "completed", timeout_minutes * 60): 1,
        ("revised", "failed", 120): 1,
        ("too slow", "unsettled", None): 1,
    }


def test_settlement_is_preserved_when_older_record_with_same_id_arrives_late(
    spark, tmp_path
):
    minutes_per_day = 24 * 60
    feed_df = raw_rows(
        spark,
        at(2 * minutes_per_day, ingest_seq=1, transaction_id="a", status="pending"),
        at(4 * minutes_per_day, ingest_seq=2, transaction_id="a"),
        at(0, ingest_seq=9, transaction_id="a", status="pending"),
    )
    matches_df = replay_rows(
        event_time.SettlementStream(spark, str(tmp_path)), feed_df, "ingest_seq"
    )
    assert to_multiset(matches_df, "pending_seq", "outcome") == {
        (1, "completed"): 1,
        (9, "unsettled"): 1,
    }
