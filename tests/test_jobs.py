"""Test batch job metrics, idempotency, failure handling and restarts."""

import csv
import gzip
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from tallymill import schemas
from tallymill.operators.deliveries import IngestResult
from tallymill.plans import backfill, maintenance
from tallymill.plans.clean import CleaningCounts, run_clean
from tallymill.plans.daily_batch import BatchCounts, run_daily_batch
from tallymill.plans.daily_load import (
    LoadRecord,
    load_log,
    run_daily_load,
    run_guarded_loads,
)
from tallymill.plans.end_to_end import run_all_stages, run_from_raw
from tallymill.plans.extract import run_extract
from tallymill.plans.load import run_load
from tallymill.plans.report import run_reports
from tallymill.plans.summary_refresh import MonthlySummary
from tallymill.reports.summaries import compute_executive_summary
from tallymill.sources.run_folders import get_run_folder, stage_runs, write_processed
from tallymill.sources.stage_files import FileFormat
from tallymill.sources.warehouse import get_fact_table, get_partitions_for_dates
from tests.support import (
    DAY,
    CSV_HEADER,
    NOON,
    to_multiset,
    column,
    build_csv_line,
    write_landing_file,
    create_fact_df,
    raw_rows,
    staged_rows,
)

DAYS = [DAY + timedelta(days) for days in range(3)]
OVERSIZED_STRING = "é" * 51


@pytest.fixture
def warehouse(spark, folders):
    return get_fact_table(spark, folders.warehouse)


def get_stored_ids(table) -> list[str]:
    return sorted(column(table.read(), "transaction_id"))


def exported(folders, report_name: str) -> list[dict]:
    """Read a report exported for ``DAY`` with the standard library CSV reader."""
    part_files = sorted(Path(folders.reports, f"{report_name}_{DAY}").glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_each_stage_reads_previous_stage_output(spark, folders, warehouse, caplog):
    # The synthetic input deliberately includes a truncated line and a file with missing columns.
    write_landing_file(
        folders.landing,
        DAY,
        "b.csv",
        CSV_HEADER,
        build_csv_line("1", amount=99),
        '2,"cut',
    )
    write_landing_file(
        folders.landing, DAY, "c.csv", "transaction_id,date,merchant,category,currency"
    )
    write_landing_file(
        folders.landing,
        DAY,
        "a.csv",
        CSV_HEADER,
        build_csv_line("1", amount=60000),
        build_csv_line("3", merchant="NA"),
        build_csv_line("4", amount=-1),
        build_csv_line("5").replace("completed", "pending"),
    )
    assert run_extract(spark, folders) == IngestResult(5, 1, 1, ["amount,status"])
    assert "lack amount,status" in caplog.text
    assert spark.read.parquet(folders.quarantine).count() == 2
    assert run_clean(spark, folders) == CleaningCounts(
        rows_read=5,
        duplicates=1,
        invalid_amounts=1,
        not_completed=1,
        clean_rows=2,
        imputed=1,
        flagged=1,
    )
    assert run_load(spark, folders) == 2
    loaded_rows = to_multiset(warehouse.read())
    assert run_load(spark, folders) == 2
    assert to_multiset(warehouse.read()) == loaded_rows
    assert run_reports(spark, folders, DAY).headline == {
        "transaction_count": 2,
        "total_volume": 60010,
        "avg_transaction": 30005,
        "flagged_count": 1,
        "top_merchant": "Acme",
        "top_merchant_volume": 60000,
    }


def test_load_keeps_last_row_per_id_from_staging_csv(spark, folders, warehouse):
    versions = ({"transaction_id": "a", "amount": amount} for amount in (3, 9, 5))
    FileFormat.CSV.write(create_fact_df(spark, *versions), folders.staging)
    assert run_load(spark, folders) == 1
    assert column(warehouse.read(), "amount") == [5]


def test_exports_are_sorted_and_overwritten_on_rerun(
    spark, folders, warehouse, many_small_tasks
):
    flagged = (
        {"amount": n, "merchant": f"M{n}", "is_large_transaction": 1}
        for n in range(1, 41)
    )
    warehouse.append(create_fact_df(spark, *flagged))
    run_reports(spark, folders, DAY)
    assert run_reports(spark, folders, DAY, top_n=0).headline["top_merchant"] is None
    run_reports(spark, folders, DAY, top_n=2)
    amounts = [row["amount"] for row in exported(folders, "risk_flagging")]
    assert amounts == [f"{n}.00" for n in range(40, 0, -1)]
    merchants = exported(folders, "merchant_performance")
    assert [row["merchant"] for row in merchants] == ["M40", "M39"]
    assert [row["volume_pct"] for row in exported(folders, "transaction_summary")] == [
        "100.00"
    ]


def test_pipeline_is_idempotent(spark, folders):
    raw_df = raw_rows(
        spark, {}, {"transaction_id": "T1"}, {"transaction_id": None}, {"amount": 0}
    )
    first_run, second_run = (run_all_stages(raw_df, folders, DAY) for _ in range(2))
    assert (second_run.raw_rows, second_run.clean_rows, second_run.warehouse_rows) == (
        4,
        2,
        2,
    )
    assert second_run.reports.headline == first_run.reports.headline


def test_validation_failure_stops_downstream_stages(spark, folders):
    with pytest.raises(schemas.MissingColumnsError):
        run_all_stages(raw_rows(spark, {}).drop("currency"), folders)
    assert not Path(folders.raw).parent.exists()


def test_daily_batches_are_cleaned_and_counted_per_run_date(spark, folders):
    write_landing_file(
        folders.landing, DAYS[0], "b.csv", CSV_HEADER, build_csv_line("1", amount=2)
    )
    write_landing_file(
        folders.landing, DAYS[0], "a.csv", CSV_HEADER, "", build_csv_line("1", amount=1)
    )
    write_landing_file(
        folders.landing,
        DAYS[1],
        "a.csv",
        CSV_HEADER,
        build_csv_line("1", amount=3),
        '"made up and cut',
    )
    write_landing_file(folders.landing, DAYS[2], "a.csv")
    assert run_daily_batch(spark, folders, *DAYS) == [
        BatchCounts(DAYS[0], IngestResult(2, 0, 0, []), rows_written=1),
        BatchCounts(DAYS[1], IngestResult(1, 1, 0, []), rows_written=1),
        BatchCounts(DAYS[2], IngestResult(0, 0, 1, []), rows_written=0),
    ]
    quarantined = to_multiset(
        spark.read.parquet(folders.daily_quarantine), "run_date", "verdict"
    )
    assert quarantined == Counter(
        [(DAYS[1], "broken_quoting"), (DAYS[2], "empty_file")]
    )

    write_landing_file(
        folders.landing, DAYS[1], "a.csv", CSV_HEADER, build_csv_line("1", amount=4)
    )
    run_daily_batch(spark, folders, DAYS[1])
    processed = to_multiset(stage_runs(spark, folders.processed), "run_date", "amount")
    assert processed == Counter([(DAYS[0], 1), (DAYS[1], 4)])
    assert column(spark.read.parquet(folders.daily_quarantine), "run_date") == [DAYS[2]]


def test_guarded_load_rejects_invalid_batches_and_is_idempotent(
    spark, folders, warehouse
):
    warehouse.append(
        create_fact_df(spark, *({"transaction_id": "old", "date": day} for day in DAYS))
    )
    staged_df = staged_rows(
        spark,
        {"transaction_id": "sound", "run_date": DAYS[0], "date": DAYS[0]},
        {"transaction_id": "off-date", "run_date": DAYS[1], "date": None},
        {
            "transaction_id": "wide",
            "run_date": DAYS[2],
            "date": DAYS[2],
            "merchant": OVERSIZED_STRING,
        },
    )
    write_processed(staged_df, folders.processed)
    for _ in range(2):
        assert run_guarded_loads(spark, folders, DAYS) == [
            LoadRecord(DAYS[0], 1, 0, 0, "loaded", deleted_rows=1, table_rows=3),
            LoadRecord(DAYS[1], 1, 1, 0, "rejected", deleted_rows=0, table_rows=3),
            LoadRecord(DAYS[2], 1, 0, 1, "rejected", deleted_rows=0, table_rows=3),
        ]
        assert get_stored_ids(warehouse) == ["old", "old", "sound"]
    assert load_log(spark, folders).read().count() == 6
    rejected_ids = column(spark.read.parquet(folders.rejected), "transaction_id")
    assert sorted(rejected_ids) == ["off-date", "wide"]


def test_multi_date_load_matches_sequential_loads(spark, folders, warehouse):
    rows = (
        {"run_date": run_date, "date": day}
        for run_date in DAYS
        for day in [*DAYS, None]
    )
    write_processed(staged_rows(spark, *rows), folders.processed)
    combined_results = run_daily_load(spark, folders, *DAYS, allow_off_date=True)
    loaded_ids = get_stored_ids(warehouse)

    warehouse.overwrite(create_fact_df(spark))
    sequential_results = [
        run_daily_load(spark, folders, day, allow_off_date=True)[0] for day in DAYS
    ]
    assert sequential_results == combined_results
    assert get_stored_ids(warehouse) == loaded_ids
    assert combined_results[-1].table_rows == len(loaded_ids)


def test_daily_load_reads_only_target_partition(spark, folders, warehouse):
    warehouse.append(
        create_fact_df(
            spark, {"date": DAY}, {"date": DAY + timedelta(40)}, {"date": None}
        )
    )
    for file in Path(folders.warehouse).rglob("*.parquet"):
        if file.parent.name != "period=2024-03-01":
            file.write_text("damaged on purpose")
    write_processed(staged_rows(spark, {"amount": 1}, {"amount": 2}), folders.processed)
    assert run_daily_load(spark, folders, DAY) == [
        LoadRecord(DAY, 2, 0, 0, "loaded", 1, 4)
    ]
    assert sorted(
        column(warehouse.read(get_partitions_for_dates([DAY])), "amount")
    ) == [1, 2]


def test_corrupt_batch_does_not_fail_other_batches(spark, folders, warehouse):
    staged_df = staged_rows(spark, *({"run_date": day, "date": day} for day in DAYS))
    write_processed(staged_df, folders.processed)
    for file in Path(get_run_folder(folders.processed, DAYS[1])).rglob("*.parquet"):
        file.write_text("damaged on purpose")
    outcomes = [record.outcome for record in run_daily_load(spark, folders, *DAYS)]
    assert (
        outcomes
        == [*warehouse.current().notes.values()]
        == ["loaded", "failed", "loaded"]
    )
    assert get_stored_ids(warehouse) == ["T1", "T3"]


def test_backfill_continues_after_corrupt_file_and_retries_on_rerun(
    spark, folders, warehouse
):
    write_landing_file(folders.landing, DAYS[0], "a.csv.gz", "damaged on purpose")
    write_landing_file(
        folders.landing, DAYS[1], "a.csv", CSV_HEADER, build_csv_line("1", DAYS[1])
    )
    assert list(backfill.run_backfill(spark, folders).values()) == ["failed", "loaded"]

    valid_gzip = gzip.compress(f"{CSV_HEADER}\n{build_csv_line('0', DAYS[0])}".encode())
    Path(folders.landing, str(DAYS[0]), "a.csv.gz").write_bytes(valid_gzip)
    assert list(backfill.run_backfill(spark, folders).values()) == ["loaded", "loaded"]
    assert get_stored_ids(warehouse) == ["0", "1"]


def test_pipeline_handles_header_only_input(spark, folders):
    write_landing_file(folders.landing, DAY, "a.csv", CSV_HEADER)
    assert run_extract(spark, folders) == IngestResult(0, 0, 0, [])
    summary = run_from_raw(spark, folders)
    assert (summary.raw_rows, summary.clean_rows, summary.warehouse_rows) == (0, 0, 0)
    assert (
        summary.reports.headline
        == compute_executive_summary(create_fact_df(spark)).first().asDict()
    )


def test_backfill_resumes_without_reprocessing_completed_batches(
    spark, folders, warehouse, monkeypatch
):
    late_record = build_csv_line("late", DAY - timedelta(40))
    write_landing_file(
        folders.landing,
        DAYS[0],
        "a.csv",
        CSV_HEADER,
        build_csv_line("0", DAYS[0]),
        late_record,
    )
    write_landing_file(
        folders.landing, DAYS[1], "a.csv", CSV_HEADER, build_csv_line("1", DAYS[1])
    )
    write_landing_file(
        folders.landing,
        DAYS[2],
        "a.csv",
        CSV_HEADER,
        build_csv_line("2", DAYS[2], merchant=OVERSIZED_STRING),
    )
    processed_dates = []

    def spy_daily_batch(spark, folders, *run_dates):
        processed_dates.extend(run_dates)
        return run_daily_batch(spark, folders, *run_dates)

    monkeypatch.setattr(backfill, "run_daily_batch", spy_daily_batch)
    paused_statuses = backfill.run_backfill(spark, folders, pause_before_load=DAYS[1])
    assert list(paused_statuses.values()) == ["loaded", "written", "waiting"]
    assert not Path(folders.reports).exists()

    assert list(backfill.run_backfill(spark, folders).values()) == [
        "loaded",
        "loaded",
        "rejected",
    ]
    assert processed_dates == DAYS
    assert get_stored_ids(warehouse) == ["0", "1", "late"]
    assert len(list(Path(folders.reports).iterdir())) == 3


def test_deduplication_archives_duplicates_and_is_idempotent(spark, folders, warehouse):
    newer_row = {
        "transaction_id": "a",
        "amount": 1,
        "processed_at": NOON + timedelta(1),
    }
    null_id_row = {"transaction_id": None}
    fact_df = create_fact_df(
        spark, newer_row, newer_row, {"transaction_id": "a"}, null_id_row, null_id_row
    )
    warehouse.append(fact_df)
    assert [maintenance.deduplicate_fact_table(spark, folders) for _ in range(2)] == [
        2,
        0,
    ]
    assert to_multiset(warehouse.read(), "transaction_id", "amount") == {
        ("a", 1): 1,
        (None, 100): 2,
    }
    assert to_multiset(warehouse.read()) + to_multiset(
        get_fact_table(spark, folders.removed).read()
    ) == to_multiset(fact_df)


def test_compaction_leaves_one_file_per_month(spark, folders, tmp_path):
    rows = (
        {"run_date": day, "transaction_month": month}
        for day in DAYS
        for month in (1, None)
    )
    write_processed(staged_rows(spark, *rows), folders.processed)
    for _ in range(2):
        table = maintenance.compact_runs(spark, folders, str(tmp_path / "compact"))
    assert len(table.read().inputFiles()) == 2
    assert to_multiset(table.read()) == to_multiset(
        stage_runs(spark, folders.processed)
    )


def test_summary_correction_removes_empty_group_and_is_idempotent(spark, tmp_path):
    base_df = create_fact_df(spark, {"transaction_id": "a", "category": "Old"})
    updates_df = staged_rows(
        spark, {"transaction_id": "a", "category": "New", "amount": 7}
    )
    for _ in range(2):
        summary = MonthlySummary(base_df, str(tmp_path))
        summary.apply(updates_df)
        totals = to_multiset(
            summary.read(), "category", "transaction_count", "total_volume"
        )
        assert totals == {("New", 1, 7): 1}
