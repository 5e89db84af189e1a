"""Tests that table writes are atomic and rewrite only the affected folders."""

import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.runtime.session import overridden
from tallymill.sources.warehouse import (
    PARTITION_PERIOD_KEY,
    create_warehouse,
    get_fact_table,
    get_partitions_for_dates,
)
from tests.support import DAY, to_multiset, broken, column, create_fact_df, rows_moved


@pytest.fixture
def rows(spark):
    def build_df(**amounts):
        return create_fact_df(
            spark, *({"transaction_id": k, "amount": v} for k, v in amounts.items())
        )

    return build_df


@pytest.fixture
def table(spark, folders, rows):
    table = get_fact_table(spark, folders.warehouse)
    table.append(rows(a=1, b=2))
    return table


def count_id_amount_pairs(rows) -> Counter:
    return to_multiset(rows, "transaction_id", "amount")


def test_create_if_absent_is_idempotent(spark, folders, table):
    assert table.create_if_absent().read().count() == 2
    new_table = get_fact_table(spark, folders.removed)
    with pytest.raises(FileNotFoundError):
        new_table.existing()
    assert new_table.create_if_absent().existing().read().schema == schemas.FACT


def test_upsert_does_not_modify_imported_files(spark, tmp_path, folders, rows):
    source_path = tmp_path / "earlier"
    rows(a=1, b=2).coalesce(1).write.parquet(str(source_path))
    original_contents = {file: file.read_bytes() for file in source_path.iterdir()}
    table = get_fact_table(spark, folders.warehouse).create_if_absent(str(source_path))
    table.upsert(rows(a=5), schemas.FACT_KEY)
    assert count_id_amount_pairs(table.read()) == Counter([("a", 5), ("b", 2)])
    assert {
        file: file.read_bytes() for file in source_path.iterdir()
    } == original_contents


def test_import_rejects_files_with_missing_columns(spark, tmp_path, folders, rows):
    rows(a=1).write.partitionBy("transaction_year").parquet(f"{tmp_path}/by_year")
    with pytest.raises(schemas.MissingColumnsError, match="transaction_year"):
        create_warehouse(spark, folders.warehouse, f"{tmp_path}/by_year")


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_upsert_rewrites_only_folders_with_matching_keys(
    spark, table, rows, broadcast_limit
):
    initial_folders = [
        f"{table.root}/data/{folder}" for folder in table.current().folders
    ]
    table.append(rows(c=3))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert table.upsert(rows(b=4, d=5), schemas.FACT_KEY) == 1
    assert count_id_amount_pairs(table.read()) == Counter(
        [("a", 1), ("b", 4), ("c", 3), ("d", 5)]
    )
    assert table.current().row_count() == 4
    assert table.unused_folders() == initial_folders


def test_non_broadcast_upsert_shuffles_few_existing_rows(spark, folders, shuffled_rows):
    def build_dated_df(ids, amount):
        days = (DAY + timedelta(40 * ((n + amount) % 3)) for n in range(len(ids)))
        fields = (
            {"transaction_id": i, "date": d, "amount": amount}
            for i, d in zip(ids, days)
        )
        return create_fact_df(spark, *fields)

    existing_ids = [*map(str, range(3000)), None, None, "0", "1"]
    staged_ids = [*map(str, range(0, 4000, 30)), None]
    table = get_fact_table(spark, folders.warehouse)
    table.append(build_dated_df(existing_ids, 1))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert table.upsert(build_dated_df(staged_ids, 2), schemas.FACT_KEY) == 103
    expected = [(key, 1) for key in existing_ids if key not in staged_ids] + [
        (key, 2) for key in staged_ids
    ]
    assert count_id_amount_pairs(table.read()) == Counter(expected)
    assert table.current().row_count() == len(expected)
    assert 0 < sum(shuffled_rows) < len(existing_ids) / 5


@pytest.fixture
def adopt(spark, tmp_path, folders):
    def build_table(ids):
        existing_df = create_fact_df(
            spark, *({"transaction_id": key, "amount": 1} for key in ids)
        )
        existing_df.write.parquet(f"{tmp_path}/adopted")
        return create_warehouse(spark, folders.warehouse, f"{tmp_path}/adopted")

    return build_table


def test_large_upsert_avoids_redundant_scans_and_writes(spark, adopt, many_small_tasks):
    table = adopt(map(str, range(3000)))
    batch_df = create_fact_df(
        spark, *({"transaction_id": str(n)} for n in range(2970, 5970))
    )
    with rows_moved(spark) as row_metrics:
        assert table.upsert(batch_df, schemas.FACT_KEY) == 30
    assert table.current().row_count() == 5970
    assert len(table.current().folders) == 2
    # Allow three scans of the batch, four of the table and a count of its remaining rows.
    assert 3000 < row_metrics["read"] < 9 * 3000


@pytest.mark.parametrize("staged", [[None, "1", "new"], ["hot", ""], ["new"], []])
def test_large_upsert_handles_skewed_null_and_unmatched_ids(
    spark, adopt, many_small_tasks, staged
):
    existing_ids = [*map(str, range(300)), "1", "", *[None, "hot"] * 60]
    table = adopt(existing_ids)
    batch_df = create_fact_df(
        spark, *({"transaction_id": key, "amount": 2} for key in staged)
    )
    assert table.upsert(batch_df, schemas.FACT_KEY) == sum(
        key in staged for key in existing_ids
    )
    expected = [(key, 1) for key in existing_ids if key not in staged] + [
        (key, 2) for key in staged
    ]
    assert count_id_amount_pairs(table.read()) == Counter(expected)
    assert table.current().row_count() == len(expected)


def test_monthly_and_daily_partitions_are_derived_from_date(spark, folders):
    days = [DAY, DAY + timedelta(1), DAY + timedelta(40), None]
    fact_df = create_fact_df(
        spark, *({"date": day, "transaction_month": 12} for day in days)
    )
    get_fact_table(spark, folders.warehouse).append(fact_df)
    with overridden(spark, {PARTITION_PERIOD_KEY: "day"}):
        table = get_fact_table(spark, folders.warehouse)
    table.append(fact_df)
    assert to_multiset(table.read()) == to_multiset(fact_df.union(fact_df))
    assert sorted(column(table.read(get_partitions_for_dates([DAY])), "date")) == [
        DAY,
        *days[:2],
    ]


def test_version_manifest_lists_folders_instead_of_files(
    spark, tmp_path, folders, rows
):
    rows(a=1).coalesce(1).write.parquet(f"{tmp_path}/many")
    [file] = tmp_path.glob("many/*.parquet")
    for index in range(299):
        shutil.copy(file, tmp_path / "many" / f"{index}.parquet")
    table = create_warehouse(spark, folders.warehouse, f"{tmp_path}/many")
    assert table.current().row_count() == 300
    [manifest_path] = Path(table.root).glob("versions/*.json")
    assert ".parquet" not in manifest_path.read_text()


def test_cleanup_removes_only_folders_written_and_replaced_in_same_run(
    spark, folders, table, rows
):
    previous_run_folders = [
        f"{table.root}/data/{folder}" for folder in table.current().folders
    ]
    reopened_table = get_fact_table(spark, folders.warehouse)
    reopened_table.overwrite(rows(a=3))
    reopened_table.overwrite(rows(a=4))
    reopened_table.retire_own_folders()
    assert reopened_table.unused_folders() == previous_run_folders
    assert count_id_amount_pairs(reopened_table.read()) == Counter([("a", 4)])


def test_current_returns_latest_version(table):
    for version in range(2, 20):
        table.record({"number": str(version)})
        assert (table.current().number, table.current().notes) == (
            version,
            {"number": str(version)},
        )


def test_failed_write_leaves_table_unchanged(table, rows):
    original_version = table.current()
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(broken(rows(a=9)), schemas.FACT_KEY)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_where(
            F.col("amount") == 1, broken(rows(a=9)), notes={"run": "loaded"}
        )
    with pytest.raises(RuntimeError, match="wrote 1 rows"):
        table.overwrite(rows(a=9), expected_rows=2)
    assert table.current() == original_version
    assert count_id_amount_pairs(table.read()) == Counter([("a", 1), ("b", 2)])


def test_reads_use_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows(z=9))
    assert count_id_amount_pairs(snapshot_df) == Counter([("a", 1), ("b", 2)])
    assert count_id_amount_pairs(table.read()) == Counter([("z", 9)])


def test_writes_for_already_committed_step_are_skipped(table, rows):
    table.append(rows(c=3), step=0)
    table.record({"seen": "yes"})
    committed_version = table.current()
    table.append(rows(c=3), step=0)
    table.overwrite(rows(), step=0)
    table.upsert(rows(a=7), schemas.FACT_KEY, step=0)
    table.replace_where(F.lit(True), rows(), step=0)
    assert table.current() == committed_version
    assert (committed_version.step, committed_version.notes) == (0, {"seen": "yes"})
