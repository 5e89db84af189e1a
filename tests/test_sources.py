"""Reading and writing files. All file contents here are made up, and some damaged on purpose."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.dedup import first_per_key
from tallymill.operators.deliveries import landed_records, quarantined_lines
from tallymill.runtime.session import overridden
from tallymill.sources import clustered, landing, run_folders
from tallymill.sources.csv_tables import read_csv, write_csv
from tallymill.sources.stage_files import (
    POSITION_COLUMN,
    FileFormat,
    TextOptions,
    read_with_position,
)
from tests.support import (
    DAY,
    CSV_HEADER,
    NOON,
    to_multiset,
    broken,
    column,
    build_csv_line,
    write_landing_file,
    write_edge_case_landing_files,
    create_fact_df,
    staged_rows,
)

NEXT_DAY = DAY + timedelta(1)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(3)
    texts = [
        "".join(rng.choices('a ,"\\#\t\n\r\ufeff商\0\uffff', k=5)) for _ in range(3000)
    ]
    texts += ["\uffff", 'a\uffff"b']
    fact_df = create_fact_df(
        spark,
        *(
            {"transaction_id": t, "merchant": t}
            for t in [*texts, None, "", "001", "NA", '""']
        ),
        {"date": date(1500, 3, 1), "processed_at": NOON + timedelta(microseconds=1)},
        dict.fromkeys(schemas.FACT.names),
    )
    write_csv(fact_df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), schemas.FACT)
    ) == to_multiset(fact_df)


def test_plain_csv_resolves_columns_by_name_and_preserves_row_order(spark, tmp_path):
    lines = [
        "amount,note,transaction_id",
        *(f"{n}.005,x,00{n}" for n in range(9, 0, -1)),
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    schema = schemas.subset(schemas.PAYMENT, "transaction_id", "amount")
    df = read_with_position(
        spark, str(tmp_path / "raw.csv"), FileFormat.CSV, schema
    ).orderBy(POSITION_COLUMN)
    assert column(df, "transaction_id") == [f"00{n}" for n in range(9, 0, -1)]
    assert str(df.first().amount) == "9.01"


def test_dedup_keeps_first_occurrence_when_csv_spans_partitions(spark, tmp_path):
    lines = [
        CSV_HEADER,
        *(build_csv_line(str(n % 50), amount=n + 1) for n in range(2000)),
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_with_position(
            spark, str(tmp_path / "raw.csv"), FileFormat.CSV, schemas.PAYMENT
        )
        assert df.rdd.getNumPartitions() > 10
        assert sorted(column(first_per_key(df, order=[POSITION_COLUMN]), "amount")) == [
            *range(1, 51)
        ]


def test_quoted_newline_in_plain_csv_requires_multi_line_option(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "\n".join([CSV_HEADER, build_csv_line("1", merchant='"two\nlines"')])
    )

    def read(options: TextOptions):
        return read_with_position(
            spark, f"{tmp_path}/raw.csv", FileFormat.CSV, schemas.PAYMENT, text=options
        )

    assert column(read(TextOptions(multi_line=True)), "merchant") == ["two\nlines"]
    with pytest.raises(Exception, match="raw.csv"):
        column(read(TextOptions()), "transaction_id")


def test_nested_files_use_own_headers_and_are_landed_or_quarantined(spark, tmp_path):
    root = f"{tmp_path}/1999-01-01"
    expected_landed, expected_quarantined = write_edge_case_landing_files(root)
    parsed_df = landing.read_runs(spark, root, [DAY])
    assert (
        to_multiset(landed_records(parsed_df), "run_date", "file_name", "amount")
        == expected_landed
    )
    assert (
        to_multiset(quarantined_lines(parsed_df), "file_name", "verdict")
        == expected_quarantined
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_file_splits(spark, folders, line_end):
    for name in ("a b+c%20é.csv", "other.csv"):
        lines = (build_csv_line(f"{name}:{line_no}") for line_no in range(2, 200))
        write_landing_file(
            folders.landing, DAY, name, CSV_HEADER, *lines, line_end=line_end
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        landed_df = landed_records(landing.read_deliveries(spark, folders.landing))
    rows = to_multiset(
        landed_df, "transaction_id", "file_name", "line_no", "fee_amount"
    )
    assert len(rows) == 2 * 198
    assert all(key == f"{name}:{line_no}" and fee for key, name, line_no, fee in rows)


def test_each_landing_file_is_parsed_with_its_own_header(spark, folders):
    reordered_header = (
        '\ufeff"status",till,currency,amount,category,merchant,date,transaction_id'
    )
    write_landing_file(
        folders.landing,
        DAY,
        "a.csv",
        reordered_header,
        'completed,7,usd,1e2,N/A,"Say ""Hi"", Ltd",2024-03-15,001',
        "",
        'completed,7,usd,1,"cut',
        "completed,7,usd,1,c,m,d,002,surplus",
        "pending,7",
    )
    write_landing_file(
        folders.landing, DAY, "b.csv", "transaction_id,Date,merchant", "003,d,m"
    )
    parsed_df = landing.read_deliveries(spark, folders.landing)
    fields = (
        "line_no",
        "transaction_id",
        "merchant",
        "category",
        "amount",
        "status",
        "account_id",
    )
    assert to_multiset(landed_records(parsed_df), *fields) == Counter(
        [
            (2, "001", 'Say "Hi", Ltd', None, 100, "completed", None),
            (6, None, None, None, None, "pending", None),
        ]
    )
    missing_columns = "date,category,amount,currency,status"
    quarantined = to_multiset(
        quarantined_lines(parsed_df),
        "file_name",
        "line_no",
        "verdict",
        "missing_required",
    )
    assert sorted(quarantined) == [
        ("a.csv", 4, "broken_quoting", ""),
        ("a.csv", 5, "surplus_fields", ""),
        ("b.csv", 1, "refused_file", missing_columns),
        ("b.csv", 2, "refused_file", missing_columns),
    ]


def test_missing_run_or_file_outside_run_folder_raises(spark, folders):
    write_landing_file(folders.landing, DAY, "a.csv", CSV_HEADER)
    with pytest.raises(FileNotFoundError, match=NEXT_DAY.isoformat()):
        landing.read_runs(spark, folders.landing, [DAY, NEXT_DAY])
    assert column(
        landing.read_deliveries(spark, f"{folders.landing}/{DAY}"), "run_date"
    ) == [DAY]
    Path(folders.landing, "stray.csv").write_text(CSV_HEADER)
    with pytest.raises(Exception, match="not in a run date's folder: .*stray.csv"):
        landing.read_deliveries(spark, folders.landing)


def test_duplicate_run_date_folders_are_rejected(spark, tmp_path):
    for name in (f"{DAY}", f"run_date={DAY}"):
        (tmp_path / name).mkdir()
    with pytest.raises(ValueError, match="two folders"):
        run_folders.list_runs(spark, str(tmp_path))


def test_rerun_overwrites_all_month_partitions_of_that_run_only(spark, folders):
    root = folders.processed
    month_rows = [{"transaction_month": month} for month in (1, 2, None)]
    run_folders.write_processed(
        staged_rows(spark, *month_rows, {"run_date": NEXT_DAY}), root
    )
    run_folders.write_processed(staged_rows(spark, {"transaction_id": "again"}), root)

    staged_df = run_folders.stage_runs(spark, root)
    assert staged_df.columns == [*schemas.FACT.names, "run_date"]
    assert to_multiset(staged_df, "run_date", "transaction_id") == Counter(
        [(DAY, "again"), (NEXT_DAY, "T4")]
    )
    year_dir = Path(run_folders.get_run_folder(root, DAY), "transaction_year=2024")
    assert [month_dir.name for month_dir in year_dir.iterdir()] == [
        "transaction_month=3"
    ]


def test_rerun_failure_before_write_preserves_previous_batch(spark, folders):
    run_folders.write_processed(
        staged_rows(spark, {"amount": 1}), folders.processed, [DAY]
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_folders.write_processed(
            broken(staged_rows(spark, {})), folders.processed, [DAY]
        )
    assert column(
        run_folders.stage_runs(spark, folders.processed, [DAY]), "amount"
    ) == [1]


def test_write_failure_preserves_existing_batches_and_commits_nothing(spark, folders):
    batch_df = staged_rows(spark, {"date": date(1500, 3, 1)})
    run_folders.write_processed(batch_df, folders.processed, [DAY])
    # In EXCEPTION rebase mode, the Parquet writer itself rejects this pre-Gregorian date.
    strict_rebase = overridden(
        spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"}
    )
    with strict_rebase, pytest.raises(Exception, match="ANCIENT_DATETIME"):
        run_folders.write_processed(batch_df, folders.processed, [DAY, NEXT_DAY])
    assert column(run_folders.stage_runs(spark, folders.processed), "date") == [
        date(1500, 3, 1)
    ]
    assert [folder.name for folder in Path(folders.processed).iterdir()] == [
        f"run_date={DAY}"
    ]
    with pytest.raises(FileNotFoundError, match="no finished batch"):
        run_folders.stage_runs(spark, folders.processed, [NEXT_DAY])


def test_skewed_category_is_split_into_sorted_files_in_one_partition(
    spark, tmp_path, many_small_tasks
):
    path = str(tmp_path / "by_category")
    skewed_rows = [
        {"category": "Hot", "date": DAY - timedelta(days % 50)} for days in range(300)
    ]
    fact_df = create_fact_df(
        spark,
        *skewed_rows,
        {"category": None},
        {"category": ""},
        {"category": "x" * 400},
    )
    clustered.write_by_category(fact_df.withColumn("category", F.lit("Replaced")), path)
    clustered.write_by_category(fact_df, path)

    assert to_multiset(clustered.read_all_categories(spark, path)) == to_multiset(
        fact_df
    )
    assert column(clustered.read_category(spark, path, None), "transaction_id") == [
        "T301"
    ]
    columns_by_file = {
        file: pq.read_table(file).to_pydict() for file in Path(path).rglob("*.parquet")
    }
    assert all(
        columns["date"] == sorted(columns["date"])
        for columns in columns_by_file.values()
    )
    skewed_files = [
        file
        for file, columns in columns_by_file.items()
        if "Hot" in columns["category"]
    ]
    assert len(skewed_files) > 2 and len({file.parent for file in skewed_files}) == 1
