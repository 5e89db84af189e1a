"""Test the CLI using the shared test SparkSession."""

from pathlib import Path

import pytest

from tallymill import cli
from tallymill.catalog import named_queries
from tallymill.sources.tables import get_table_path
from tallymill.sources.warehouse import get_fact_table
from tests.support import (
    DAY,
    CSV_HEADER,
    to_multiset,
    build_csv_line,
    write_landing_file,
    create_fact_df,
    staged_rows,
)


@pytest.fixture
def run(spark, folders):
    def run_command(name: str, *args) -> int:
        return cli.main([name, str(Path(folders.raw).parent), *map(str, args)])

    return run_command


def test_list_shows_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_individual_stages_match_full_pipeline_run(spark, folders, tmp_path, run):
    assert run("generate", "--rows", 300) == run("clean") == run("load") == 0
    assert run("report", "--run-date", DAY) == 0
    assert cli.main(["run", str(tmp_path), "--rows", "300", "--format", "parquet"]) == 0

    stepwise_rows, full_run_rows = (
        to_multiset(get_fact_table(spark, path).read().drop("processed_at"))
        for path in (folders.warehouse, f"{tmp_path}/warehouse")
    )
    assert stepwise_rows == full_run_rows and len(stepwise_rows) > 100
    assert Path(folders.reports, f"risk_flagging_{DAY}").is_dir()


def test_custom_csv_can_be_cleaned_loaded_and_queried(tmp_path, run, capsys):
    lines = [
        CSV_HEADER,
        build_csv_line("007", merchant="N/A"),
        build_csv_line("007", merchant="later copy"),
    ]
    (tmp_path / "own.csv").write_text("\n".join(lines))
    assert (
        run("clean", "--input", tmp_path / "own.csv", "--null-tokens")
        == run("load")
        == 0
    )
    assert run("sql", "SELECT transaction_id || merchant FROM fact_transactions") == 0
    assert "007Unknown Merchant" in capsys.readouterr().out


def test_run_processes_landing_files_end_to_end(spark, folders, run):
    write_landing_file(
        folders.landing,
        DAY,
        "a.csv",
        CSV_HEADER,
        build_csv_line("1"),
        build_csv_line("1"),
    )
    assert run("run", "--run-date", DAY) == 0
    assert to_multiset(
        get_fact_table(spark, folders.warehouse).read(), "transaction_id"
    ) == {("1",): 1}
    assert Path(folders.reports, f"transaction_summary_{DAY}").is_dir()


def test_non_iso_dates_are_counted_rejected_or_parsed(
    spark, folders, tmp_path, run, caplog
):
    input_path = tmp_path / "own.csv"
    input_path.write_text(
        "\n".join([CSV_HEADER, build_csv_line("1", day="03/15/2024")])
    )
    assert run("clean", "--input", input_path) == 0
    assert "1 dates are not written as yyyy-MM-dd" in caplog.text
    with pytest.raises(Exception, match="03/15/2024"):
        run("clean", "--input", input_path, "--strict-dates")
    assert (
        run(
            "run",
            "--input",
            input_path,
            "--date-layout",
            "MM/dd/yyyy",
            "--strict-dates",
        )
        == 0
    )
    assert to_multiset(get_fact_table(spark, folders.warehouse).read(), "date") == {
        (DAY,): 1
    }


def test_load_applies_null_tokens_to_custom_staging_csv(spark, folders, tmp_path, run):
    create_fact_df(spark, {"merchant": "NA"}).write.csv(f"{tmp_path}/own", header=True)
    assert run("load", "--input", tmp_path / "own", "--null-tokens") == 0
    assert to_multiset(get_fact_table(spark, folders.warehouse).read(), "merchant") == {
        (None,): 1
    }


def test_rejected_daily_load_returns_exit_code_one(folders, run):
    write_landing_file(
        folders.landing,
        DAY,
        "a.csv",
        CSV_HEADER,
        build_csv_line("1", DAY.replace(day=1)),
    )
    assert run("daily-batch", DAY) == 0
    assert run("daily-load", DAY) == 1
    assert run("daily-load", DAY, "--allow-off-date") == 0


def test_streaming_and_maintenance_commands_share_warehouse(
    spark, folders, tmp_path, run
):
    create_fact_df(spark, *[{"transaction_id": "old"}] * 2).write.parquet(
        f"{tmp_path}/earlier"
    )
    staged_rows(spark, {"amount": 5}).write.parquet(f"{tmp_path}/feed")
    assert run("init", "--input", tmp_path / "earlier") == 0
    assert run("stream", "upsert", tmp_path / "feed") == 0
    assert run("repair") == run("reflag", "50.00") == run("unused") == 0
    fact_df = get_fact_table(spark, folders.warehouse).read()
    assert to_multiset(fact_df, "transaction_id", "is_large_transaction") == {
        ("old", 1): 1,
        ("T1", 0): 1,
    }


def test_named_query_writes_output(spark, tmp_path):
    create_fact_df(spark, {}, {}).write.parquet(
        get_table_path(str(tmp_path), "fact_transactions")
    )
    assert (
        cli.main(
            ["query", "fact_row_count", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().row_count == 2
