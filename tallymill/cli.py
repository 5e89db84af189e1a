"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill import rules
from tallymill.catalog import named_queries
from tallymill.functions.csv_records import NULL_TOKENS
from tallymill.functions.dates import DATE_FORMATS
from tallymill.operators.cleaning import ANY_LAYOUT, ISO_LAYOUT, DateRule
from tallymill.operators.synthetic import DEFAULT_SEED
from tallymill.plans import maintenance
from tallymill.plans.backfill import run_backfill
from tallymill.plans.clean import run_clean
from tallymill.plans.daily_batch import run_daily_batch
from tallymill.plans.daily_load import (
    FAILED,
    REJECTED,
    run_daily_load,
    run_guarded_loads,
)
from tallymill.plans.end_to_end import run_from_raw
from tallymill.plans.extract import (
    DEFAULT_ROW_COUNT,
    run_extract,
    run_synthetic_extract,
)
from tallymill.plans.folders import Folders
from tallymill.plans.load import run_load
from tallymill.plans.report import CATEGORY_REPORT, Reports, run_reports
from tallymill.runtime import storage
from tallymill.runtime.session import build_session
from tallymill.sources.run_folders import list_runs
from tallymill.sources.stage_files import FileFormat, TextOptions
from tallymill.sources.warehouse import create_warehouse, get_fact_table
from tallymill.streaming import event_time, first_copies, ingest

STREAMS = {
    "file-ingest": ingest.FileIngestStream,
    "upsert": ingest.UpsertStream,
    "clean": first_copies.CleanStream,
    "daily-summary": first_copies.DailySummaryStream,
    "top-merchants": first_copies.TopMerchantsStream,
    "large-alerts": first_copies.LargePaymentAlertStream,
    "account-bursts": event_time.AccountBurstStream,
    "settlements": event_time.SettlementStream,
    "feed-health": event_time.FeedHealthStream,
}

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "folders": {
        "type": Folders.under,
        "metavar": "ROOT",
        "help": "a path or URI to work below",
    },
    "run_date": _DATE_ARGUMENT,
    "first": _DATE_ARGUMENT,
    "last": _DATE_ARGUMENT,
    "threshold": {"type": Decimal},
    "output": {"help": "the folder of the table to write"},
    "stream": {"choices": STREAMS},
    "feed": {"help": "the folder in which new files appear"},
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "statement": {"help": "a Spark SQL query"},
    "data_dir": {"help": "the folder with the input tables"},
    "--input": {"help": "read this path instead of the stage's usual input"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--format": {
        "type": FileFormat,
        "choices": list(FileFormat),
        "default": FileFormat.CSV,
    },
    "--rows": {"type": int, "default": DEFAULT_ROW_COUNT},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--threshold": {"type": Decimal, "default": rules.LARGE_AMOUNT},
    "--top": {"type": int, "default": rules.TOP_MERCHANTS},
    "--run-date": _DATE_ARGUMENT,
    "--pause-before-load": _DATE_ARGUMENT,
    "--allow-off-date": {
        "action": "store_true",
        "help": "a rerun then repeats such rows",
    },
    "--null-tokens": {
        "action": "store_true",
        "help": "take NA, NULL and the like as missing",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--date-layout": {"choices": [*DATE_FORMATS, ANY_LAYOUT], "default": ISO_LAYOUT},
    "--strict-dates": {
        "action": "store_true",
        "help": "fail on a date that cannot be read",
    },
    "--max-bytes": {
        "type": int,
        "help": "cut a backlog into micro-batches of about this size",
    },
    "--retire": {
        "action": "store_true",
        "help": "delete what this run writes and then replaces",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
}

# A command returns True if it rejected any input; the process then exits with status 1.
Command = Callable[[SparkSession, Namespace], bool | None]


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse, either empty or seeded from the Parquet data at --input."""
    create_warehouse(spark, args.folders.warehouse, args.input)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Ingest all delivered CSV files into the raw table."""
    run_extract(spark, _resolve_folders(args, "landing"), args.format)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic payments to the raw table."""
    run_synthetic_extract(spark, args.folders, args.rows, args.seed, args.format)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw table and write the result to staging."""
    folders = _resolve_folders(args, "raw")
    raw_format = (
        _detect_format(spark, args.input, args.format) if args.input else args.format
    )
    run_clean(
        spark,
        folders,
        raw_format,
        args.format,
        args.threshold,
        _get_text_options(args),
        _get_date_rule(args),
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert the staging data into the warehouse."""
    run_load(
        spark, _resolve_folders(args, "staging"), args.format, _get_text_options(args)
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export the category, merchant and risk reports."""
    _show_category_report(run_reports(spark, args.folders, args.run_date, args.top))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages on --input, falling back to ROOT/landing, then synthetic payments."""
    raw_format = args.format
    folders = _resolve_folders(args, "landing")
    is_csv = _detect_format(spark, folders.landing, FileFormat.CSV) is FileFormat.CSV
    if is_csv and list_runs(spark, folders.landing):
        run_extract(spark, folders, raw_format)
    elif args.input:
        raw_format = _detect_format(spark, args.input, args.format)
        folders = _resolve_folders(args, "raw")
    else:
        run_synthetic_extract(spark, folders, args.rows, args.seed, raw_format)
    settings = (
        args.run_date,
        args.threshold,
        args.format,
        _get_date_rule(args),
        _get_text_options(args),
    )
    _show_category_report(run_from_raw(spark, folders, raw_format, *settings).reports)


def _daily_batch(spark: SparkSession, args: Namespace) -> None:
    """Clean one run date's input files and write the result to its Parquet folder."""
    run_date = args.run_date
    run_daily_batch(
        spark,
        args.folders,
        run_date,
        threshold=args.threshold,
        dates=_get_date_rule(args),
    )


def _daily_load(spark: SparkSession, args: Namespace) -> bool:
    """Replace one date in the warehouse with that run's batch."""
    if args.allow_off_date:
        [record] = run_daily_load(
            spark, args.folders, args.run_date, allow_off_date=True
        )
    else:
        [record] = run_guarded_loads(spark, args.folders, [args.run_date])
    return record.outcome in (REJECTED, FAILED)


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Clean, load and report on a range of run dates; run it again to resume."""
    states = run_backfill(
        spark, args.folders, args.first, args.last, args.pause_before_load
    )
    return any(state in (REJECTED, FAILED) for state in states.values())


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the warehouse, moving out all but the latest row for each id."""
    print(maintenance.deduplicate_fact_table(spark, args.folders), "rows removed")


def _reflag(spark: SparkSession, args: Namespace) -> None:
    """Recompute all large-transaction flags with a new threshold."""
    impact_df = maintenance.recompute_large_flags(spark, args.folders, args.threshold)
    impact_df.orderBy("month_start", ascending=False).show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the daily runs' Parquet folders into one table."""
    maintenance.compact_runs(spark, args.folders, args.output)


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List warehouse folders that the latest version no longer references."""
    for folder in (
        get_fact_table(spark, args.folders.warehouse).existing().unused_folders()
    ):
        print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, with its tables and checkpoint in ROOT/streams."""
    stream_cls = STREAMS[args.stream]
    folder = f"{args.folders.streams}/{args.stream}"
    fact_table = get_fact_table(spark, args.folders.warehouse)
    if stream_cls is ingest.UpsertStream:
        job = stream_cls(spark, folder, fact_table)
    elif stream_cls is first_copies.LargePaymentAlertStream:
        job = stream_cls(spark, folder, fact_table.existing().read())
    else:
        job = stream_cls(spark, folder)
    job.retires = args.retire
    job.start(job.watch(args.feed, args.max_bytes), args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    _write_or_show(named_queries()[args.name](spark, args.data_dir), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc SQL against the warehouse, exposed as the fact_transactions view."""
    fact = get_fact_table(spark, args.folders.warehouse).existing().read()
    fact.createOrReplaceTempView("fact_transactions")
    _write_or_show(spark.sql(args.statement), args.output)


_TEXT = "--null-tokens --multi-line"
_DATES = "--date-layout --strict-dates"
_COMMANDS: dict[str, tuple[Command, str]] = {
    "init": (_init, "folders --input"),
    "extract": (_extract, "folders --input --format"),
    "generate": (_generate, "folders --rows --seed --format"),
    "clean": (_clean, f"folders --input --format --threshold {_TEXT} {_DATES}"),
    "load": (_load, f"folders --input --format {_TEXT}"),
    "report": (_report, "folders --run-date --top"),
    "run": (
        _run,
        f"folders --input --rows --seed --run-date --threshold --format {_TEXT} {_DATES}",
    ),
    "daily-batch": (_daily_batch, f"folders run_date --threshold {_DATES}"),
    "daily-load": (_daily_load, "folders run_date --allow-off-date"),
    "backfill": (_backfill, "folders first last --pause-before-load"),
    "repair": (_repair, "folders"),
    "reflag": (_reflag, "folders threshold"),
    "compact": (_compact, "folders output"),
    "unused": (_list_unused, "folders"),
    "stream": (_stream, "folders stream feed --every --max-bytes --retire"),
    "query": (_query, "name data_dir --output"),
    "sql": (_sql, "folders statement --output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        "tallymill", description="Clean, load and report on payments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:<28} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    return 1 if command(build_session(), args) else 0


def _show_category_report(reports: Reports) -> None:
    for name, value in reports.headline.items():
        print(f"{name:<20} {value}")
    reports.exports[CATEGORY_REPORT].show(truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _resolve_folders(args: Namespace, input_field: str) -> Folders:
    return (
        replace(args.folders, **{input_field: args.input})
        if args.input
        else args.folders
    )


def _detect_format(spark: SparkSession, path: str, default: FileFormat) -> FileFormat:
    """Infer the format from the first data file's extension at ``path``, else use ``default``."""
    entries = storage.list_entries(spark, path) if storage.exists(spark, path) else []
    first = min(
        (entry for entry in entries if not entry.name.startswith(("_", "."))),
        default=None,
    )
    if first and first.is_folder:
        return _detect_format(spark, f"{path}/{first.name}", default)
    extensions = (first.name if first else path).lower().split(".")[-2:]
    return next(
        (FileFormat(ext) for ext in reversed(extensions) if ext in list(FileFormat)),
        default,
    )


def _get_text_options(args: Namespace) -> TextOptions:
    return TextOptions(NULL_TOKENS if args.null_tokens else (), args.multi_line)


def _get_date_rule(args: Namespace) -> DateRule:
    return DateRule(args.date_layout, args.strict_dates)
