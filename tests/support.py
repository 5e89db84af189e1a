"""Helpers for building small test DataFrames and comparing results."""

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.skew import SKEW_THRESHOLD_CONF
from tallymill.sources.tables import (
    TABLE_SCHEMAS,
    create_small_dataframe,
    get_table_path,
)

# Simulate a large table with a few hundred rows: no broadcasts, multiple partitions, skewed keys.
MANY_SMALL_TASKS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    SKEW_THRESHOLD_CONF: "25",
}

DAY = date(2024, 3, 15)
NOON = datetime(2024, 3, 15, 12, tzinfo=UTC)
CSV_HEADER = ",".join(schemas.PAYMENT.names)

# Defaults for a synthetic payment; tests override only the relevant fields.
_PAYMENT_DEFAULTS = {
    "merchant": "Acme",
    "category": "Card Payment",
    "amount": 100,
    "currency": "USD",
    "status": "completed",
    "account_id": "ACC1",
    "fee_amount": "0.30",
    "net_amount": "99.70",
    "is_large_transaction": 0,
    "transaction_year": 2024,
    "transaction_month": 3,
    "transaction_quarter": 1,
    "processed_at": NOON,
    "source_system": "desk",
    "run_date": DAY,
    "received_at": NOON,
}


def payments(spark, schema, *overrides: dict) -> DataFrame:
    """Build a DataFrame with one row per override. IDs and sequence numbers auto-increment."""
    default_date = DAY if schema["date"].dataType == schemas.DATE else DAY.isoformat()
    money_columns = {field.name for field in schema if field.dataType == schemas.MONEY}
    rows = []
    for seq, override in enumerate(overrides, start=1):
        id_fields = {"ingest_seq": seq, "stage_seq": seq, "transaction_id": f"T{seq}"}
        row = _PAYMENT_DEFAULTS | id_fields | {"date": default_date} | override
        rows.append(
            row | {c: Decimal(str(row[c])) for c in money_columns if row[c] is not None}
        )
    return create_small_dataframe(spark, rows, schema)


def raw_rows(spark, *overrides: dict) -> DataFrame:
    return payments(spark, schemas.RAW, *overrides)


def create_fact_df(spark, *overrides: dict) -> DataFrame:
    return payments(spark, schemas.FACT, *overrides)


def staged_rows(spark, *overrides: dict) -> DataFrame:
    return payments(spark, schemas.STAGED, *overrides)


def build_csv_line(
    transaction_id: str, day: date = DAY, amount: int = 10, merchant: str = "acme"
) -> str:
    """Build a synthetic CSV record in ``CSV_HEADER`` column order."""
    return f"{transaction_id},{day},{merchant},card payment,{amount},usd,completed,ACC1,0.10"


def write_landing_file(
    landing_dir: str, day: date, name: str, *lines: str, line_end: str = "\n"
) -> None:
    """Write a CSV file to the landing directory, simulating an upstream delivery."""
    path = Path(landing_dir, day.isoformat(), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def write_edge_case_landing_files(landing_dir: str) -> tuple[Counter, Counter]:
    """Write files with unusual names and paths; return the expected rows and rejected files."""
    reordered = (
        ",".join(line.split(",")[::-1])
        for line in (CSV_HEADER, build_csv_line("2", amount=2))
    )
    write_landing_file(
        landing_dir, DAY, "bank/a.csv", CSV_HEADER, build_csv_line("1", amount=1)
    )
    write_landing_file(landing_dir, DAY, "bank/b.csv", *reordered)
    write_landing_file(
        landing_dir, DAY, "2020-01-01/c.csv", CSV_HEADER, build_csv_line("3", amount=3)
    )
    write_landing_file(landing_dir, DAY, "file_name=large.csv/part-0", CSV_HEADER)
    write_landing_file(
        landing_dir, DAY, "file_name=large.csv/part-1", build_csv_line("4", amount=4)
    )
    write_landing_file(landing_dir, DAY, "file_name=large.csv/part-2")
    write_landing_file(landing_dir, DAY, "_late.csv", CSV_HEADER, build_csv_line("5"))
    write_landing_file(landing_dir, DAY, "no thing.csv")
    write_landing_file(landing_dir, DAY, "_SUCCESS")
    file_names = ["bank/a.csv", "bank/b.csv", "2020-01-01/c.csv", "large.csv"]
    expected_rows = Counter(
        (DAY, name, amount) for amount, name in enumerate(file_names, start=1)
    )
    return expected_rows, Counter(
        [("_late.csv", "hidden_file"), ("no thing.csv", "empty_file")]
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns`` (all columns by default)."""
    return Counter(tuple(row.values()) for row in records(df.select(*(columns or "*"))))


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in row order."""
    return [row[name] for row in records(df.select(name))]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def rows_moved(spark) -> Iterator[Counter]:
    """Count rows ``read`` from files and ``shuffled`` by jobs in the block; populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order: floats to a relative 1e-9, all other values exactly."""

    def sort_key(row):
        values = sorted(row.values(), key=lambda value: isinstance(value, float | None))
        return [
            [value is None for value in row.values()],
            [v for v in values if v is not None],
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_values = {
            k: pytest.approx(v, rel=1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_values


def is_within_binomial_tolerance(count: int, trials: int, p: float) -> bool:
    """Check that ``count`` is within five standard deviations, plus three, of the binomial mean."""
    return abs(count - trials * p) <= 5 * math.sqrt(trials * p * (1 - p)) + 3


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group ``rows`` by ``keys``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def broken(df: DataFrame) -> DataFrame:
    """Inject a task failure that is raised when a non-null ``amount`` is evaluated."""
    error_expr = F.when(
        F.col("amount").isNotNull(), F.raise_error(F.lit("made-up failure"))
    )
    return df.repartition(2).withColumn("amount", error_expr.cast(schemas.MONEY))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that every task fails at the end of its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def find_components_brute_force(nodes, edges) -> list[set]:
    """Find connected components with a naive reference implementation."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


@dataclass(frozen=True)
class DataSet:
    """A directory of input tables."""

    name: str
    folder: str

    def table(self, name: str) -> list[dict]:
        return pq.read_table(get_table_path(self.folder, name)).to_pylist()

    def sql(self, query: str, tables: Iterable[str] = TABLE_SCHEMAS) -> list[dict]:
        """Run ``query`` in DuckDB, with each of ``tables`` registered as a view."""
        connection = duckdb.connect()
        for name in tables:
            path = Path(get_table_path(self.folder, name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def get_external_data_set(name: str) -> DataSet:
    """Return the dataset ``name`` under the ``TEST_DATA_DIR`` directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return DataSet(name, f"{os.environ['TEST_DATA_DIR']}/{name}")
