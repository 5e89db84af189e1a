"""Small input tables that exercise edge cases. All values are synthetic.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. The data is
skewed: one id and one account each hold a third of the rows. Nullable columns are often null.
"""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill import schemas
from tallymill.sources.tables import TABLE_SCHEMAS, get_table_path

RUN_DATES = [date(2024, 12, 29) + timedelta(days) for days in range(4)]
START = datetime(2024, 12, 28, tzinfo=UTC)

EDGE_CASE_IDS = [
    None,
    None,
    "",
    " TXN7",
    "txn7",
    "TXN7\n",
    "TXN0",
    "TXN" + "9" * 18,
    "TXN" + "1" * 19,
]
MERCHANT_NAMES = [
    "Acme",
    "Acne",
    "Acmee",
    "Cme",
    "Bolt",
    "A",
    "B",
    "O'Neil, Ltd.",
    'Say "Hi"',
    "Éclair 商店",
]
STORED_MERCHANTS = [
    *MERCHANT_NAMES,
    None,
    "",
    "Unknown Merchant",
    "a:b",
    "\U0001f600",
    "～",
    "X\ny\\",
]
DIRTY_MERCHANTS = [" aCME\u00a0", "\tb2b of york\n", "  ", "NA", "торг-é", "é" * 51]
RAW_MERCHANTS = [*STORED_MERCHANTS, *DIRTY_MERCHANTS]
STORED_CATEGORIES = [
    "Card Payment",
    "Card Payment",
    "Ach Payment",
    "Uncategorized",
    "",
    None,
]
RAW_CATEGORIES = [
    *STORED_CATEGORIES,
    " ACH",
    "card\u3000",
    "WIRE TRANSFER",
    "Card  Payment",
    " ",
]
STORED_CURRENCIES = ["USD", "USD", "USD", "EUR", "JPY", "CHF", None]
COMPLETED_SPELLINGS = ["completed", " Completed\u00a0", "COMPLETED"]
RAW_STATUSES = [*COMPLETED_SPELLINGS, "pending", "Pending ", "failed", "", None]
RAW_DATES = [
    *(
        "2024-12-25",
        "2024-12-26",
        "2024-12-29",
        "2025-01-01",
        "2024-02-29",
        "2024-12-30 10:00:00",
    ),
    *(
        "2024-12-30T1",
        "2024-12-30x",
        " 2024-12-30",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "",
    ),
    *(
        "12/30/2024",
        "30/12/2024",
        "30.12.2024",
        "20241230",
        "1500-03-01",
        "9999-12-31",
        None,
    ),
]
AMOUNTS = [
    "0.01",
    "1.00",
    "1.01",
    "5.00",
    "20.00",
    "20.00",
    "25000.00",
    "49999.99",
    "50000.00",
]
RARE_AMOUNTS = ["0.00", "-20.00", "250000.00", "1250000.00"]
FEES = [None, "0.00", "-1.00", "0.01", "0.02", "0.10", "50.00", "250.01"]
AMOUNT_STRINGS = [
    *(
        "12.50",
        "12.50",
        "60000",
        "1.005",
        "-1.005",
        " +7. ",
        ".5",
        "1e3",
        "2.5E-2",
        "0.004",
    ),
    *("1,000", "$5", "1e30", "9" * 17, "NaN", "Infinity", "\t5", "5d", ""),
]


def write_input_tables(folder: Path, empty: bool = False) -> None:
    """Write every input table to ``folder``, each as three Parquet files."""
    rng = Random(20240315)
    tables = {
        "raw_transactions": [_generate_raw_row(rng, 7 * i - 50) for i in range(900)],
        "fact_transactions": _generate_fact_rows(rng),
        "staged_transactions": [_generate_staged_row(rng, 3 * i) for i in range(240)],
        "raw_csv_lines": _generate_csv_lines(rng),
        "risk_reviews": [_generate_review_row(rng, i) for i in range(200)],
        "fx_rates": [_generate_rate_row(rng, i) for i in range(30)],
    }
    tables["staged_transactions"] += [
        row | {"stage_seq": 1000 + i, "run_date": RUN_DATES[3]}
        for i, row in enumerate(tables["fact_transactions"][:40])
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        path = Path(get_table_path(str(folder), name))
        path.mkdir()
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        for part in range(3):
            table = pa.Table.from_pylist([] if empty else rows[part::3], schema)
            pq.write_table(table, path / f"{part}.parquet")


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _generate_transaction_id(rng: Random) -> str | None:
    block_boundary_id = f"TXN{rng.choice([2**20, 2**40]) + rng.randint(-3, 3)}"
    choices = ["TXN00000001", f"TXN{rng.randrange(500):08d}", block_boundary_id]
    return rng.choices([*choices, rng.choice(EDGE_CASE_IDS)], [33, 58, 3, 6])[0]


def _account(rng: Random) -> str | None:
    return rng.choices(
        ["ACC1", f"ACC{rng.randrange(2, 40)}", None, ""], [33, 60, 5, 2]
    )[0]


def _generate_stored_date(rng: Random) -> date:
    base_date = rng.choice(
        [date(2023, 12, 28), date(2024, 2, 27), date(2024, 9, 28), RUN_DATES[0]]
    )
    return base_date + timedelta(rng.randrange(7))


def _generate_raw_row(rng: Random, ingest_seq: int) -> dict:
    arrival_offset = timedelta(
        hours=rng.choice([0, 0, 72, 144]),
        minutes=10 * rng.randrange(12),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return {
        "ingest_seq": ingest_seq,
        "transaction_id": _generate_transaction_id(rng),
        "date": rng.choice(RAW_DATES),
        "merchant": rng.choice(RAW_MERCHANTS),
        "category": rng.choice(RAW_CATEGORIES),
        "amount": _to_decimal(
            rng.choice([*AMOUNTS, *RARE_AMOUNTS, None, *["20.00"] * 8])
        ),
        "currency": rng.choice([*STORED_CURRENCIES, " usd\t", "US$", "dollars", ""]),
        "status": rng.choice(RAW_STATUSES),
        "account_id": _account(rng),
        "fee_amount": _to_decimal(rng.choice(FEES)),
        "source_system": rng.choice(["desk", "desk", "switch", ""]),
        "run_date": rng.choice([*RUN_DATES, date(2025, 2, 3)]),
        "received_at": START + arrival_offset,
    }


def _generate_stored_row(rng: Random) -> dict:
    day = _generate_stored_date(rng) if rng.random() < 0.93 else None
    amount = _to_decimal(rng.choice(AMOUNTS if rng.random() < 0.93 else RARE_AMOUNTS))
    fee = _to_decimal(rng.choice(FEES))
    row = {
        "transaction_id": _generate_transaction_id(rng),
        "date": day,
        "merchant": rng.choice([*STORED_MERCHANTS, *["Acme"] * 8]),
        "category": rng.choice(STORED_CATEGORIES),
        "amount": amount,
        "currency": rng.choice(STORED_CURRENCIES),
        "status": "completed",
        "account_id": _account(rng),
        "fee_amount": fee,
        "net_amount": None if fee is None else amount - fee,
        "is_large_transaction": int(amount >= 50000),
        "transaction_year": day and day.year,
        "transaction_month": day and day.month,
        "transaction_quarter": day and (day.month + 2) // 3,
        "processed_at": START + timedelta(microseconds=rng.randrange(2)),
    }
    defects = [
        {"net_amount": None},
        {"is_large_transaction": 1},
        {"is_large_transaction": 2},
    ]
    defects += [{"transaction_month": None}, {"transaction_year": 1999}]
    return row | (rng.choice(defects) if rng.random() < 0.1 else {})


def _generate_fact_rows(rng: Random) -> list[dict]:
    rows = [_generate_stored_row(rng) for _ in range(700)]
    return rows + rng.choices(rows, k=30) + [rows[0]] * 60


def _generate_staged_row(rng: Random, stage_seq: int) -> dict:
    """Generate a staged row for run 0 (mismatched dates), 1 (valid) or 2 (oversized values)."""
    run_index = rng.randrange(3)
    row = _generate_stored_row(rng) | {
        "stage_seq": stage_seq,
        "run_date": RUN_DATES[run_index],
    }
    if run_index > 0:
        row["date"] = row["run_date"]
    if run_index < 2 and row["transaction_id"]:
        row["transaction_id"] = row["transaction_id"][:20]
    if rng.random() < 0.1:
        row["merchant"] = "é" * (51 if run_index == 2 else 50)
    return row


def _generate_review_row(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "transaction_id": _generate_transaction_id(rng) or "never stored",
        "reviewed_at": START + timedelta(hours=rng.randrange(2)),
        "suspicious": rng.choice([0, 0, 0, 1, None]),
    }


def _generate_rate_row(rng: Random, rate_id: int) -> dict:
    return {
        "rate_id": rate_id,
        "rate_date": date(2024, 2, 28) + timedelta(rng.choice([0, 1, 3, 215])),
        "currency": rng.choice(["EUR", "JPY", "USD"]),
        "usd_rate": _to_decimal(rng.choice([None, "1.005000", "0.006700", "2.000000"])),
    }


def _generate_csv_lines(rng: Random) -> list[dict]:
    payment_columns = schemas.PAYMENT.names
    headers = {
        "plain.csv": ",".join(payment_columns),
        "Marked.csv": "\ufeff"
        + ",".join(f'"{name}"' for name in reversed(payment_columns)),
        "_a b+c%20=é.csv": ",".join(["till", *payment_columns[:7], "amount", ""]),
        "miscased.csv": ",".join(payment_columns)
        .replace("status", "Status")
        .replace("date,", ""),
        "broken.csv": '"' + ",".join(payment_columns),
        "blank.csv": "",
    }
    files = [(day, file_name, 40) for day in RUN_DATES[:2] for file_name in headers]
    files += [(RUN_DATES[2], "plain.csv", 0), (RUN_DATES[2], "blank.csv", 0)]
    rows = []
    for day, file_name, num_records in files:
        columns = headers[file_name].replace('"', "").lstrip("\ufeff").split(",")
        lines = [
            headers[file_name],
            *(_generate_csv_record(rng, columns) for _ in range(num_records)),
        ]
        if (day, file_name) == (RUN_DATES[1], "plain.csv"):
            lines.append(f"WIDE,{day},{'é' * 51},ACH,1,USD,completed")
        rows += [
            {
                "run_date": day,
                "file_name": file_name,
                "line_no": 5 + 3 * i,
                "line_text": line,
            }
            for i, line in enumerate(lines)
        ]
    return rows


def _generate_csv_record(rng: Random, columns: list[str]) -> str:
    """Generate a CSV record with a 20% chance of being truncated or otherwise corrupted."""
    values = _generate_raw_row(rng, 0) | {
        "transaction_id": rng.choice([f"{rng.randrange(60):03d}"] * 9 + ["NULL"]),
        "merchant": rng.choice(
            [*MERCHANT_NAMES, " padded ", "N/A", "None", "back\\", '"', ""]
        ),
        "currency": rng.choice(["usd", " EUR", "nan"]),
    }
    fields = [
        rng.choice(AMOUNT_STRINGS) if "amount" in c else values.get(c, "x")
        for c in columns
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    line = buffer.getvalue()
    corrupt_lines = [
        "",
        " ",
        line[: rng.randrange(len(line))],
        f"{line},",
        f'x"{line}',
        f"{line} ",
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.2 else line
