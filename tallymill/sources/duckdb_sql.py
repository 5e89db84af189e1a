"""DuckDB SQL reference implementations of the sources and sinks, used in tests."""

from tallymill.functions.duckdb_sql import COUNT_AND_VOLUME, MONTH_START
from tallymill.operators.duckdb_sql import CONFORM_TO_FACT

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_REQUIRED = (
    "['transaction_id', 'date', 'merchant', 'category', 'amount', 'currency', 'status']"
)
_OPTIONAL = "['account_id', 'fee_amount']"


def _fields(line: str) -> str:
    quoted = f"regexp_extract_all({line} || ',', '{_FIELD_PATTERN},', 1)"
    unquoted = f"""[if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN {quoted}]"""
    return f"CASE WHEN regexp_full_match({line}, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN {unquoted} END"


def _text_field_sql(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    null_tokens = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
    return f"CASE WHEN {field} NOT IN {null_tokens} THEN {field} END"


def _money_field_sql(name: str) -> str:
    number_pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    rounded_amount = f"try_cast(round(try_cast({_text_field_sql(name)} AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2))"
    return f"CASE WHEN regexp_full_match({_text_field_sql(name)}, {number_pattern}) THEN {rounded_amount} END"


def _concat_names_sql(names: str) -> str:
    return f"coalesce(array_to_string({names}, ','), '')"


_FILES = rf"""
SELECT *, list_has_all(header, {_REQUIRED}) AS accepted
FROM (
    SELECT *, coalesce({_fields("nullif(first_text, '')")}, []) AS header
    FROM (
        SELECT run_date, file_name, min(line_no) AS first_no,
               regexp_replace(arg_min(line_text, line_no), '^\x{{FEFF}}', '') AS first_text
        FROM raw_csv_lines GROUP BY ALL
    )
)
"""

VALIDATED_LINES = f"""
SELECT *, accepted AND is_data AND coalesce(len(fields) <= len(header), false) AS landed,
       {_money_field_sql("amount")} AS amount
FROM (
    SELECT *, {_fields("line_text")} AS fields, line_no > first_no AND line_text <> '' AS is_data
    FROM raw_csv_lines JOIN ({_FILES}) USING (run_date, file_name)
)
"""

LANDED_RECORDS = f"""
SELECT run_date, file_name, line_no, {_text_field_sql("transaction_id")} AS transaction_id,
       {_text_field_sql("date")} AS date, {_text_field_sql("merchant")} AS merchant, {_text_field_sql("category")} AS category,
       amount, {_text_field_sql("currency")} AS currency, {_text_field_sql("status")} AS status,
       {_text_field_sql("account_id")} AS account_id, {_money_field_sql("fee_amount")} AS fee_amount
FROM ({VALIDATED_LINES}) WHERE landed
"""

VALIDATE_SCHEMA = f"""
SELECT run_date, file_name, accepted AS is_valid,
       {_concat_names_sql(f"[n FOR n IN {_REQUIRED} IF NOT list_contains(header, n)]")} AS missing_required,
       {_concat_names_sql(f"[n FOR n IN {_OPTIONAL} IF NOT list_contains(header, n)]")} AS missing_optional,
       {_concat_names_sql(f"[n FOR n IN header IF NOT list_contains({_REQUIRED} || {_OPTIONAL}, n)]")}
           AS extra_columns,
       data_lines
FROM (
    SELECT run_date, file_name, accepted, header, count(*) FILTER (is_data) AS data_lines
    FROM ({VALIDATED_LINES}) GROUP BY ALL
)
"""

RUN_DATE_SCAN = f"SELECT * EXCLUDE (line_no) FROM ({LANDED_RECORDS})"

CSV_SINK = "SELECT * FROM raw_transactions"

CSV_SCAN = PARTITIONED_PARQUET_SINK = CONFORM_TO_FACT

STAGE_PARQUET_BATCH = (
    "SELECT * EXCLUDE (stage_seq, source_system) FROM staged_transactions"
)

CREATE_FACT_TABLE = "SELECT * FROM fact_transactions"

CLUSTERED_FACT_SINK = f"""
SELECT category, {MONTH_START} AS month_start, {COUNT_AND_VOLUME},
       min(date) AS first_date, max(date) AS last_date
FROM fact_transactions GROUP BY ALL
"""
