"""DuckDB SQL reference implementations of the individual operators, used in tests."""

from tallymill.functions.duckdb_sql import (
    strip_and_lower,
    parse_iso_date,
    normalize_name,
    strip,
)


def cleaned(deduped_sql: str, also: str = "") -> str:
    """Build SQL that cleans ``deduped_sql`` into fact table rows, without ``processed_at``."""
    return f"""
SELECT *, try_cast(amount::DECIMAL(20, 2) - fee_amount AS DECIMAL(18, 2)) AS net_amount,
       (amount >= 50000)::INT AS is_large_transaction, year(date)::INT AS transaction_year,
       month(date)::INT AS transaction_month, quarter(date)::INT AS transaction_quarter
FROM (
    SELECT {also} transaction_id, {parse_iso_date("r.date")} AS date,
           {normalize_name("coalesce(merchant, 'Unknown Merchant')")} AS merchant,
           {normalize_name("coalesce(category, 'Uncategorized')")} AS category,
           amount, upper({strip("currency")}) AS currency, {strip_and_lower("status")} AS status,
           account_id, fee_amount
    FROM ({deduped_sql}) r
)
WHERE amount > 0 AND status = 'completed'
"""


DEDUP_BY_KEY = """
SELECT * FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1
"""

FILTER_POSITIVE_AMOUNTS = "SELECT * FROM raw_transactions WHERE amount > 0"

FILTER_COMPLETED = (
    f"SELECT * FROM raw_transactions WHERE {strip_and_lower('status')} = 'completed'"
)

IMPUTE_DEFAULTS = """
SELECT ingest_seq, coalesce(merchant, 'Unknown Merchant') AS merchant,
       coalesce(category, 'Uncategorized') AS category
FROM raw_transactions
"""

NORMALIZE_NAMES = f"""
SELECT ingest_seq, {normalize_name("merchant")} AS merchant, {normalize_name("category")} AS category
FROM raw_transactions
"""

NORMALIZE_CURRENCY = f"""
SELECT ingest_seq, upper({strip("currency")}) AS currency FROM raw_transactions
"""

NORMALIZE_STATUS = (
    f"SELECT ingest_seq, {strip_and_lower('status')} AS status FROM raw_transactions"
)

PARSE_DATES = (
    f"SELECT ingest_seq, {parse_iso_date('r.date')} AS date FROM raw_transactions r"
)

STANDARDIZE_FORMATS = rf"""
WITH stripped AS (SELECT *, {strip("date")} AS d FROM raw_transactions),
shaped AS (
    SELECT *, CASE
        WHEN regexp_full_match(d, '(?s)\d{{4}}-\d\d-\d\d([ T].*)?') THEN ['yyyy-MM-dd', d]
        WHEN regexp_full_match(d, '\d\d/\d\d/\d{{4}}')
            THEN ['MM/dd/yyyy', concat_ws('-', d[7:10], d[1:2], d[4:5])]
        WHEN regexp_full_match(d, '\d\d\.\d\d\.\d{{4}}')
            THEN ['dd.MM.yyyy', concat_ws('-', d[7:10], d[4:5], d[1:2])]
        WHEN regexp_full_match(d, '\d{{8}}')
            THEN ['yyyyMMdd', concat_ws('-', d[1:4], d[5:6], d[7:8])]
    END AS reading
    FROM stripped
),
parsed AS (SELECT *, {parse_iso_date("reading[2]")} AS real_day FROM shaped)
SELECT ingest_seq, real_day AS date, if(real_day IS NULL, NULL, reading[1]) AS date_layout,
       {normalize_name("merchant")} AS merchant, {normalize_name("category")} AS category,
       upper({strip("currency")}) AS currency, {strip_and_lower("status")} AS status
FROM parsed
"""

NET_AMOUNT = """
SELECT ingest_seq, amount, fee_amount,
       try_cast(amount::DECIMAL(20, 2) - fee_amount AS DECIMAL(18, 2)) AS net_amount
FROM raw_transactions
"""

FLAG_LARGE = """
SELECT ingest_seq, amount, if(amount >= 50000, 1, 0) AS is_large_transaction FROM raw_transactions
"""

CALENDAR_PARTS = f"""
SELECT *, year(date)::INT AS transaction_year, month(date)::INT AS transaction_month,
       quarter(date)::INT AS transaction_quarter
FROM ({PARSE_DATES})
"""

STAMP_PROCESSED_AT = "SELECT ingest_seq, transaction_id FROM raw_transactions"

CONFORM_TO_FACT = (
    "SELECT * EXCLUDE (stage_seq, source_system, run_date) FROM staged_transactions"
)

UPSERT_BY_KEY = f"""
SELECT * FROM fact_transactions f
WHERE NOT EXISTS (
    FROM staged_transactions s WHERE s.transaction_id IS NOT DISTINCT FROM f.transaction_id
)
UNION ALL
{CONFORM_TO_FACT}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY stage_seq DESC) = 1
"""

REPLACE_BY_DATE = f"""
WITH runs AS (SELECT DISTINCT run_date FROM staged_transactions)
SELECT * FROM fact_transactions f WHERE NOT EXISTS (FROM runs WHERE run_date = f.date)
UNION ALL
{CONFORM_TO_FACT} s
WHERE NOT EXISTS (FROM runs r WHERE r.run_date = s.date AND r.run_date > s.run_date)
"""
