"""DuckDB reference queries that give the expected output of the batch jobs in tests.

``processed_at`` is omitted wherever a job sets it to the time of the run.
"""

from tallymill.functions.duckdb_sql import (
    COUNT_AND_VOLUME,
    MONTH_START,
    total,
    sum_or_zero,
)
from tallymill.operators.duckdb_sql import DEDUP_BY_KEY, UPSERT_BY_KEY, cleaned
from tallymill.reports.duckdb_sql import (
    CATEGORY_SUMMARY,
    RISK_REPORT,
    TOP_MERCHANTS,
    category_summary_sql,
)
from tallymill.sources.duckdb_sql import LANDED_RECORDS, STAGE_PARQUET_BATCH

_EXCEEDS_BYTE_LIMITS = """
strlen(transaction_id) > 20 OR strlen(status) > 20 OR strlen(account_id) > 20
OR strlen(merchant) > 100 OR strlen(category) > 50 OR strlen(currency) > 5
"""


def _after_daily_loads(batches_sql: str, runs_table: str) -> str:
    """Return SQL for the fact table after loading the batch of each run date in ``runs_table``."""
    return f"""
WITH batches AS ({batches_sql}),
loaded AS (SELECT run_date FROM {runs_table} EXCEPT SELECT run_date FROM batches WHERE {_EXCEEDS_BYTE_LIMITS})
SELECT * FROM fact_transactions f WHERE NOT EXISTS (FROM loaded WHERE run_date = f.date)
UNION ALL BY NAME
SELECT * EXCLUDE (run_date) FROM batches b
WHERE run_date IN (FROM loaded)
  AND NOT EXISTS (FROM loaded l WHERE l.run_date = b.date AND l.run_date > b.run_date)
"""


EXTRACT_JOB = LANDED_RECORDS

CLEAN_JOB = cleaned(DEDUP_BY_KEY)

LOAD_JOB = UPSERT_BY_KEY

REPORT_JOB = f"""
WITH exported(report, subject, transaction_count, total_volume) AS (
    SELECT 'transaction_summary', category, transaction_count, total_volume
    FROM ({CATEGORY_SUMMARY})
    UNION ALL
    SELECT 'merchant_performance', merchant, transaction_count, total_volume FROM ({TOP_MERCHANTS})
    UNION ALL
    SELECT 'risk_flagging', transaction_id, 1, amount FROM ({RISK_REPORT})
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY total_volume DESC, subject) AS line_no,
       subject, transaction_count, total_volume
FROM exported
"""

REPORT_EXPORT = f"""
SELECT report, count(*) AS line_count, sum(transaction_count)::BIGINT AS transaction_count,
       {total("total_volume")} AS total_volume
FROM ({REPORT_JOB}) GROUP BY report
"""

END_TO_END_JOB = f"""
WITH clean AS ({CLEAN_JOB}), merged AS (
    FROM fact_transactions f
    WHERE NOT EXISTS (FROM clean c WHERE c.transaction_id IS NOT DISTINCT FROM f.transaction_id)
    UNION ALL BY NAME
    FROM clean
)
{category_summary_sql("merged")}
"""

_DEDUP_WITHIN_RUN = f"""
FROM ({LANDED_RECORDS})
QUALIFY row_number() OVER (PARTITION BY run_date, transaction_id ORDER BY file_name, line_no) = 1
"""

DAILY_BATCH_JOB = cleaned(_DEDUP_WITHIN_RUN, also="run_date,")

DAILY_LOAD_JOB = _after_daily_loads(STAGE_PARQUET_BATCH, "staged_transactions")

GUARDED_DAILY_LOAD = f"""
WITH runs AS (
    SELECT run_date, count(*) AS staged_rows,
           count(*) FILTER (date IS DISTINCT FROM run_date) AS off_date_rows,
           count(*) FILTER ({_EXCEEDS_BYTE_LIMITS}) AS wide_rows,
           if(off_date_rows + wide_rows = 0, 'loaded', 'rejected') AS outcome
    FROM staged_transactions GROUP BY run_date
), effects AS (
    SELECT *, (
        SELECT count(*) FROM fact_transactions WHERE date = run_date AND outcome = 'loaded'
    ) AS deleted_rows
    FROM runs
)
SELECT *, (SELECT count(*) FROM fact_transactions) + sum(
    if(outcome = 'loaded', staged_rows - deleted_rows, 0)
) OVER (ORDER BY run_date)::BIGINT AS table_rows
FROM effects
"""

DAILY_CHAIN_RESTART = f"""
SELECT date, category, {COUNT_AND_VOLUME},
       count(*) FILTER (is_large_transaction = 1) AS flagged_count
FROM ({_after_daily_loads(DAILY_BATCH_JOB, "raw_csv_lines")}) GROUP BY ALL
"""

FACT_DEDUP_REPAIR = """
FROM fact_transactions
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY processed_at DESC, amount DESC, date, merchant, category, currency, status, account_id,
             fee_amount, net_amount, is_large_transaction, transaction_year, transaction_month,
             transaction_quarter
) = 1
"""

REFLAG_LARGE_TRANSACTIONS = f"""
SELECT {MONTH_START} AS month_start, count(*) AS transaction_count,
       count(*) FILTER (is_large_transaction = 1) AS flagged_before,
       count(*) FILTER (amount >= 25000) AS flagged_after,
       count(*) FILTER (is_large_transaction <> (amount >= 25000)::INT) AS changed_rows,
       {sum_or_zero("amount", "amount >= 25000")} AS flagged_volume
FROM fact_transactions GROUP BY ALL
"""

COMPACT_PROCESSED_RUNS = f"""
SELECT transaction_year, transaction_month, count(DISTINCT run_date) AS run_count,
       count(*) AS transaction_count, count(DISTINCT transaction_id) AS distinct_ids,
       {total("amount")} AS total_volume
FROM staged_transactions GROUP BY ALL
"""

INCREMENTAL_SUMMARY_REFRESH = f"""
SELECT {MONTH_START} AS month_start, category, {COUNT_AND_VOLUME},
       {sum_or_zero("fee_amount")} AS total_fees,
       count(*) FILTER (is_large_transaction = 1) AS flagged_count
FROM ({UPSERT_BY_KEY}) GROUP BY ALL
"""
