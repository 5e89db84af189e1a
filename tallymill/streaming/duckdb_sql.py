"""DuckDB reference queries used in tests to verify the final results of the streaming jobs."""

from tallymill.functions.duckdb_sql import strip_and_lower, sum_or_zero
from tallymill.operators.duckdb_sql import DEDUP_BY_KEY, UPSERT_BY_KEY, cleaned
from tallymill.reports.duckdb_sql import merchant_summary_sql
from tallymill.sources.duckdb_sql import VALIDATED_LINES

STREAM_FILE_INGEST = f"""
SELECT run_date, file_name, accepted, count(*) FILTER (landed) AS landed_rows,
       count(*) FILTER (accepted AND is_data AND NOT landed) AS quarantined_lines,
       {sum_or_zero("amount", "landed")} AS landed_amount
FROM ({VALIDATED_LINES}) GROUP BY run_date, file_name, accepted
"""

STREAM_UPSERT = UPSERT_BY_KEY

STREAM_CLEAN = cleaned(DEDUP_BY_KEY)

STREAM_DAILY_SUMMARY = f"""
SELECT date, category, count(*) FILTER (run_date - date <= 3) AS transaction_count,
       {sum_or_zero("amount", "run_date - date <= 3")} AS total_volume,
       count(*) FILTER (run_date - date > 3) AS late_count,
       {sum_or_zero("amount", "run_date - date > 3")} AS late_volume
FROM ({cleaned(DEDUP_BY_KEY, also="run_date,")}) WHERE date IS NOT NULL GROUP BY date, category
"""

STREAM_TOP_MERCHANTS = merchant_summary_sql(f"({STREAM_CLEAN})") + "LIMIT 10"

STREAM_LARGE_ALERTS = """
SELECT ingest_seq, transaction_id, account_id, amount, received_at,
       (SELECT count(*) FROM fact_transactions f
        WHERE f.account_id = r.account_id AND is_large_transaction = 1) AS stored_flagged_count,
       (SELECT max(f.amount) FROM fact_transactions f
        WHERE f.account_id = r.account_id) AS stored_max_amount
FROM raw_transactions r WHERE amount >= 50000
QUALIFY transaction_id IS NULL
     OR row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1
"""

STREAM_ACCOUNT_BURSTS = f"""
WITH paused AS (
    SELECT *, epoch_us(received_at) - epoch_us(
        lag(received_at) OVER (PARTITION BY account_id ORDER BY received_at)
    ) > 600000000 AS is_new
    FROM raw_transactions WHERE account_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY account_id ORDER BY received_at) AS burst
    FROM paused
)
SELECT account_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS row_count, {sum_or_zero("amount", "amount > 0")} AS total_volume
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 5
"""

STREAM_SETTLEMENT_MATCH = f"""
WITH records AS (
    SELECT ingest_seq, transaction_id, received_at, epoch_us(received_at) AS micros,
           {strip_and_lower("status")} AS state
    FROM raw_transactions WHERE transaction_id IS NOT NULL
)
SELECT p.ingest_seq AS pending_seq, p.transaction_id, p.received_at AS pending_at,
       coalesce(o.state, 'unsettled') AS outcome, o.ingest_seq AS outcome_seq,
       (o.micros - p.micros) // 1000000 AS wait_seconds
FROM (FROM records WHERE state = 'pending') p
LEFT JOIN (FROM records WHERE state IN ('completed', 'failed')) o
  ON o.transaction_id = p.transaction_id
 AND o.micros BETWEEN p.micros AND p.micros + 72 * 3600000000
QUALIFY row_number() OVER (PARTITION BY p.ingest_seq ORDER BY o.micros, o.ingest_seq) = 1
"""

STREAM_FEED_HEALTH = f"""
SELECT source_system,
       to_timestamp((epoch_us(received_at) // 1800000000 - back) * 1800) AS period_start,
       count(*) AS row_count, count(*) FILTER ({strip_and_lower("status")} = 'failed') AS failed_count,
       count(*) FILTER (coalesce(amount, 0) <= 0) AS invalid_amounts,
       count(*) - count(merchant) AS missing_merchants
FROM (SELECT *, unnest([0, 1]) AS back FROM raw_transactions) GROUP BY ALL
"""
