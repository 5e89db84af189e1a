"""DuckDB SQL reference implementations of the audits, used by the tests."""

from tallymill.functions.duckdb_sql import (
    strip_and_lower,
    parse_iso_date,
    normalize_name,
    strip,
    sum_or_zero,
)
from tallymill.reports.duckdb_sql import CATEGORY_CALENDAR

_ROWS_WITH_REJECT_REASON = f"""
SELECT *, CASE WHEN ingest_seq > first_of_id THEN 'duplicate' ELSE problem END AS reason
FROM (
    SELECT *, min(ingest_seq) OVER (PARTITION BY transaction_id) AS first_of_id,
           max(ingest_seq) OVER (PARTITION BY transaction_id) AS last_of_id,
           CASE WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount'
                WHEN {strip_and_lower("status")} IS DISTINCT FROM 'completed' THEN 'not_completed'
           END AS problem
    FROM raw_transactions
)
"""

STAGE_AUDIT = f"""
WITH steps(step_no, step) AS (
    VALUES (1, 'read'), (2, 'deduplicate'), (3, 'valid_amount'), (4, 'impute'), (5, 'completed'),
           (6, 'enrich')
), fates AS (
    SELECT *, CASE reason WHEN 'duplicate' THEN 2 WHEN 'invalid_amount' THEN 3
                          WHEN 'not_completed' THEN 5 ELSE 7 END AS dropped_at
    FROM ({_ROWS_WITH_REJECT_REASON})
)
SELECT step_no, step, count(dropped_at) AS rows_in,
       count(*) FILTER (dropped_at = step_no) AS rows_dropped,
       count(*) FILTER (dropped_at > step_no) AS rows_out,
       count(dropped_at) FILTER (
           step_no = 4 AND (merchant IS NULL OR category IS NULL) OR step_no = 6 AND amount >= 50000
       ) AS rows_marked
FROM steps LEFT JOIN fates ON dropped_at >= step_no GROUP BY step_no, step
"""

FEED_QUALITY_BY_RUN = f"""
WITH grid AS (
    SELECT d::DATE AS run_date, source_system
    FROM (SELECT DISTINCT source_system FROM raw_transactions),
         (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS d
          FROM raw_transactions)
)
SELECT run_date, source_system, count(ingest_seq) AS row_count,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (problem = 'invalid_amount') AS invalid_amounts,
       count(ingest_seq) - count(merchant) AS missing_merchants,
       count(ingest_seq) - count(category) AS missing_categories,
       count(ingest_seq) - count({parse_iso_date("date")}) AS bad_dates,
       count(ingest_seq) - count(reason) AS clean_rows
FROM grid LEFT JOIN ({_ROWS_WITH_REJECT_REASON}) USING (run_date, source_system) GROUP BY ALL
"""

DOMAIN_VIOLATIONS = f"""
WITH seen AS (
    SELECT source_system, run_date, unnest(['category', 'currency', 'status']) AS field_name,
           unnest([{strip_and_lower("category")}, {strip_and_lower("currency")}, {strip_and_lower("status")}]) AS bad_value
    FROM raw_transactions
)
SELECT source_system, field_name, bad_value, count(*) AS row_count,
       min(run_date) AS first_run, max(run_date) AS last_run
FROM seen
WHERE CASE field_name
    WHEN 'currency' THEN bad_value NOT IN ('usd', 'eur', 'gbp', 'cad', 'jpy')
    WHEN 'status' THEN bad_value NOT IN ('completed', 'pending', 'failed')
    ELSE bad_value NOT IN ('wire transfer', 'ach payment', 'card payment', 'international',
                           'internal transfer', 'check payment')
END
GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT source_system, lag_days, count(*) AS row_count,
       {sum_or_zero("amount", "amount > 0")} AS total_volume,
       max(share_so_far) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source_system ORDER BY lag_days) AS share_so_far
    FROM (SELECT *, (run_date - {parse_iso_date("date")})::INT AS lag_days FROM raw_transactions)
    WHERE lag_days IS NOT NULL
)
GROUP BY ALL
"""

REJECTED_ROWS = f"""
SELECT ingest_seq, transaction_id, source_system, run_date, amount, status, reason,
       CASE reason WHEN 'duplicate' THEN first_of_id END AS first_seq
FROM ({_ROWS_WITH_REJECT_REASON}) WHERE reason IS NOT NULL
"""

_COMPARED_COLUMNS = (
    "date merchant category amount currency status account_id fee_amount".split()
)
_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
SELECT transaction_id, count(*) AS copy_count,
       count(DISTINCT struct_pack({", ".join(_COMPARED_COLUMNS)})) AS version_count,
       concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_fields,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

MISSED_COMPLETIONS = f"""
WITH judged AS ({_ROWS_WITH_REJECT_REASON})
SELECT a.transaction_id, a.ingest_seq AS first_seq, z.ingest_seq AS last_seq,
       a.problem AS first_problem, z.amount, z.account_id, z.run_date
FROM judged a JOIN judged z ON z.ingest_seq = a.last_of_id
WHERE a.ingest_seq = a.first_of_id AND a.transaction_id IS NOT NULL
  AND a.problem IS NOT NULL AND z.problem IS NULL
"""

STATUS_HISTORY = f"""
WITH records AS (
    SELECT * REPLACE ({strip_and_lower("status")} AS status)
    FROM raw_transactions WHERE transaction_id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
              OR amount IS DISTINCT FROM lag(amount) OVER w AS is_new
    FROM records WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at, ingest_seq)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (
        PARTITION BY transaction_id ORDER BY received_at, ingest_seq
    )::INT AS version_no
    FROM marked
)
SELECT transaction_id, version_no, status, amount, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY transaction_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS row_count
FROM numbered GROUP BY transaction_id, version_no, status, amount
"""

COLUMN_PROFILE = f"""
WITH widths(column_name, width) AS (
    VALUES ('transaction_id', 20), ('date', NULL), ('merchant', 100), ('category', 50),
           ('amount', NULL), ('currency', 5), ('status', 20), ('account_id', 20),
           ('fee_amount', NULL)
), cells AS (
    SELECT unnest({["transaction_id", *_COMPARED_COLUMNS]}) AS column_name,
           unnest([transaction_id, {", ".join(f"{name}::VARCHAR" for name in _COMPARED_COLUMNS)}]) AS v
    FROM raw_transactions
), counts AS (SELECT column_name, v, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER ({strip("v")} = ''), 0)::BIGINT AS blank_count,
       count(v) AS distinct_count, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       max(n) FILTER (v IS NOT NULL) AS top_count, max(strlen(v))::INT AS max_bytes,
       coalesce(sum(n) FILTER (strlen(v) > width), 0)::BIGINT AS too_wide_count
FROM widths LEFT JOIN counts USING (column_name) GROUP BY column_name
"""

NAME_RULE_DIFFERENCES = f"""
WITH counts AS (
    SELECT 'merchant' AS field_name, merchant AS raw_value, count(*) AS row_count
    FROM raw_transactions GROUP BY ALL
    UNION ALL
    SELECT 'category', category, count(*) FROM raw_transactions GROUP BY ALL
)
FROM (
    SELECT field_name, raw_value, {normalize_name("raw_value")} AS local_value,
           array_to_string(
               [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(raw_value, ' '), ' ')], ' '
           ) AS cluster_value, row_count
    FROM counts
)
WHERE local_value <> cluster_value
"""

CLASSIFY_CATEGORIES = f"""
WITH known(spelling, meaning, kind) AS (
    VALUES ('wire transfer', 'Wire Transfer', 'listed'), ('ach payment', 'ACH Payment', 'listed'),
           ('card payment', 'Card Payment', 'listed'), ('international', 'International', 'listed'),
           ('internal transfer', 'Internal Transfer', 'listed'),
           ('check payment', 'Check Payment', 'listed'), ('ach', 'ACH Payment', 'alias'),
           ('card', 'Card Payment', 'alias'), ('', 'Uncategorized', 'missing')
)
SELECT ingest_seq, transaction_id, coalesce(meaning, 'Uncategorized') AS business_category,
       coalesce(kind, 'unlisted') AS match_kind
FROM raw_transactions LEFT JOIN known ON spelling = coalesce({strip_and_lower("category")}, '')
"""

ID_SEQUENCE_GAPS = """
SELECT n + 1 AS gap_start, next_n - 1 AS gap_end, next_n - n - 1 AS missing_count
FROM (
    SELECT transaction_id[4:]::BIGINT AS n, lead(n) OVER (ORDER BY n) AS next_n
    FROM raw_transactions WHERE regexp_full_match(transaction_id, 'TXN[0-9]{1,18}')
)
WHERE next_n > n + 1
"""

DAILY_COUNT_ANOMALIES = f"""
WITH counts AS (
    SELECT c.category, c.date, count(f.date) AS transaction_count
    FROM ({CATEGORY_CALENDAR}) c
    LEFT JOIN fact_transactions f ON f.category IS NOT DISTINCT FROM c.category AND f.date = c.date
    GROUP BY ALL
)
SELECT *, abs(transaction_count - usual_count) > 5 * greatest(spread, 1) AS is_anomaly
FROM (
    SELECT *, median(transaction_count::DOUBLE) OVER w AS usual_count,
           mad(transaction_count::DOUBLE) OVER w AS spread
    FROM counts WINDOW w AS (PARTITION BY category, dayofweek(date))
)
"""

_CONTENT_COLUMNS = """
date merchant category amount currency status account_id fee_amount net_amount
is_large_transaction transaction_year transaction_month transaction_quarter
""".split()

UPSERT_CHANGE_FEED = f"""
WITH latest AS (
    FROM staged_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY stage_seq DESC) = 1
)
SELECT s.transaction_id,
       CASE WHEN count(f.amount) = 0 THEN 'insert'
            WHEN count(f.amount) = 1 AND bool_and(
                {" AND ".join(f"s.{name} IS NOT DISTINCT FROM f.{name}" for name in _CONTENT_COLUMNS)}
            ) THEN 'unchanged'
            ELSE 'update' END AS change_type,
       count(f.amount) AS stored_rows, {sum_or_zero("f.amount")} AS old_amount,
       s.amount AS new_amount, (s.amount - old_amount)::DECIMAL(28, 2) AS volume_change
FROM latest s
LEFT JOIN fact_transactions f ON f.transaction_id IS NOT DISTINCT FROM s.transaction_id
GROUP BY s.transaction_id, s.amount
"""

LOAD_RECONCILIATION = f"""
WITH sent AS (
    SELECT date, transaction_id, count(*) AS n, sum(amount) AS v
    FROM staged_transactions WHERE date = run_date GROUP BY ALL
), held AS (
    SELECT date, transaction_id, count(*) AS m, sum(amount) AS w FROM fact_transactions GROUP BY ALL
), ids AS (FROM sent FULL JOIN held USING (date, transaction_id))
SELECT run_date, coalesce(sum(n), 0)::BIGINT AS batch_rows,
       coalesce(sum(m), 0)::BIGINT AS stored_rows,
       {sum_or_zero("v")} AS batch_volume, {sum_or_zero("w")} AS stored_volume,
       count(transaction_id) FILTER (m IS NULL) AS new_ids,
       count(transaction_id) FILTER (n IS NULL) AS lost_ids,
       count(transaction_id) FILTER (n = m AND v = w) AS matching_ids,
       count(transaction_id) FILTER (n <> m OR v <> w) AS differing_ids
FROM (SELECT DISTINCT run_date FROM staged_transactions) LEFT JOIN ids ON date = run_date
GROUP BY run_date
"""

FACT_INTEGRITY_CHECK = """
FROM (
    SELECT unnest([
        if(transaction_id IS NULL, 'missing_id', NULL),
        if(copies > 1, 'repeated_id', NULL),
        if(date IS NULL, 'missing_date', NULL),
        if(net_amount IS DISTINCT FROM amount::DECIMAL(20, 2) - fee_amount, 'net_mismatch', NULL),
        if(is_large_transaction <> (amount >= 50000)::INT, 'flag_mismatch', NULL),
        if(transaction_year IS DISTINCT FROM year(date)
           OR transaction_month IS DISTINCT FROM month(date)
           OR transaction_quarter IS DISTINCT FROM quarter(date), 'calendar_mismatch', NULL)
    ]) AS check_name, transaction_id, date, amount, processed_at
    FROM (
        SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS copies
        FROM fact_transactions
    )
)
WHERE check_name IS NOT NULL
"""
