"""DuckDB SQL reference implementations of the alerts and the audit sample, used by the tests."""

from tallymill.functions.duckdb_sql import total, sum_or_zero

SPLIT_PAYMENT_ALERTS = f"""
WITH payments AS (
    SELECT DISTINCT transaction_id, account_id, currency, date, amount
    FROM fact_transactions WHERE amount < 50000
)
SELECT d.account_id, d.currency, d.date, min(p.date) AS first_date, count(*) AS payment_count,
       {total("p.amount")} AS total_volume
FROM (SELECT DISTINCT account_id, currency, date FROM payments) d
JOIN payments p ON p.account_id = d.account_id AND p.currency = d.currency
               AND p.date BETWEEN d.date - 2 AND d.date
GROUP BY ALL HAVING sum(p.amount) >= 50000
"""

ACCOUNT_AMOUNT_OUTLIERS = """
SELECT *, (amount - history_mean) / nullif(history_sd, 0) AS z_score
FROM (
    SELECT transaction_id, account_id, date, amount, count(*) OVER earlier AS history_count,
           avg(amount) OVER earlier AS history_mean, stddev_samp(amount) OVER earlier AS history_sd
    FROM fact_transactions WHERE account_id IS NOT NULL AND date IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY account_id ORDER BY date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY min(amount) OVER earlier < max(amount) OVER earlier
)
WHERE history_count >= 10 AND z_score > 3
"""

DOUBLE_CHARGES = """
WITH charges AS (
    SELECT *, date - dense_rank() OVER (
        PARTITION BY account_id, merchant, currency, amount ORDER BY date
    )::INT AS run
    FROM fact_transactions
    WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND account_id IS NOT NULL
      AND currency IS NOT NULL AND merchant <> 'Unknown Merchant'
)
SELECT account_id, merchant, currency, amount, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT transaction_id) AS charge_count, min(transaction_id) AS first_id,
       (amount::DECIMAL(28, 2) * (charge_count - 1))::DECIMAL(28, 2) AS excess_amount
FROM charges GROUP BY account_id, merchant, currency, amount, run HAVING charge_count > 1
"""

DORMANT_ACCOUNT_ALERTS = f"""
SELECT account_id, date, previous_date, (date - previous_date)::INT AS silent_days,
       count(*) AS flagged_count, {total("amount")} AS flagged_volume
FROM (
    SELECT *, (
        SELECT max(date) FROM fact_transactions e
        WHERE e.account_id = f.account_id AND e.date < f.date
    ) AS previous_date
    FROM fact_transactions f WHERE is_large_transaction = 1
)
WHERE date - previous_date >= 90 GROUP BY ALL
"""

FEE_EXCEPTIONS = f"""
SELECT merchant, currency, count(*) AS transaction_count,
       count(*) - count(fee_amount) AS missing_count,
       count(*) FILTER (shortfall > 0) AS under_count, count(*) FILTER (excess > 0) AS over_count,
       {sum_or_zero("shortfall", "shortfall > 0")} AS undercharged,
       {sum_or_zero("excess", "excess > 0")} AS overcharged
FROM (
    SELECT *, round(amount::DECIMAL(28, 2) * 0.001, 2) - fee_amount AS shortfall,
           fee_amount - round(amount::DECIMAL(28, 2) * 0.005, 2) AS excess
    FROM fact_transactions WHERE amount > 0
)
GROUP BY merchant, currency HAVING missing_count + under_count + over_count > 0
"""

MONETARY_UNIT_SAMPLE = """
SELECT *, (((cumulative_amount * 100)::HUGEINT + 25000000) // 50000000
           - (((cumulative_amount - amount) * 100)::HUGEINT + 25000000) // 50000000)::BIGINT
          AS hit_count
FROM (
    SELECT sum(amount) OVER (
               ORDER BY date NULLS LAST, transaction_id NULLS LAST, amount ROWS UNBOUNDED PRECEDING
           )::DECIMAL(28, 2) AS cumulative_amount, transaction_id, date, amount
    FROM fact_transactions WHERE amount > 0
)
WHERE hit_count > 0
"""
