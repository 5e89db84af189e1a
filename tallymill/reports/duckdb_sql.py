"""DuckDB SQL reference implementations of the reports, used by the tests."""

from tallymill.functions.duckdb_sql import (
    COUNT_AND_VOLUME,
    MONTH_START,
    strip_and_lower,
    divide_half_up,
    normalize_name,
    total,
    sum_or_zero,
)

_MEAN_AND_FEES = f"""
{divide_half_up("sum(amount)", "count(*)")} AS avg_transaction, {total("fee_amount")} AS total_fees
"""


def category_summary_sql(relation: str) -> str:
    """Return the category summary SQL for a table name or parenthesized subquery."""
    return f"""
SELECT category, {COUNT_AND_VOLUME}, {_MEAN_AND_FEES}, {total("net_amount")} AS net_volume,
       {divide_half_up("100 * sum(amount)", "sum(sum(amount)) OVER ()", 9)} AS volume_pct
FROM {relation} GROUP BY category ORDER BY total_volume DESC, category
"""


def merchant_summary_sql(relation: str) -> str:
    """Return the merchant summary SQL for a table name or parenthesized subquery.

    Results are ordered by volume descending.
    """
    return f"""
SELECT merchant, {COUNT_AND_VOLUME}, {_MEAN_AND_FEES}
FROM {relation} WHERE merchant <> 'Unknown Merchant'
GROUP BY merchant ORDER BY total_volume DESC, merchant
"""


CATEGORY_SUMMARY = category_summary_sql("fact_transactions")

VOLUME_SHARE = f"SELECT category, total_volume, volume_pct FROM ({CATEGORY_SUMMARY})"

MERCHANT_SUMMARY = merchant_summary_sql("fact_transactions")

TOP_MERCHANTS = f"{MERCHANT_SUMMARY} LIMIT 10"

RISK_REPORT = """
SELECT transaction_id, date, merchant, category, amount, currency, account_id
FROM fact_transactions WHERE is_large_transaction = 1 ORDER BY amount DESC, transaction_id
"""

EXECUTIVE_SUMMARY = f"""
WITH leader AS ({MERCHANT_SUMMARY} LIMIT 1)
SELECT count(*) AS transaction_count, {sum_or_zero("amount")} AS total_volume,
       coalesce({divide_half_up("sum(amount)", "count(*)")}, 0) AS avg_transaction,
       count(*) FILTER (is_large_transaction = 1) AS flagged_count,
       (SELECT merchant FROM leader) AS top_merchant,
       (SELECT total_volume FROM leader) AS top_merchant_volume
FROM fact_transactions
"""

FACT_ROW_COUNT = "SELECT count(*) AS row_count FROM fact_transactions"

DAILY_CATEGORY_SUMMARY = f"""
SELECT date, category, {COUNT_AND_VOLUME}, {_MEAN_AND_FEES}, {total("net_amount")} AS net_volume,
       {divide_half_up("100 * sum(amount)", "sum(sum(amount)) OVER (PARTITION BY date)", 9)} AS volume_pct
FROM fact_transactions GROUP BY date, category
"""

PERIOD_ROLLUP = f"""
WITH labelled AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level,
           unnest([strftime(date, '%Y-%m'), strftime(date, '%Y-Q') || quarter(date),
                   strftime(date, '%Y'), 'all']) AS period_label
    FROM fact_transactions WHERE date IS NOT NULL
)
SELECT period_level, period_label, grouping(category) = 1 AS all_categories, category,
       {COUNT_AND_VOLUME}, {sum_or_zero("fee_amount")} AS total_fees,
       count(*) FILTER (is_large_transaction = 1) AS flagged_count
FROM labelled GROUP BY period_level, period_label, ROLLUP (category)
"""

CATEGORY_CALENDAR = """
SELECT category, d::DATE AS date
FROM (SELECT DISTINCT category FROM fact_transactions WHERE date IS NOT NULL),
     (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d
      FROM fact_transactions)
"""

ROLLING_CATEGORY_VOLUME = f"""
WITH daily AS (SELECT category, date, sum(amount) AS v FROM fact_transactions GROUP BY ALL)
SELECT c.category, c.date, {sum_or_zero("v", "f.date = c.date")} AS day_volume,
       {sum_or_zero("v", "c.date - f.date < 7")} AS volume_7d,
       {sum_or_zero("v", "c.date - f.date < 30")} AS volume_30d,
       {sum_or_zero("v", "year(f.date) = year(c.date)")} AS volume_ytd
FROM ({CATEGORY_CALENDAR}) c
LEFT JOIN daily f ON f.category IS NOT DISTINCT FROM c.category AND f.date <= c.date
GROUP BY c.category, c.date
"""

_MERCHANT_MONTHS = f"""
SELECT *, {MONTH_START} AS month_start FROM fact_transactions
WHERE date IS NOT NULL AND merchant <> 'Unknown Merchant'
"""

MONTHLY_GROWTH = f"""
WITH m AS (
    SELECT merchant, month_start, {total("amount")} AS v FROM ({_MERCHANT_MONTHS}) GROUP BY ALL
)
SELECT m.merchant, m.month_start, m.v AS total_volume,
       p.v AS prior_month_volume, y.v AS prior_year_volume,
       (m.v - p.v)::DOUBLE / nullif(p.v, 0) AS month_growth,
       (m.v - y.v)::DOUBLE / nullif(y.v, 0) AS year_growth
FROM m
LEFT JOIN m p ON p.merchant = m.merchant AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN m y ON y.merchant = m.merchant AND y.month_start = m.month_start - INTERVAL 1 YEAR
"""

MONTHLY_TOP_MERCHANTS = f"""
WITH ranked AS (
    SELECT month_start, category, row_number() OVER (
               PARTITION BY month_start, category ORDER BY sum(amount) DESC, merchant
           )::INT AS place, merchant, {COUNT_AND_VOLUME}
    FROM ({_MERCHANT_MONTHS}) GROUP BY month_start, category, merchant
)
SELECT r.*, p.place AS prior_place
FROM ranked r LEFT JOIN ranked p
  ON p.merchant = r.merchant AND p.category IS NOT DISTINCT FROM r.category
 AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.place <= 10
"""

MERCHANT_CONCENTRATION = f"""
SELECT merchant, row_number() OVER standing AS place, total_volume,
       total_volume::DOUBLE / nullif(sum(total_volume) OVER (), 0) AS volume_share,
       (sum(total_volume) OVER standing)::DOUBLE / nullif(sum(total_volume) OVER (), 0)
           AS cumulative_share
FROM ({MERCHANT_SUMMARY}) WINDOW standing AS (ORDER BY total_volume DESC, merchant)
"""

MERCHANT_STATUS_RATES = f"""
WITH latest AS (
    SELECT {normalize_name("coalesce(merchant, 'Unknown Merchant')")} AS merchant,
           coalesce({strip_and_lower("status")}, '') AS state, amount
    FROM raw_transactions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq DESC) = 1
)
SELECT merchant, count(*) FILTER (state = 'completed') AS completed_count,
       count(*) FILTER (state = 'pending') AS pending_count,
       count(*) FILTER (state = 'failed') AS failed_count,
       count(*) FILTER (state NOT IN ('completed', 'pending', 'failed')) AS other_count,
       {sum_or_zero("amount", "state = 'failed' AND amount > 0")} AS failed_volume,
       failed_count / nullif(failed_count + completed_count, 0) AS failure_rate
FROM latest GROUP BY merchant
"""

CURRENCY_MIX = f"""
SELECT {MONTH_START} AS month_start, category, count(*) AS transaction_count,
       {sum_or_zero("amount", "currency = 'USD'")} AS usd_volume,
       {sum_or_zero("amount", "currency = 'EUR'")} AS eur_volume,
       {sum_or_zero("amount", "currency = 'GBP'")} AS gbp_volume,
       {sum_or_zero("amount", "currency = 'CAD'")} AS cad_volume,
       {sum_or_zero("amount", "currency = 'JPY'")} AS jpy_volume,
       count(*) - count(*) FILTER (currency IN ('USD', 'EUR', 'GBP', 'CAD', 'JPY')) AS other_count
FROM fact_transactions GROUP BY ALL
"""

USD_CATEGORY_SUMMARY = f"""
WITH converted AS (
    SELECT category, round(amount::DECIMAL(30, 2) * if(currency = 'USD', 1, (
        SELECT usd_rate FROM fx_rates r
        WHERE r.currency = f.currency AND r.rate_date <= f.date AND usd_rate IS NOT NULL
        ORDER BY rate_date DESC, rate_id DESC LIMIT 1
    )), 2) AS usd
    FROM fact_transactions f
)
SELECT category, count(*) AS transaction_count, count(*) - count(usd) AS unconverted_count,
       {sum_or_zero("usd")} AS usd_volume, count(*) FILTER (usd >= 50000) AS large_usd_count
FROM converted GROUP BY category
"""

ACCOUNT_STATEMENT = """
SELECT account_id, date, transaction_id, amount, fee_amount, count(*) OVER so_far AS running_count,
       (sum(amount) OVER so_far)::DECIMAL(28, 2) AS running_volume,
       (sum(coalesce(fee_amount, 0)) OVER so_far)::DECIMAL(28, 2) AS running_fees
FROM fact_transactions WHERE account_id IS NOT NULL AND date IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id ORDER BY date, transaction_id NULLS LAST)
"""

AMOUNT_PERCENTILES = """
SELECT category, currency, n AS transaction_count,
       amounts[ceil(0.5 * n)::BIGINT] AS p50, amounts[ceil(0.9 * n)::BIGINT] AS p90,
       amounts[ceil(0.99 * n)::BIGINT] AS p99, amounts[ceil(0.999 * n)::BIGINT] AS p999, large_share
FROM (
    SELECT category, currency, count(*) AS n, list(amount ORDER BY amount) AS amounts,
           avg((amount >= 50000)::INT) AS large_share
    FROM fact_transactions GROUP BY ALL
)
"""
