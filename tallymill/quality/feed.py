"""Data-quality metrics for the raw feed and the cleaning steps."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.dates import parse_iso_date
from tallymill.functions.money import fraction, sum_or_zero
from tallymill.functions.predicates import has_valid_amount, is_loadable
from tallymill.functions.text import strip_and_lower
from tallymill.operators.calendar import fill_missing_days
from tallymill.operators.cleaning import step_conditions
from tallymill.operators.dedup import first_per_key

_ALLOWED_VALUES = {
    "category": rules.CATEGORIES,
    "currency": rules.CURRENCIES,
    "status": rules.STATUSES,
}


def audit_cleaning_steps(
    raw: DataFrame, threshold: Decimal = rules.LARGE_AMOUNT
) -> DataFrame:
    """Count the input, dropped, output and marked rows for each cleaning step.

    Only ids and a few booleans are shuffled.
    """
    conditions = step_conditions(threshold)
    id_stats = raw.groupBy("transaction_id").agg(
        F.count("*").alias("read"),
        *(
            F.min_by(cond, "ingest_seq").cast("long").alias(name)
            for name, cond in conditions.items()
        ),
    )
    counts = id_stats.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("read", *conditions))
    )
    steps = counts.selectExpr("""stack(6,
            1, 'read',         read,      read,      0L,
            2, 'deduplicate',  read,      `unique`,  0L,
            3, 'valid_amount', `unique`,  valid,     0L,
            4, 'impute',       valid,     valid,     imputed,
            5, 'completed',    valid,     completed, 0L,
            6, 'enrich',       completed, completed, flagged
        ) AS (step_no, step, rows_in, rows_out, rows_marked)""")
    rows_dropped = (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped")
    return steps.select(
        "step_no", "step", "rows_in", rows_dropped, "rows_out", "rows_marked"
    )


def compute_daily_quality_metrics(raw: DataFrame) -> DataFrame:
    """Count rows and defects per source system and run date, filling missing days with zeros.

    The duplicate count is the row count minus first occurrences, which avoids a join on id.
    """
    run_keys = ["run_date", "source_system"]
    defects = {
        "invalid_amounts": ~has_valid_amount(),
        "missing_merchants": F.col("merchant").isNull(),
        "missing_categories": F.col("category").isNull(),
        "bad_dates": parse_iso_date("date").isNull(),
    }
    raw_counts = raw.groupBy(*run_keys).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(cond).alias(name) for name, cond in defects.items()),
    )
    deduped_counts = (
        first_per_key(raw.withColumn("loadable", is_loadable()))
        .groupBy(*run_keys)
        .agg(
            F.count("*").alias("first_copies"),
            F.count_if("loadable").alias("clean_rows"),
        )
    )
    metrics = raw_counts.join(deduped_counts, run_keys, "left").fillna(0)
    duplicate_count = (F.col("row_count") - F.col("first_copies")).alias(
        "duplicate_rows"
    )
    daily = metrics.select(
        *run_keys, "row_count", duplicate_count, *defects, "clean_rows"
    )
    return fill_missing_days(daily, ["source_system"], "run_date").select(
        *daily.columns
    )


def find_domain_violations(raw: DataFrame) -> DataFrame:
    """Return disallowed categories, currencies and statuses per source system, ignoring nulls."""
    combinations = raw.groupBy("source_system", *_ALLOWED_VALUES).agg(
        F.count("*").alias("rows"),
        F.min("run_date").alias("first"),
        F.max("run_date").alias("last"),
    )
    invalid_values = {
        name: F.when(
            ~strip_and_lower(name).isin([value.lower() for value in allowed]),
            strip_and_lower(name),
        )
        for name, allowed in _ALLOWED_VALUES.items()
    }
    return (
        combinations.withColumns(invalid_values)
        .unpivot(
            ["source_system", "rows", "first", "last"],
            [*_ALLOWED_VALUES],
            "field_name",
            "bad_value",
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("source_system", "field_name", "bad_value")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_run"),
            F.max("last").alias("last_run"),
        )
    )


def profile_arrival_lag(raw: DataFrame) -> DataFrame:
    """Profile the days from business date to run date per source system, with cumulative shares."""
    lags = (
        raw.groupBy(
            "source_system",
            F.datediff("run_date", parse_iso_date("date")).alias("lag_days"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("amount", has_valid_amount()).alias("total_volume"),
        )
        .filter("lag_days IS NOT NULL")
    )
    source_window = Window.partitionBy("source_system")
    running_count = F.sum("row_count").over(source_window.orderBy("lag_days"))
    return lags.withColumn(
        "cumulative_share",
        fraction(running_count, F.sum("row_count").over(source_window)),
    )
