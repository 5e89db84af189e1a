"""Warehouse integrity checks, load reconciliation and upsert previews."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.money import total, sum_or_zero
from tallymill.operators.calendar import distinct_days
from tallymill.operators.cleaning import calendar_columns, large_flag
from tallymill.operators.dedup import latest_staged, find_duplicate_id_rows
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize

_CONTENT_COLUMNS = [
    name
    for name in schemas.FACT.names
    if name not in ("transaction_id", "processed_at")
]


def preview_upsert(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each staged id as insert, update or unchanged, and compute its volume change."""
    key = "transaction_id"
    updates = materialize(
        latest_staged(staged).select(key, F.struct(*_CONTENT_COLUMNS).alias("new"))
    )
    matches = skew_aware_join(
        fact.select(key, F.struct(*_CONTENT_COLUMNS).alias("old")), updates, [key]
    )
    combined = matches.selectExpr(
        key, "old.amount AS old_amount", "old = new AS same"
    ).unionByName(
        updates.selectExpr(key, "new.amount AS new_amount"), allowMissingColumns=True
    )
    stored_rows = F.count("same")
    change_type = (
        F.when(stored_rows == 0, "insert")
        .when((stored_rows == 1) & F.bool_and("same"), "unchanged")
        .otherwise("update")
    )
    changes = combined.groupBy(key).agg(
        change_type.alias("change_type"),
        stored_rows.alias("stored_rows"),
        sum_or_zero("old_amount").alias("old_amount"),
        F.max("new_amount").alias("new_amount"),
    )
    difference = F.col("new_amount") - F.col("old_amount")
    return changes.withColumn("volume_change", difference.cast(schemas.MONEY_TOTAL))


def reconcile_runs(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Reconcile each run's rows dated on its run date against the warehouse rows for that date."""
    stored = fact.filter(F.col("date").isin(distinct_days(staged))).selectExpr(
        "date AS run_date",
        "transaction_id",
        "amount",
        "false AS in_batch",
        "true AS in_store",
    )
    # Rows for other dates count toward neither side, but ensure their run appears in the result.
    batch = staged.selectExpr(
        "run_date",
        "transaction_id",
        "amount",
        "date <=> run_date AS in_batch",
        "false AS in_store",
    )
    id_stats = (
        batch.unionByName(stored)
        .groupBy("run_date", "transaction_id")
        .agg(
            F.count_if("in_batch").alias("sent"),
            F.count_if("in_store").alias("held"),
            sum_or_zero("amount", F.col("in_batch")).alias("sent_volume"),
            sum_or_zero("amount", F.col("in_store")).alias("held_volume"),
        )
    )

    def count_ids(condition: Column) -> Column:
        return F.count_if(F.col("transaction_id").isNotNull() & condition)

    in_batch = F.col("sent") > 0
    in_warehouse = F.col("held") > 0
    totals_match = F.expr("sent = held AND sent_volume = held_volume")
    return id_stats.groupBy("run_date").agg(
        F.sum("sent").alias("batch_rows"),
        F.sum("held").alias("stored_rows"),
        total("sent_volume").alias("batch_volume"),
        total("held_volume").alias("stored_volume"),
        count_ids(in_batch & ~in_warehouse).alias("new_ids"),
        count_ids(in_warehouse & ~in_batch).alias("lost_ids"),
        count_ids(in_batch & in_warehouse & totals_match).alias("matching_ids"),
        count_ids(in_batch & in_warehouse & ~totals_match).alias("differing_ids"),
    )


def find_integrity_violations(
    fact: DataFrame, threshold: Decimal = rules.LARGE_AMOUNT
) -> DataFrame:
    """Validate each fact row's key, date and derived columns, returning one row per failed check."""
    calendar_exprs = calendar_columns()
    checks = {
        "missing_id": F.col("transaction_id").isNull(),
        "missing_date": F.col("date").isNull(),
        "net_mismatch": ~F.col("net_amount").eqNullSafe(
            F.col("amount") - F.col("fee_amount")
        ),
        "flag_mismatch": ~F.col("is_large_transaction").eqNullSafe(
            large_flag(threshold)
        ),
        "calendar_mismatch": F.array(*calendar_exprs)
        != F.array(*calendar_exprs.values()),
    }
    output_cols = ["transaction_id", "date", "amount", "processed_at"]
    failed_checks = [F.when(cond, name) for name, cond in checks.items()]
    row_violations = (
        fact.filter(F.coalesce(*failed_checks).isNotNull())
        .select(F.explode(F.array(*failed_checks)).alias("check_name"), *output_cols)
        .filter("check_name IS NOT NULL")
    )
    duplicates = find_duplicate_id_rows(fact).select(
        F.lit("repeated_id").alias("check_name"), *output_cols
    )
    return row_violations.unionByName(duplicates)
