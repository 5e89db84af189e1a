"""Audits of duplicate transaction ids and the records lost to keep-first deduplication."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.predicates import has_status, has_valid_amount, has_values
from tallymill.operators.dedup import find_duplicate_id_rows
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.skew import find_crowded
from tallymill.runtime.scratch import materialize

_COMPARED_COLUMNS = [name for name in schemas.PAYMENT.names if name != "transaction_id"]


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the full raw rows cleaning drops, with ``reason`` and ``first_seq`` for duplicates."""
    id_stats = raw.groupBy("transaction_id").agg(
        F.min("ingest_seq").alias("first_seq"), F.count("*").alias("copies")
    )
    duplicate_ids = materialize(id_stats.filter("copies > 1").drop("copies"))
    is_duplicate = F.col("ingest_seq") > F.col("first_seq")
    return (
        skew_aware_join(raw, duplicate_ids, ["transaction_id"], "left")
        .select(
            *raw.columns,
            F.when(is_duplicate, "duplicate")
            .otherwise(_validation_failure_reason())
            .alias("reason"),
            F.when(is_duplicate, F.col("first_seq")).alias("first_seq"),
        )
        .filter(has_values("reason"))
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and differing fields for each duplicate id.

    Duplicate rows are shuffled once, by id. Each aggregation gets its own shuffle only when a task
    would otherwise hold too much data: if an id is skewed, or at least half the rows are duplicates.
    """
    group_keys = ["transaction_id"]
    id_aggs = []
    observation = Observation()
    is_skewed = find_crowded(raw.filter(has_values(*group_keys)), group_keys)
    duplicates = find_duplicate_id_rows(raw, lambda: is_skewed, observation)
    # Spark partitions a null-safe join by these keys, so grouping by them reuses the join's shuffle.
    null_safe_keys = {
        "_id": F.coalesce("transaction_id", F.lit("")),
        "_no_id": F.isnull("transaction_id"),
    }
    if is_skewed is None and observation.get["minority"]:
        duplicates = duplicates.withColumns(null_safe_keys).repartition(*null_safe_keys)
        # A string aggregate on the id avoids hash aggregation, so both groupings share one sort.
        group_keys = list(null_safe_keys)
        id_aggs = [F.any_value("transaction_id").alias("transaction_id")]
    versions = duplicates.groupBy(*group_keys, *_COMPARED_COLUMNS).agg(
        *id_aggs,
        F.count("*").alias("copies"),
        F.min("ingest_seq").alias("first"),
        F.max("ingest_seq").alias("last"),
    )

    def get_name_if_differing(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(name) != F.max(name)), name)

    conflicts = versions.groupBy(*group_keys).agg(
        *id_aggs,
        F.sum("copies").alias("copy_count"),
        F.count("*").alias("version_count"),
        F.concat_ws(",", *map(get_name_if_differing, _COMPARED_COLUMNS)).alias(
            "differing_fields"
        ),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
    )
    return conflicts.drop(*null_safe_keys)


def find_missed_completions(raw: DataFrame) -> DataFrame:
    """Return dropped payments whose first record fails validation but whose last record passes."""
    validated = raw.filter(has_values("transaction_id")).withColumn(
        "problem", _validation_failure_reason()
    )
    record = F.struct("problem", "amount", "account_id", "run_date")
    first_and_last = validated.groupBy("transaction_id").agg(
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.min_by("problem", "ingest_seq").alias("first_problem"),
        F.max_by(record, "ingest_seq").alias("last"),
    )
    missed = first_and_last.filter("first_problem IS NOT NULL AND last.problem IS NULL")
    return missed.select("*", "last.amount", "last.account_id", "last.run_date").drop(
        "last"
    )


def _validation_failure_reason() -> Column:
    """Return the reason a row fails amount or status validation, or null if it passes."""
    amount_reason = F.when(~has_valid_amount(), "invalid_amount")
    return amount_reason.when(~has_status(rules.COMPLETED), "not_completed")
