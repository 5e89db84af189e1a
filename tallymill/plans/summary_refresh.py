"""Incremental refresh of the persisted monthly category summary from staged changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.dedup import latest_staged
from tallymill.operators.joins import join_null_safe, skew_aware_join
from tallymill.reports.periods import rollup_aggs, monthly_category_totals
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.sources.published import PublishedTable

_KEY = ["transaction_id"]
_GROUP_KEYS = ["month_start", "category"]
_SUMMARY_INPUT_SCHEMA = schemas.subset(
    schemas.FACT,
    *_KEY,
    "date",
    "category",
    "amount",
    "fee_amount",
    "is_large_transaction",
)
_APPLIED_SCHEMA = schemas.layout(_SUMMARY_INPUT_SCHEMA, stage_seq=schemas.LONG)


class MonthlySummary:
    """Monthly category summary of the warehouse snapshot ``base`` plus upserted increments.

    ``summary_dir`` stores both the summary and the applied rows, so a later correction can subtract
    the values it replaces. The constructor writes the initial summary if none exists.
    """

    def __init__(self, base: DataFrame, summary_dir: str):
        self.spark = base.sparkSession
        self.base = base.select(*_SUMMARY_INPUT_SCHEMA.names)
        initial = monthly_category_totals(self.base)
        self.summary = PublishedTable(
            self.spark, f"{summary_dir}/summary", initial.schema
        )
        self.applied = PublishedTable(
            self.spark, f"{summary_dir}/applied", _APPLIED_SCHEMA
        )
        if not self.summary.exists():
            self.summary.overwrite(initial)

    def read(self) -> DataFrame:
        """Return the summary, including all increments applied so far."""
        return self.summary.read()

    def apply(self, increment: DataFrame) -> None:
        """Add the increment's rows and subtract those they replace.

        Increments must arrive in ``stage_seq`` order. Retries are idempotent: a fully or partially
        applied increment is identified by its maximum ``stage_seq``.
        """
        max_seq = increment.agg(F.max("stage_seq")).first()[0]
        if max_seq is None or self.applied.current().includes(max_seq):
            return
        with scratch_scope(self.spark):
            updates = materialize(
                latest_staged(increment).select(*_APPLIED_SCHEMA.names)
            )
            replaced = monthly_category_totals(self._replaced_by(updates))
            negated = replaced.withColumns(
                {c: -F.col(c) for c in replaced.columns if c not in _GROUP_KEYS}
            )
            combined = (
                self.read()
                .unionByName(monthly_category_totals(updates))
                .unionByName(negated)
            )
            totals = combined.groupBy(*_GROUP_KEYS).agg(*rollup_aggs())
            self.summary.overwrite(totals.filter("transaction_count > 0"), step=max_seq)
            self.applied.append(updates, step=max_seq)

    def _replaced_by(self, updates: DataFrame) -> DataFrame:
        """Return the rows currently counted in the summary for the ids in ``updates``."""
        ids = updates.select(*_KEY)
        applied = self.applied.read()
        unapplied_ids = materialize(
            join_null_safe(ids, applied.select(*_KEY), _KEY, "left_anti")
        )
        from_base = skew_aware_join(self.base, unapplied_ids, _KEY, "left_semi")
        from_increments = latest_staged(join_null_safe(applied, ids, _KEY, "left_semi"))
        return from_base.unionByName(from_increments.drop("stage_seq"))
