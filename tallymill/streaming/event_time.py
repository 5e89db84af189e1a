"""Streaming jobs that use ``received_at`` as event time.

Records can arrive arbitrarily late and none may be dropped, so these jobs do not use watermarks.
The burst and settlement jobs keep their state in tables partitioned by week, and each micro-batch
replaces only the rows that its records can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.money import total, sum_or_zero
from tallymill.functions.predicates import has_status, has_valid_amount, has_values
from tallymill.functions.text import strip_and_lower
from tallymill.operators import ordered
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize
from tallymill.streaming.job import StreamJob

_MICROSECOND = timedelta(microseconds=1)
_HOUR = timedelta(hours=1)
_HOURS_PER_WEEK = 7 * 24


class FeedHealthStream(StreamJob):
    """Count records, failures and defects per source in 1-hour windows sliding every 30 minutes."""

    input_schema = schemas.subset(
        schemas.RAW, "source_system", "received_at", "status", "amount", "merchant"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.layout(
            source_system=schemas.TEXT,
            period_start=schemas.TIMESTAMP,
            row_count=schemas.LONG,
            failed_count=schemas.LONG,
            invalid_amounts=schemas.LONG,
            missing_merchants=schemas.LONG,
        )
        self.figures = self.table("figures", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        windows = stream_df.groupBy(
            "source_system", F.window("received_at", "1 hour", "30 minutes")
        )
        return windows.agg(
            F.col("window.start").alias("period_start"),
            F.count("*").alias("row_count"),
            F.count_if(has_status(rules.FAILED)).alias("failed_count"),
            F.count_if(~has_valid_amount()).alias("invalid_amounts"),
            F.count_if(F.col("merchant").isNull()).alias("missing_merchants"),
        ).drop("window")

    def store(self, df: DataFrame, step: int) -> None:
        self.figures.upsert(df, ["source_system", "period_start"], step=step)

    def result(self) -> DataFrame:
        return self.figures.read()


class AccountBurstStream(StreamJob):
    """Detect bursts: account sessions with at least ``min_rows`` records.

    A session ends after inactivity longer than ``gap``. Shorter sessions are also stored, because
    a late record may extend or merge them into a burst.
    """

    input_schema = schemas.subset(schemas.RAW, "account_id", "received_at", "amount")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=10),
        min_rows: int = 5,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.min_rows = min_rows
        schema = schemas.layout(
            account_id=schemas.TEXT,
            first_at=schemas.TIMESTAMP,
            last_at=schemas.TIMESTAMP,
            row_count=schemas.LONG,
            total_volume=schemas.MONEY_TOTAL,
            hour=schemas.LONG,
        )
        self.runs = self.table("runs", schema, **_get_weekly_partition_options())

    def condense(self, df: DataFrame) -> DataFrame:
        # An account's records in one gap-sized time bucket always share a session, so
        # pre-aggregating reduces even the busiest account to one row per bucket.
        bucket = F.floor(F.unix_micros("received_at") / (self.gap // _MICROSECOND))
        buckets = df.filter(has_values("account_id")).groupBy(
            "account_id", bucket.alias("slot")
        )
        return buckets.agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("row_count"),
            sum_or_zero("amount", has_valid_amount()).alias("total_volume"),
            _to_epoch_hour(F.min("received_at")),
        ).drop("slot")

    def store(self, df: DataFrame, step: int) -> None:
        (min_hour,) = df.agg(F.min("hour")).first()
        if min_hour is None:
            return
        cutoff_hour = min_hour - _ceil_hours(self.gap)

        def is_in_range(week: str) -> bool:
            return int(week) >= cutoff_hour // _HOURS_PER_WEEK

        bounds_df = df.groupBy("account_id").agg(
            (F.min("first_at") - self.gap).alias("since"),
            (F.max("last_at") + self.gap).alias("until"),
        )
        state_df = self.runs.read(is_in_range).filter(F.col("hour") >= cutoff_hour)
        candidates_df = skew_aware_join(state_df, bounds_df, ["account_id"])
        candidates_df = candidates_df.filter(
            "last_at >= since AND first_at <= until"
        ).select(*state_df.columns)
        old_df = candidates_df.withColumn("is_new", F.lit(False))
        new_df = df.withColumn("is_new", F.lit(True))
        intervals_df = materialize(self._changed_runs(old_df.unionByName(new_df)))
        sessions_df = intervals_df.groupBy("account_id", "run").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            total("total_volume").alias("total_volume"),
            _to_epoch_hour(F.max("last_at")),
        )
        superseded_df = intervals_df.filter("NOT is_new")
        self.runs.upsert(
            sessions_df,
            ["account_id", "first_at"],
            step,
            is_in_range,
            replacing=superseded_df,
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter(F.col("row_count") >= self.min_rows).drop("hour")

    def _changed_runs(self, intervals_df: DataFrame) -> DataFrame:
        """Sessionize intervals and keep only the sessions that contain new data.

        Intervals that overlap or are at most ``gap`` apart share a session number in ``run``.
        """
        window = Window.partitionBy("account_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        has_new_rows = F.bool_or("is_new").over(Window.partitionBy("account_id", "run"))
        idle_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
        return (
            intervals_df.withColumn("breaks", idle_micros > self.gap // _MICROSECOND)
            .withColumn("run", F.count_if("breaks").over(window))
            .withColumn("changes", has_new_rows)
            .filter("changes")
        )


class SettlementStream(StreamJob):
    """Match each pending record to its transaction's first outcome within ``max_wait`` after it.

    A record is stored as ``unsettled`` until such an outcome arrives, and is rematched if an
    earlier outcome arrives late, so the result is independent of arrival order.
    """

    input_schema = schemas.subset(
        schemas.RAW, "ingest_seq", "transaction_id", "received_at", "status"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_wait: timedelta = 72 * _HOUR
    ):
        super().__init__(spark, folder)
        self.patience = max_wait
        matches_schema = schemas.layout(
            pending_seq=schemas.LONG,
            transaction_id=schemas.TEXT,
            pending_at=schemas.TIMESTAMP,
            outcome=schemas.TEXT,
            outcome_seq=schemas.LONG,
            wait_seconds=schemas.LONG,
            hour=schemas.LONG,
        )
        outcomes_schema = schemas.layout(self.input_schema, hour=schemas.LONG)
        self.matches = self.table(
            "matches", matches_schema, **_get_weekly_partition_options()
        )
        self.outcomes = self.table(
            "outcomes", outcomes_schema, **_get_weekly_partition_options()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.withColumn("status", strip_and_lower("status"))
        valid_df = df.filter(
            has_values("transaction_id") & F.col("status").isin(*rules.STATUSES)
        )
        return valid_df.select(
            *self.input_schema.names, _to_epoch_hour(F.col("received_at"))
        )

    def store(self, df: DataFrame, step: int) -> None:
        min_hour, max_hour = df.agg(F.min("hour"), F.max("hour")).first()
        if min_hour is None:
            return
        is_pending = F.col("status") == rules.PENDING
        self.outcomes.append(df.filter(~is_pending), step=step)

        # A new outcome can settle records up to ``self.patience`` before it. Each rematched
        # record must see all outcomes up to ``self.patience`` after it.
        margin = _ceil_hours(self.patience)

        def is_in_range(week: str) -> bool:
            return (
                (min_hour - margin) // _HOURS_PER_WEEK
                <= int(week)
                <= (max_hour + margin) // _HOURS_PER_WEEK
            )

        hour = F.col("hour")
        affected_df = self.matches.read(is_in_range).filter(
            hour.between(min_hour - margin, max_hour)
        )
        outcomes_df = self.outcomes.read(is_in_range).filter(
            hour.between(min_hour - margin, max_hour + margin)
        )
        state_df = outcomes_df.unionByName(
            affected_df.select(
                F.col("pending_seq").alias("ingest_seq"),
                "transaction_id",
                F.col("pending_at").alias("received_at"),
                F.lit(rules.PENDING).alias("status"),
                "hour",
            )
        )
        ids_df = materialize(df.select("transaction_id").distinct())
        related_df = skew_aware_join(state_df, ids_df, ["transaction_id"], "left_semi")
        records_df = materialize(related_df.unionByName(df.filter(is_pending)))
        self.matches.upsert(self._match(records_df), ["pending_seq"], step, is_in_range)

    def result(self) -> DataFrame:
        return self.matches.read().drop("hour")

    def _match(self, df: DataFrame) -> DataFrame:
        """Find each pending record's next outcome with a running minimum in reverse time order."""
        is_pending = F.col("status") == rules.PENDING
        order_by = [F.desc("received_at"), is_pending]
        outcome = F.when(~is_pending, F.struct("received_at", "ingest_seq", "status"))

        def with_next_outcome(subset_df: DataFrame) -> DataFrame:
            return ordered.with_measures(
                subset_df,
                ["transaction_id"],
                order_by,
                next=ordered.running_min(outcome),
            )

        matched_df = ordered.apply_per_ordered_group(
            df, "transaction_id", order_by, with_next_outcome
        )
        wait_micros = F.unix_micros("next.received_at") - F.unix_micros("received_at")
        is_settled = wait_micros <= self.patience // _MICROSECOND
        return matched_df.filter(is_pending).select(
            F.col("ingest_seq").alias("pending_seq"),
            "transaction_id",
            F.col("received_at").alias("pending_at"),
            F.when(is_settled, F.col("next.status"))
            .otherwise("unsettled")
            .alias("outcome"),
            F.when(is_settled, F.col("next.ingest_seq")).alias("outcome_seq"),
            F.when(is_settled, F.floor(wait_micros / 1_000_000)).alias("wait_seconds"),
            "hour",
        )


def _get_weekly_partition_options() -> dict:
    week = F.floor(F.col("hour") / _HOURS_PER_WEEK)
    return {"partition_by": ["week"], "cluster_by": ["hour"], "derived": {"week": week}}


def _to_epoch_hour(timestamp: Column) -> Column:
    """Convert to hours since the epoch, so scans can skip data using Parquet min/max statistics."""
    return F.floor(F.unix_seconds(timestamp) / _HOUR.seconds).alias("hour")


def _ceil_hours(duration: timedelta) -> int:
    """Return an upper bound on the epoch-hour difference of two timestamps ``duration`` apart."""
    return duration // _HOUR + 1
