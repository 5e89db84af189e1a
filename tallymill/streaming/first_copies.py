"""Streaming jobs that deduplicate by transaction id, keeping the first record to arrive.

Feed files must arrive in ``ingest_seq`` order. Row order within a micro-batch does not matter.
"""

from abc import abstractmethod
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import rules, schemas
from tallymill.functions.money import sum_or_zero
from tallymill.functions.predicates import has_values, is_flagged, is_loadable
from tallymill.operators.cleaning import to_warehouse_rows
from tallymill.operators.joins import skew_aware_join
from tallymill.reports import summaries
from tallymill.sources.published import Partitions, PublishedTable
from tallymill.streaming.job import StreamJob

_KEY_COLUMNS = ("ingest_seq", "transaction_id")
_MARKER_COLUMN = "_is_mark"


def add_first_occurrence_markers(
    stream: DataFrame, keys: Sequence[Column | str], condition: Column | str = "true"
) -> DataFrame:
    """Return rows matching ``condition``, plus a marker row with each key's lowest ``ingest_seq``.

    The state holds one number per key. There is no watermark, because duplicates must be dropped
    however late they arrive. ``dropDuplicates`` would keep an arbitrary duplicate within a
    micro-batch and send them all to one task; this aggregation finds the first occurrence and
    combines duplicates before the shuffle.
    """
    min_seq_df = stream.groupBy(*keys).agg(F.min("ingest_seq").alias("ingest_seq"))
    markers_df = min_seq_df.select("ingest_seq", F.lit(True).alias(_MARKER_COLUMN))
    return stream.filter(condition).unionByName(markers_df, allowMissingColumns=True)


def filter_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Keep each key's first occurrence in a micro-batch from ``add_first_occurrence_markers``.

    Rows are matched to markers with a window, as a join would evaluate the stateful batch twice.
    """
    is_marked = F.bool_or(_MARKER_COLUMN).over(Window.partitionBy("ingest_seq"))
    marked_df = batch_df.withColumn("_marked", is_marked)
    return marked_df.filter(F.col("_marked") & F.col(_MARKER_COLUMN).isNull()).drop(
        "_marked", _MARKER_COLUMN
    )


class CleanRowsJob(StreamJob):
    """Base class for jobs on the rows that batch cleaning would keep. Unread columns are null."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return add_first_occurrence_markers(stream, ["transaction_id"], is_loadable())

    def condense(self, batch_df: DataFrame) -> DataFrame:
        deduped_df = schemas.conform(
            filter_first_occurrences(batch_df), schemas.RAW, optional=schemas.RAW.names
        )
        return self.reduce(to_warehouse_rows(deduped_df))

    @abstractmethod
    def reduce(self, clean_df: DataFrame) -> DataFrame:
        """Reduce the cleaned rows of one micro-batch to the input for ``store``."""


class CleanStream(CleanRowsJob):
    """Append cleaned rows to Parquet, partitioned by year and month."""

    input_schema = schemas.SEQUENCED_PAYMENT

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = self.table(
            "clean", schemas.FACT, partition_by=schemas.YEAR_AND_MONTH
        )

    def reduce(self, clean_df: DataFrame) -> DataFrame:
        return clean_df.select(*schemas.FACT.names)

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.clean.append(df, step=batch_id)

    def result(self) -> DataFrame:
        return self.clean.read()


class DailySummaryStream(CleanRowsJob):
    """Maintain running totals per business day and category.

    A day closes ``open_days`` after its date; rows from later runs go into separate late totals.
    """

    input_schema = schemas.subset(
        schemas.RAW, *_KEY_COLUMNS, "date", "category", "amount", "status", "run_date"
    )

    def __init__(self, spark: SparkSession, folder: str, open_days: int = 3):
        super().__init__(spark, folder)
        self.open_days = open_days
        summary_schema = schemas.layout(
            schemas.subset(schemas.FACT, "date", "category"),
            transaction_count=schemas.LONG,
            total_volume=schemas.MONEY_TOTAL,
            late_count=schemas.LONG,
            late_volume=schemas.MONEY_TOTAL,
        )
        self.summary = self.table("summary", summary_schema)

    def reduce(self, clean_df: DataFrame) -> DataFrame:
        is_late = F.datediff("run_date", "date") > self.open_days
        grouped = clean_df.filter(has_values("date")).groupBy("date", "category")
        return grouped.agg(
            F.count_if(~is_late).alias("transaction_count"),
            sum_or_zero("amount", ~is_late).alias("total_volume"),
            F.count_if(is_late).alias("late_count"),
            sum_or_zero("amount", is_late).alias("late_volume"),
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        _merge_totals(self.summary, df, ["date", "category"], batch_id)

    def result(self) -> DataFrame:
        return self.summary.read()


class TopMerchantsStream(CleanRowsJob):
    """Maintain running totals for every known merchant and publish the top N after each batch.

    Totals are hash-partitioned into ``num_buckets`` buckets, a count that must not change over the
    job's lifetime. A batch reads only the buckets containing its merchants. Volumes never
    decrease, so the new top N come from those buckets and the previous top N.
    """

    input_schema = schemas.subset(
        schemas.RAW, *_KEY_COLUMNS, "merchant", "amount", "status", "fee_amount"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = rules.TOP_MERCHANTS,
        num_buckets: int = 32,
    ):
        super().__init__(spark, folder)
        self.top_n = top_n
        self.bucket = F.pmod(F.xxhash64("merchant"), F.lit(num_buckets)).cast("string")
        volume_schema = schemas.layout(
            merchant=schemas.TEXT,
            transaction_count=schemas.LONG,
            total_volume=schemas.MONEY_TOTAL,
        )
        fees_schema = schemas.layout(total_fees=schemas.MONEY_TOTAL)
        avg_schema = schemas.layout(avg_transaction=schemas.MONEY)
        partitioning = {"partition_by": ["bucket"], "derived": {"bucket": self.bucket}}
        self.totals = self.table(
            "totals", schemas.layout(volume_schema, fees_schema), **partitioning
        )
        self.leaders = self.table(
            "leaders", schemas.layout(volume_schema, avg_schema, fees_schema)
        )

    def reduce(self, clean_df: DataFrame) -> DataFrame:
        return summaries.merchant_totals(clean_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        affected_buckets = {
            bucket for (bucket,) in df.select(self.bucket).distinct().collect()
        }
        _merge_totals(
            self.totals, df, ["merchant"], batch_id, affected_buckets.__contains__
        )
        updated_df = summaries.with_merchant_means(
            self.totals.read(affected_buckets.__contains__)
        )
        candidates_df = updated_df.unionByName(
            self.leaders.read().filter(~self.bucket.isin(affected_buckets))
        )
        self.leaders.overwrite(
            summaries.get_top_merchants(candidates_df, self.top_n), step=batch_id
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class LargePaymentAlertStream(StreamJob):
    """Alert on the first occurrence of a large payment, in any status, with its account history.

    The history is aggregated from ``fact`` when the job first starts and persists across restarts.
    """

    input_schema = schemas.subset(
        schemas.RAW, *_KEY_COLUMNS, "account_id", "amount", "received_at"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fact: DataFrame,
        threshold: Decimal = rules.LARGE_AMOUNT,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        by_account = fact.filter(has_values("account_id")).groupBy("account_id")
        history_df = by_account.agg(
            F.count_if(is_flagged()).alias("stored_flagged_count"),
            F.max("amount").alias("stored_max_amount"),
        )
        self.alerts = self.table(
            "alerts", schemas.layout(self.input_schema, history_df.schema[1:])
        )
        self.history = self.table("history", history_df.schema)
        if not self.history.exists():
            self.history.overwrite(history_df)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Rows with a null id cannot be identified as duplicates, so each gets a unique key.
        fallback_key = F.when(F.col("transaction_id").isNull(), F.col("ingest_seq"))
        large_payments_df = stream.filter(F.col("amount") >= self.threshold)
        return add_first_occurrence_markers(
            large_payments_df, ["transaction_id", fallback_key]
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return filter_first_occurrences(batch_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        alerts_df = skew_aware_join(df, self.history.read(), ["account_id"], "left")
        self.alerts.append(alerts_df.fillna({"stored_flagged_count": 0}), step=batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _merge_totals(
    totals: PublishedTable,
    batch_df: DataFrame,
    keys: list[str],
    batch_id: int,
    partitions: Partitions = None,
) -> None:
    sum_exprs = (
        F.sum(name).alias(name) for name in totals.schema.names if name not in keys
    )
    merged_df = (
        totals.read(partitions).unionByName(batch_df).groupBy(*keys).agg(*sum_exprs)
    )
    totals.overwrite(merged_df, step=batch_id, only=partitions)
