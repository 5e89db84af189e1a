"""Queries that run the streaming jobs by replaying the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.scratch import create_scratch_folder
from tallymill.sources.tables import read_fact, read_csv_lines, read_raw, read_staged
from tallymill.sources.warehouse import clone_warehouse
from tallymill.streaming import event_time, first_copies, ingest
from tallymill.streaming.job import StreamJob
from tallymill.streaming.replay import replay_files, replay_rows


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file once as it arrives; return per-file statistics."""
    job = ingest.FileIngestStream(spark, create_scratch_folder(spark))
    return replay_files(job, read_csv_lines(spark, data_dir))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the warehouse as they arrive; return the final table."""
    job = ingest.UpsertStream(
        spark, create_scratch_folder(spark), clone_warehouse(spark, data_dir)
    )
    return replay_rows(job, read_staged(spark, data_dir), "stage_seq")


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as it arrives, deduplicating by transaction id; return the stored rows."""
    return _replay_feed(first_copies.CleanStream, spark, data_dir)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category totals, with rows over three days late reported separately."""
    return _replay_feed(first_copies.DailySummaryStream, spark, data_dir)


def stream_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant performance report, updated incrementally from the feed."""
    return _replay_feed(first_copies.TopMerchantsStream, spark, data_dir)


def stream_large_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per large payment, enriched with the account's stored history."""
    fact_df = read_fact(spark, data_dir)
    return _replay_feed(
        first_copies.LargePaymentAlertStream, spark, data_dir, fact=fact_df
    )


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account sessions of five or more records, each within ten minutes of the previous."""
    return _replay_feed(event_time.AccountBurstStream, spark, data_dir)


def stream_settlement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending record to its outcome within 72 hours, or report it as unsettled."""
    return _replay_feed(event_time.SettlementStream, spark, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals, failures and defects per source system over sliding one-hour windows."""
    return _replay_feed(event_time.FeedHealthStream, spark, data_dir)


def _replay_feed(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    job = job_cls(spark, create_scratch_folder(spark), **options)
    return replay_rows(job, read_raw(spark, data_dir), "ingest_seq")
