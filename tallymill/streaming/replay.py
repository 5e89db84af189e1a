"""Replay a stored table through a streaming job, for backfills and test runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.deliveries import FILE_KEYS
from tallymill.operators.increments import split_into_increments
from tallymill.sources.archive import restore_deliveries
from tallymill.streaming.ingest import FileIngestStream
from tallymill.streaming.job import StreamJob


def replay_rows(
    job: StreamJob, df: DataFrame, sequence_col: str, increments: int = 2
) -> DataFrame:
    """Replay ``df`` through ``job`` in ``sequence_col`` order and return the job's result.

    The stream is stopped after each increment and resumed from its checkpoint for the next.
    """
    feed_dir = f"{job.folder}/feed"
    for increment in split_into_increments(df, F.col(sequence_col), increments):
        increment.select(*job.input_schema.names).write.parquet(feed_dir, mode="append")
        job.catch_up(feed_dir)
    return job.result()


def replay_files(
    job: FileIngestStream, archive_df: DataFrame, increments: int = 2
) -> DataFrame:
    """Replay archived CSVs through ``job`` in arbitrary order, stopping after each increment."""
    landing_dir = f"{job.folder}/landing"
    for increment in split_into_increments(
        archive_df, F.xxhash64(*FILE_KEYS), increments
    ):
        restore_deliveries(increment, landing_dir)
        job.catch_up(landing_dir)
    return job.result()
