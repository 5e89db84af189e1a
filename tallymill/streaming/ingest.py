"""Streaming versions of the extract and load stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill import schemas
from tallymill.operators import deliveries
from tallymill.operators.calendar import distinct_days
from tallymill.operators.dedup import latest_staged
from tallymill.runtime.parallel import run_in_parallel
from tallymill.sources import landing
from tallymill.sources.published import PublishedTable
from tallymill.sources.run_folders import list_runs
from tallymill.streaming.job import StreamJob


class FileIngestStream(StreamJob):
    """Ingest each CSV delivery once as it arrives in the landing area, and record its statistics.

    A delivery must appear atomically, for example through a rename, and a micro-batch size limit
    must not split a multi-part delivery. After each start, all run folders are checked for empty
    and hidden files; from then on, only folders with lines in the micro-batch are checked.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.raw = self.table("raw", schemas.LANDED)
        self.quarantine = self.table("quarantine", deliveries.QUARANTINE)
        self.statistics = self.table("statistics", deliveries.FILE_STATISTICS)

    def scan(self, reader: DataStreamReader, feed_dir: str) -> DataFrame:
        self.feed, self.is_starting = feed_dir, True
        return landing.read_text_stream(reader, feed_dir)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return landing.split_text(batch_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        parsed_df = landing.parse_materialized_lines(df, self.feed)
        runs = list_runs(self.spark, self.feed)
        active_runs = (
            [] if self.is_starting else [runs[day] for day in distinct_days(parsed_df)]
        )
        skipped_df, self.is_starting = (
            landing.find_skipped_files(self.spark, self.feed, *active_runs),
            False,
        )

        def union_unreported_files(table: PublishedTable) -> DataFrame:
            if skipped_df is None:
                return parsed_df
            unreported_df = skipped_df.join(
                table.read(), list(deliveries.FILE_KEYS), "left_anti"
            )
            return parsed_df.unionByName(unreported_df, allowMissingColumns=True)

        outputs = [
            (self.raw, deliveries.landed_records(parsed_df)),
            (
                self.quarantine,
                deliveries.quarantined_lines(union_unreported_files(self.quarantine)),
            ),
            (
                self.statistics,
                deliveries.file_statistics(union_unreported_files(self.statistics)),
            ),
        ]
        run_in_parallel(
            self.spark,
            *(partial(table.append, new_df, batch_id) for table, new_df in outputs)
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


class UpsertStream(StreamJob):
    """Upsert staged rows into ``warehouse`` as they arrive, one whole micro-batch at a time.

    Upserts are idempotent, so no batch id is recorded in the warehouse, which may outlive many
    streams, each with its own batch id sequence.
    """

    input_schema = schemas.subset(schemas.STAGED, "stage_seq", *schemas.FACT.names)

    def __init__(self, spark: SparkSession, folder: str, warehouse: PublishedTable):
        super().__init__(spark, folder)
        self.warehouse = warehouse

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return latest_staged(batch_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.warehouse.upsert(df, schemas.FACT_KEY)

    def result(self) -> DataFrame:
        return self.warehouse.read()
