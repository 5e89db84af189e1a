"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.runtime.session import overridden
from tallymill.sources.published import PublishedTable

# Keep state on executor disks rather than on the heap, and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    A new job on the same folder resumes from the checkpoint. Spark may replay the last micro-batch
    after a failure; the batch id is passed to the tables as their ``step``, so each batch is
    committed only once.
    """

    input_schema: StructType
    """The columns of the feed that the job reads."""

    retires: bool = False
    """Whether each micro-batch deletes the folders that the job has written and since replaced."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def watch(self, feed_dir: str, max_bytes: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive in ``feed_dir``.

        With ``max_bytes``, a backlog is read in micro-batches of about that size. Files are never
        split across batches.
        """
        options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        return self.scan(self.spark.readStream.options(**options), feed_dir)

    def scan(self, reader: DataStreamReader, feed_dir: str) -> DataFrame:
        """Read the feed in its source format, Parquet by default."""
        return reader.schema(self.input_schema).parquet(feed_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operator."""
        return stream

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce one micro-batch to the input for ``store``."""
        return batch_df

    @abstractmethod
    def store(self, df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the output of ``condense`` for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process ``stream`` every ``interval`` (e.g. ``"5 minutes"``), or only available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        with overridden(self.spark, _STATE_STORE_CONFIG):
            return writer.start()

    def catch_up(self, feed_dir: str, max_bytes: int | None = None) -> None:
        """Process all new files in ``feed_dir``, then stop."""
        self.start(self.watch(feed_dir, max_bytes)).awaitTermination()

    def table(self, name: str, schema: StructType, **options) -> PublishedTable:
        """Return a table stored under the job's folder."""
        return PublishedTable(self.spark, f"{self.folder}/{name}", schema, **options)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it is evaluated exactly once, as stateful operators require. Read
        # it back in the job's session: the stream's session disables AQE, and so skew handling.
        with scratch_scope(self.spark):
            self.store(materialize(self.condense(batch_df), self.spark), batch_id)
        for table in vars(self).values():
            if self.retires and isinstance(table, PublishedTable):
                table.retire_own_folders()
