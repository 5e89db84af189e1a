"""Create, open and clone the warehouse fact table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.runtime.scratch import create_scratch_folder
from tallymill.sources.published import Partitions, PublishedTable
from tallymill.sources.tables import get_table_path

# Session config key for the granularity of new partitions: "month", or "day" for large tables.
# It can be changed at any time because reads and loads support both granularities.
PARTITION_PERIOD_KEY = "spark.tallymill.partitionPeriod"


def get_fact_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the fact table at ``path``, partitioned by ``date``, not by its calendar columns."""
    periods = {"month": F.trunc("date", "month"), "day": F.col("date")}
    period = periods[spark.conf.get(PARTITION_PERIOD_KEY, "month")]
    return PublishedTable(
        spark, path, schemas.FACT, ["period"], ["date"], {"period": period}
    )


def get_partitions_for_dates(days: Iterable[date]) -> Partitions:
    """Return a predicate for the fact table partitions that may contain rows for ``days``."""
    return {
        start.isoformat() for day in days for start in (day, day.replace(day=1))
    }.__contains__


def create_warehouse(
    spark: SparkSession, path: str, source: str | None = None
) -> PublishedTable:
    """Create the fact table if it does not exist, either empty or from the Parquet at ``source``.

    The source files must store all 15 columns; none may exist only in partition paths.
    """
    if source:
        source_df = spark.read.parquet(source, recursiveFileLookup=True)
        schemas.require_columns(source_df, schemas.FACT.names)
    return get_fact_table(spark, path).create_if_absent(source)


def clone_warehouse(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> PublishedTable:
    """Shallow-clone the fact table in ``data_dir``. Writes to the clone leave the source intact."""
    table = get_fact_table(spark, path or create_scratch_folder(spark))
    return table.create_if_absent(get_table_path(data_dir, "fact_transactions"))
