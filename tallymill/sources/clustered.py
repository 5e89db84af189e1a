"""A copy of the warehouse clustered for category reports and date-range reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.operators.ordered import repartition_by_range_evenly

_BUCKET_COLUMN = "category_bucket"
_NUM_BUCKETS = 4096


def write_by_category(fact_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows partitioned by category hash and sorted by date.

    A hash is used because partition folder names have a length limit and cannot distinguish null
    from an empty string. Unlike with ``bucketBy``, a large category is written by multiple tasks,
    each handling a date range.
    """
    sort_cols = [_BUCKET_COLUMN, "date", "category"]
    bucketed_df = schemas.conform(fact_df, schemas.FACT).withColumn(
        _BUCKET_COLUMN, _bucket(F.col("category"))
    )
    writer = (
        repartition_by_range_evenly(bucketed_df, sort_cols)
        .sortWithinPartitions(*sort_cols)
        .write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", [_BUCKET_COLUMN]
    )


def read_all_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by ``write_by_category``."""
    return _scan(spark, path).drop(_BUCKET_COLUMN)


def read_category(spark: SparkSession, path: str, category: str | None) -> DataFrame:
    """Read one category's rows, scanning only its partition."""
    category_lit = F.lit(category).cast("string")
    predicate = (F.col(_BUCKET_COLUMN) == _bucket(category_lit)) & F.col(
        "category"
    ).eqNullSafe(category_lit)
    return _scan(spark, path).filter(predicate).drop(_BUCKET_COLUMN)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        schemas.layout(schemas.FACT, **{_BUCKET_COLUMN: schemas.INT})
    ).parquet(path)


def _bucket(category: Column) -> Column:
    return F.pmod(F.hash(category), F.lit(_NUM_BUCKETS))
