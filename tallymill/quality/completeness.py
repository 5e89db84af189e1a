"""Completeness checks for missing data and duplicate loads."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.predicates import has_values
from tallymill.operators.calendar import fill_missing_days

# Serial number bits covered by each block level. An 18-digit number needs 60 bits in total.
_BITS_PER_LEVEL = (12, 16, 16, 16)


def find_sequence_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of missing ``TXN`` serial numbers between the minimum and maximum.

    Gaps are found hierarchically: first within blocks of 4,096 numbers, then between the child
    blocks of each parent block. No window partition holds more than 65,536 rows.
    """
    serials = raw.filter(F.col("transaction_id").rlike(r"\ATXN\d{1,18}\z")).select(
        F.substring("transaction_id", 4, 18).cast("long").alias("block")
    )
    ranges = serials.distinct().selectExpr("block", "block AS low", "block AS high")
    prev_high = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
    gap_bounds = [
        (prev_high + 1).alias("gap_start"),
        (F.col("low") - 1).alias("gap_end"),
    ]
    gaps = []
    for bits in _BITS_PER_LEVEL:
        ranges = ranges.withColumn("block", F.shiftright("block", bits))
        gaps.append(ranges.select(*gap_bounds))
        ranges = ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.unionByName, gaps)
        .withColumn("missing_count", F.col("gap_end") - F.col("gap_start") + 1)
        .filter("missing_count > 0")
    )


def daily_counts(fact: DataFrame) -> DataFrame:
    """Count rows per category and day over the table's date range, filling missing days with 0."""
    dated = fact.filter(has_values("date"))
    counts = dated.groupBy("category", "date").agg(
        F.count("*").alias("transaction_count")
    )
    return fill_missing_days(counts, ["category"])


def detect_count_anomalies(fact: DataFrame, tolerance: float = 5) -> DataFrame:
    """Compare each category's daily count with its median for that weekday.

    A day is flagged if it deviates by more than ``tolerance`` times the median absolute deviation
    (MAD), which has a floor of 1. Medians are robust to the outliers being detected.
    """
    weekday_window = Window.partitionBy("category", "weekday")
    deviation = F.abs(F.col("transaction_count") - F.col("usual_count"))
    return (
        daily_counts(fact)
        .withColumn("weekday", F.dayofweek("date"))
        .withColumn("usual_count", F.median("transaction_count").over(weekday_window))
        .withColumn("spread", F.median(deviation).over(weekday_window))
        .withColumn(
            "is_anomaly", deviation > tolerance * F.greatest("spread", F.lit(1))
        )
        .drop("weekday")
    )
