"""Totals by calendar period, derived from ``date`` rather than the stored calendar columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start, period_labels
from tallymill.functions.money import total, sum_or_zero
from tallymill.functions.predicates import has_values, is_flagged
from tallymill.operators.calendar import fill_missing_days
from tallymill.reports.summaries import count_and_volume
from tallymill.schemas import MONEY_TOTAL


def monthly_category_totals(fact: DataFrame) -> DataFrame:
    """Aggregate additive measures (count, volume, fees, flagged count) by month and category."""
    return fact.groupBy(month_start(), "category").agg(
        *count_and_volume(),
        sum_or_zero("fee_amount").alias("total_fees"),
        F.count_if(is_flagged()).alias("flagged_count"),
    )


def rollup_aggs() -> list[Column]:
    """Return the aggregate expressions that roll up ``monthly_category_totals`` rows."""
    return [
        F.sum("transaction_count").alias("transaction_count"),
        total("total_volume").alias("total_volume"),
        total("total_fees").alias("total_fees"),
        F.sum("flagged_count").alias("flagged_count"),
    ]


def roll_up_periods(fact: DataFrame) -> DataFrame:
    """Compute month, quarter, year and all-time totals, per category and across categories.

    Rows with a null date are excluded. Coarser levels are rolled up from the monthly totals, so the
    fact table is aggregated only once.
    """
    periods = [
        F.struct(F.lit(level).alias("period_level"), label.alias("period_label"))
        for level, label in period_labels("month_start").items()
    ]
    return (
        monthly_category_totals(fact.filter(has_values("date")))
        .select("*", F.inline(F.array(*periods)))
        .withColumn("all_categories", F.explode(F.lit([False, True])))
        .withColumn("category", F.when(~F.col("all_categories"), F.col("category")))
        .groupBy("period_level", "period_label", "all_categories", "category")
        .agg(*rollup_aggs())
    )


def compute_rolling_volumes(fact: DataFrame) -> DataFrame:
    """Compute daily, 7-day, 30-day and year-to-date volume per category and calendar day."""
    dated = fact.filter(has_values("date"))
    daily = dated.groupBy("category", "date").agg(total("amount").alias("day_volume"))
    category_window = Window.partitionBy("category").orderBy("date")
    windows = {
        "volume_7d": category_window.rowsBetween(-6, 0),
        "volume_30d": category_window.rowsBetween(-29, 0),
        "volume_ytd": Window.partitionBy("category", F.year("date")).orderBy("date"),
    }
    return fill_missing_days(daily, ["category"]).withColumns(
        {
            name: F.sum("day_volume").over(window).cast(MONEY_TOTAL)
            for name, window in windows.items()
        }
    )
