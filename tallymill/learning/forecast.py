"""Daily transaction count forecasts, backtested on the table's most recent weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.quality.completeness import daily_counts
from tallymill.runtime.scratch import materialize

# Days of history at which the fitted slope is shrunk by half. Longer histories shrink it less.
_TREND_SHRINKAGE_DAYS = 56


def forecast_counts(fact: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast each category's last ``horizon`` days from earlier data, alongside actual counts.

    The forecast is a per-category linear trend times a seasonal factor for weekday and month end.
    The factors are pooled across categories to give low-volume ones a stable seasonal pattern.
    """
    daily_df = materialize(daily_counts(fact))
    max_date = daily_df.agg(F.max("date")).scalar()
    series = (
        daily_df.withColumn("time", F.datediff("date", max_date) + horizon)
        .withColumn("seen", F.when(F.col("time") <= 0, F.col("transaction_count")))
        .withColumn("weekday", F.dayofweek("date"))
        .withColumn("month_end", F.col("date") == F.last_day("date"))
    )
    seasonal_df = series.join(_calendar_factors(series), ["weekday", "month_end"])

    window = Window.partitionBy("category")
    deseasonalized = F.try_divide("seen", "factor")
    history_days = F.count(deseasonalized).over(window)
    slope = F.coalesce(F.regr_slope(deseasonalized, "time").over(window), F.lit(0))
    time_offset = F.col("time") - F.regr_avgx(deseasonalized, "time").over(window)
    slope_weight = history_days / (history_days + _TREND_SHRINKAGE_DAYS)
    trend = F.avg(deseasonalized).over(window) + slope_weight * slope * time_offset
    fitted_df = seasonal_df.withColumns(
        {"trend": trend, "trained": F.sum("seen").over(window) > 0}
    )
    return fitted_df.filter("time > 0 AND trained").select(
        "category",
        "date",
        F.col("transaction_count").alias("actual_count"),
        F.greatest(F.col("trend") * F.col("factor"), F.lit(0.0)).alias(
            "forecast_count"
        ),
    )


def _calendar_factors(series: DataFrame) -> DataFrame:
    """Compute a seasonal factor per (weekday, month end) pair: weekday mean times month-end lift.

    The ratios are smoothed with one pseudo-observation, so an unseen day type is neutral.
    """
    global_mean = series.agg(F.avg("seen")).scalar()
    day_type_totals = series.groupBy("weekday", "month_end").agg(
        F.coalesce(F.sum("seen"), F.lit(0)).alias("rows"), F.count("seen").alias("days")
    )
    by_weekday = Window.partitionBy("weekday")
    by_month_end = Window.partitionBy("month_end")
    weekday_mean = (F.sum("rows").over(by_weekday) + F.col("overall")) / (
        F.sum("days").over(by_weekday) + 1
    )
    expected = F.sum(F.col("usual") * F.col("days")).over(by_month_end)
    lift = (F.sum("rows").over(by_month_end) + 1) / (expected + 1)
    return (
        day_type_totals.withColumn("overall", global_mean)
        .withColumn("usual", weekday_mean)
        .select("weekday", "month_end", (F.col("usual") * lift).alias("factor"))
    )
