"""Forecast a day's hourly volume to size runs and detect slices with unusually low volume."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.captures.health import PARTITION, hourly_rows
from landfall.functions.times import HOUR, period_start

_HOURS_PER_DAY = 24


def forecast_day(captures: DataFrame, day: date) -> DataFrame:
    """Return forecast and actual row counts per hour of `day` for each partition with history.

    The forecast is the partition's median volume for that hour across all earlier days with data.
    Unlike the previous day's count or a mean, the median is robust to reloads and outages.
    """
    epoch_day = (day - date(1970, 1, 1)).days
    rows_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "rows")))
    daily_df = (
        hourly_rows(captures)
        .groupBy(*PARTITION, F.floor(F.col("hour") / _HOURS_PER_DAY).alias("day"))
        .agg(rows_by_hour.alias("by_hour"))
    )
    age_days = epoch_day - F.col("day")
    row_count = F.zeroifnull(
        F.col("by_hour")[F.col("day") * _HOURS_PER_DAY + F.col("clock")]
    )
    slice_hour = period_start(F.col("clock") + epoch_day * _HOURS_PER_DAY, HOUR)
    median_rows = F.median(F.when(age_days > 0, row_count))
    return (
        daily_df.withColumn(
            "clock", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
        )
        .groupBy(*PARTITION, slice_hour.alias("slice_hour"))
        .agg(
            F.bool_or(age_days > 0).alias("has_history"),
            F.zeroifnull(F.sum(F.when(age_days == 0, row_count))).alias("actual_rows"),
            F.zeroifnull(median_rows).alias("forecast_rows"),
        )
        .filter("has_history")
        .drop("has_history")
    )
