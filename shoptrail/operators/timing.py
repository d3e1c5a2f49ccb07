"""Conversion rates by weekday and hour, measured in purchases per 100 events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    hour,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from shoptrail.functions.numbers import percent
from shoptrail.functions.text import is_event
from shoptrail.functions.times import WEEKDAYS
from shoptrail.schema import PURCHASE


def with_purchase_rate(cells: DataFrame) -> DataFrame:
    """Add conversion_rate, which is conversions as a percentage of total_events."""
    return cells.withColumn("conversion_rate", percent("conversions", "total_events"))


def conversion_by_time(log: DataFrame) -> DataFrame:
    """Compute events, purchases and conversion rate per observed hour and weekday.

    The result has at most 168 rows.
    """
    return (
        log.where(isnotnull("timestamp"))
        .groupBy(
            hour("timestamp").alias("hour_of_day"),
            weekday("timestamp").alias("day_of_week"),
        )
        .agg(
            count("*").alias("total_events"),
            count_if(is_event(PURCHASE)).alias("conversions"),
        )
        .withColumn("day_of_week", lit(list(WEEKDAYS))[col("day_of_week")])
        .transform(with_purchase_rate)
    )


def conversion_heatmap(log: DataFrame) -> DataFrame:
    """Pivot conversion rates to one row per observed hour and one column per weekday.

    All seven weekday columns are always present, with missing values filled with 0.
    """
    weekday_rates = [
        F.max(when(col("day_of_week") == day, col("conversion_rate"))).alias(
            day.lower()
        )
        for day in WEEKDAYS
    ]
    return conversion_by_time(log).groupBy("hour_of_day").agg(*weekday_rates).fillna(0)


def peak_conversion_times(log: DataFrame, top: int = 3) -> DataFrame:
    """Return each weekday's top hours by conversion rate, with their lift over the overall rate."""
    # Collect the cells (at most 168) into one row to get the overall rate without a second scan.
    week_summary = conversion_by_time(log).agg(
        percent(F.sum("conversions"), F.sum("total_events")).alias("overall_rate"),
        collect_list(struct("*")).alias("cells"),
    )
    cells = week_summary.select("overall_rate", inline("cells"))
    rank_window = Window.partitionBy("day_of_week").orderBy(
        desc("conversion_rate"), desc("total_events"), "hour_of_day"
    )
    return cells.select(
        "day_of_week",
        row_number().over(rank_window).alias("peak_rank"),
        "hour_of_day",
        "total_events",
        "conversions",
        "conversion_rate",
        try_divide("conversion_rate", "overall_rate").alias("lift"),
    ).where(col("peak_rank") <= top)
