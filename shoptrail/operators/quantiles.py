"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, sqrt, try_divide, when

from shoptrail.operators.ordering import OrderedGroups, preceding_sum
from shoptrail.operators.skew import HotKeys
from shoptrail.sources.workspace import materialize


def _interpolate_quantile(column: str, probability: float) -> Column:
    position = (col("size") - 1) * probability
    lower = F.max(when(col("below") <= floor(position), col(column)))
    upper = F.max(when(col("below") <= ceil(position), col(column)))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def summary_stat_aggs(column: str) -> list[Column]:
    """Build count, mean, sample stddev, min and max aggregates for ``exact_quantiles``."""
    min_value = F.min(column)
    max_value = F.max(column)
    sum_of_squares = F.sum(col("count") * (col(column) - col("_mean")) ** 2)
    # Rounding error in the mean must not give identical values a nonzero standard deviation.
    adjusted_sum_of_squares = when(max_value - min_value == 0, 0).otherwise(
        sum_of_squares
    )
    return [
        F.sum("count").alias("n"),
        F.max("_mean").alias("mean"),
        sqrt(try_divide(adjusted_sum_of_squares, F.sum("count") - 1)).alias("stddev"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    *extra: Column
) -> DataFrame:
    """Return one row per group with non-null values, and a quantile column per named probability.

    A quantile is the value at position ``probability * (n - 1)`` of the sorted values, using
    linear interpolation. Spark's ``percentile`` gives the same result but holds all of a group's
    distinct values in one task's memory; here they are counted and ranked in parallel.

    ``extra`` aggregates are computed in the same pass. Their input has one row per distinct
    value, with its ``count`` and its group's ``_mean``.
    """
    counts = materialize(df.where(isnotnull(column)).groupBy(*keys, column).count())
    hot_keys = HotKeys.find(counts, *keys)
    ranked = OrderedGroups.of(counts, hot_keys, [column]).look_back(
        "below", preceding_sum(col("count"))
    )
    size = F.sum("count")
    total = F.sum(col("count").cast("double") * col(column))
    group_stats = counts.groupBy(*keys).agg(
        size.alias("size"), (total / size).alias("_mean")
    )
    quantiles = [
        _interpolate_quantile(column, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        hot_keys.join(ranked.rows(), group_stats).groupBy(*keys).agg(*quantiles, *extra)
    )
