"""Single-pass estimates from fixed-size sketches, for logs too large to aggregate exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import nan_to_null
from shoptrail.functions.text import category

HEAVY_KEY_COLUMNS = ("session_id", "user_id", "ip_address", "page_url")

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2**14 registers give distinct counts a standard error below 1%.
_HLL_PRECISION = 14

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_KLL_SKETCH_SIZE = 8192

# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUP_COUNT = 256


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), _MERGE_GROUP_COUNT)


def approx_time_quantiles(log: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of time_spent, per event type and overall.

    Counts, minimums and maximums are exact, and each estimate has a rank error within 0.1%.
    The overall 'All' row is computed by merging the per-type sketches.
    """
    merged_sketches = (
        log.select(category("event_type"), nan_to_null("time_spent").alias("seconds"))
        .where(isnotnull("seconds"))
        .groupBy("event_type", _merge_group_id())
        .agg(
            count("*").alias("n"),
            F.min("seconds").alias("min_value"),
            F.max("seconds").alias("max_value"),
            kll_sketch_agg_double("seconds", _KLL_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("event_type")
        .agg(
            F.sum("n").alias("n"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(fraction)).alias(name)
        for name, fraction in _QUANTILES.items()
    ]
    return merged_sketches.select(
        "event_type", "n", "min_value", *estimates, "max_value"
    ).fillna("All")


def _distinct_sketch(column_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings, which are valid IDs.
    return hll_sketch_agg(
        when(isnotnull(column_name), xxhash64(column_name)), _HLL_PRECISION
    )


def approx_daily_reach(log: DataFrame) -> DataFrame:
    """Estimate distinct users, sessions and trailing 7-day users per date and page category.

    The 7-day count merges the daily sketches, so no event is read or shuffled twice.
    """
    daily_sketches = (
        log.where(isnotnull("timestamp"))
        .groupBy(to_date("timestamp").alias("day"), category("page_category"))
        .agg(
            count("*").alias("event_count"),
            _distinct_sketch("user_id").alias("user_sketch"),
            hll_sketch_estimate(_distinct_sketch("session_id")).alias("sessions"),
        )
        .withColumn("users", hll_sketch_estimate("user_sketch"))
    )
    same_day_aggs = [
        F.max(when(col("days_later") == 0, col(name))).alias(name)
        for name in ("event_count", "users", "sessions")
    ]
    return (
        daily_sketches.withColumn("days_later", expr("explode(sequence(0, 6))"))
        .groupBy(
            date_add("day", col("days_later")).alias("event_date"), "page_category"
        )
        .agg(
            *same_day_aggs,
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users_7d"),
        )
        .where(isnotnull("event_count"))
    )


def approx_heavy_keys(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the sessions, users, IP addresses and URLs in at least ``min_share`` of the rows.

    The count error is less than 10% of that share, so no heavy hitter is missed and no value
    below 80% of that share is reported.
    """
    error_tolerance = min_share / 10
    # A frequent-items sketch with m counters has an error of at most 3.5 n / m.
    num_counters = math.ceil(4 / error_tolerance)
    num_candidates = math.ceil(1 / (min_share - 2 * error_tolerance)) + 1
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    return (
        log.unpivot([], list(HEAVY_KEY_COLUMNS), "column_name", "value")
        .groupBy("column_name", _merge_group_id())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), expr(top_k_sql).alias("heaviest"))
        .select(
            "column_name", inline("heaviest").alias("value", "est_count"), "total_rows"
        )
        .where(isnotnull("value"))
        .where(col("est_count") >= col("total_rows") * (min_share - error_tolerance))
    )
