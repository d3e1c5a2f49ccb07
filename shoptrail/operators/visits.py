"""Return visit analysis and inactivity-based sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from shoptrail.functions.numbers import flag
from shoptrail.functions.text import is_event
from shoptrail.functions.times import seconds_between
from shoptrail.operators.ordering import OrderedGroups, previous_row, preceding_sum
from shoptrail.operators.skew import HotKeys
from shoptrail.schema import PURCHASE, build_schema
from shoptrail.sources.workspace import materialize

VISIT_SCHEMA = build_schema(
    user_id=StringType(),
    visit_start=TimestampNTZType(),
    visit_end=TimestampNTZType(),
    event_count=LongType(),
    purchases=LongType(),
)

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def returning_sessions(log: DataFrame) -> DataFrame:
    """Number each user's sessions chronologically, with the hours since the previous one began."""
    sessions = materialize(
        log.dropna(subset=["user_id", "session_id", "timestamp"])
        .groupBy("user_id", "session_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max(flag(is_event(PURCHASE))).alias("converted"),
        )
    )
    numbered_sessions = (
        OrderedGroups.of(
            sessions, HotKeys.find(sessions, "user_id"), ["started_at", "session_id"]
        )
        .look_back("earlier_visits", preceding_sum(lit(1)))
        .look_back("previous", previous_row("started_at"))
        .rows()
    )
    hours_since_previous = seconds_between("previous.started_at", "started_at") / 3600
    return numbered_sessions.select(
        "user_id",
        "session_id",
        "started_at",
        (col("earlier_visits") + 1).alias("visit_number"),
        flag(col("earlier_visits") > 0).alias("is_return"),
        hours_since_previous.alias("hours_since_previous"),
        "converted",
    )


def activity_spans(
    log: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Aggregate each user's events into partial visits, using tumbling windows of ``timeout``.

    Events in the same window always belong to the same visit. A user has at most one span per
    window, regardless of event volume.
    """
    elapsed_seconds = seconds_between(expr("TIMESTAMP_NTZ '2000-01-01'"), "timestamp")
    return (
        log.dropna(subset=["user_id", "timestamp"])
        .groupBy("user_id", floor(elapsed_seconds / timeout.total_seconds()))
        .agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            count("*").alias("event_count"),
            count_if(is_event(PURCHASE)).alias("purchases"),
        )
        .select(*VISIT_SCHEMA.names)
    )


def merge_spans(spans: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT) -> DataFrame:
    """Merge a user's spans and existing visits that overlap or are at most ``timeout`` apart.

    The window is safe from skew, as rows per user are bounded by elapsed time, not event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    previous_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = (
        seconds_between("busy_until", "visit_start") > timeout.total_seconds()
    )
    return (
        spans.withColumn("busy_until", previous_max_end)
        .withColumn("visit", F.sum(flag(is_new_visit)).over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit")
    )
