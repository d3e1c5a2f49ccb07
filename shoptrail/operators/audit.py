"""Data quality checks for issues that distort session and user metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit

from shoptrail.operators.components import connected_components
from shoptrail.operators.ordering import OrderedGroups, preceding_max
from shoptrail.operators.skew import HotKeys, salted_join
from shoptrail.schema import LOG_SCHEMA, UNKNOWN


def session_audit(log: DataFrame) -> DataFrame:
    """Return sessions with multiple users, out-of-order events or duplicate events.

    An event is late if one that arrived before it has a later timestamp. It is a duplicate if it
    matches another on every log column except event_seq.
    """
    events = log.where(isnotnull("session_id"))
    dedup_columns = [
        name for name in LOG_SCHEMA.names if name != "event_seq" and name in log.columns
    ]
    session_counts = (
        events.groupBy(dedup_columns)
        .count()
        .groupBy("session_id")
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct("user_id").alias("users"),
            F.sum(col("count") - 1).alias("repeated_events"),
        )
    )
    timestamped_events = events.select("session_id", "event_seq", "timestamp").dropna()
    late_counts = (
        OrderedGroups.of(
            timestamped_events,
            HotKeys.find(timestamped_events, "session_id"),
            ["event_seq"],
        )
        .look_back("latest_so_far", preceding_max(col("timestamp")))
        .rows()
        .where("timestamp < latest_so_far")
        .groupBy("session_id")
        .agg(count("*").alias("late_events"))
    )
    return (
        session_counts.join(late_counts, "session_id", "left")
        .fillna(0)
        .where("users > 1 OR late_events > 0 OR repeated_events > 0")
        .select("session_id", "event_count", "users", "late_events", "repeated_events")
    )


def linked_user_groups(log: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared sessions.

    Null and 'unknown' ids create no edges. Each user is linked to the session's minimum user id
    rather than to every other user, so the edge count never exceeds the event count.
    """
    user_events = log.where(col("user_id") != UNKNOWN).select("session_id", "user_id")
    session_events = user_events.where(col("session_id") != UNKNOWN)
    session_users = session_events.distinct()
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("lowest"), count("*").alias("users"))
        .where("users > 1")
    )
    edges = HotKeys.find(session_events, "session_id").join(
        session_users, shared_sessions
    )
    groups = connected_components(edges.select("user_id", "lowest")).toDF(
        "user_id", "group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        user_events.select("user_id")
        .distinct()
        .join(salted_join(groups, group_sizes, "group_id"), "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
