"""Reports on user segments.

``segments`` has one row per user_id with its cluster. It grows with the log, so it never gets a
broadcast hint; instead, the other side is pre-aggregated to a few rows per user before each join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    isnotnull,
    max_by,
    row_number,
    try_divide,
    zeroifnull,
)

from shoptrail.functions.numbers import percent
from shoptrail.functions.text import category, user_id_or_unknown
from shoptrail.operators.sessions import (
    is_bounced,
    is_converted,
    first_by_arrival,
    session_summary,
)
from shoptrail.operators.sheets import ID_HINTS, resolve_column

# Column names that clustering tools use for the segment id.
_SEGMENT_COLUMN_ALIASES = ("cluster", "prediction")


def standardize_segments(table: DataFrame) -> DataFrame:
    """Normalize segment assignments to user_id and cluster, resolving common column aliases."""
    segment_column = next(
        (name for name in _SEGMENT_COLUMN_ALIASES if name in table.columns), None
    )
    if segment_column is None:
        raise ValueError(
            f"Segments need a column named cluster or prediction: {table.columns}"
        )
    return resolve_column(table, "user_id", ID_HINTS).select(
        col("user_id").cast("string"),
        col(segment_column).cast("bigint").alias("cluster"),
    )


def with_segment_names(table: DataFrame, segment_names: DataFrame) -> DataFrame:
    """Add cluster_name, using the last name listed and defaulting to 'Cluster <number>'."""
    latest_names = (
        segment_names.where(isnotnull("cluster_name"))
        .groupBy(col("cluster_id").alias("cluster"))
        .agg(max_by("cluster_name", "row_no").alias("cluster_name"))
    )
    name = coalesce("cluster_name", format_string("Cluster %d", "cluster"))
    return table.join(latest_names, "cluster", "left").withColumn("cluster_name", name)


def default_segment_names(segments: DataFrame) -> DataFrame:
    """Build a lookup table that names each segment 'Cluster <number>'."""
    clusters = segments.select(
        col("cluster").cast("bigint").alias("cluster_id")
    ).distinct()
    return clusters.select(
        col("cluster_id").alias("row_no"),
        "cluster_id",
        format_string("Cluster %d", "cluster_id").alias("cluster_name"),
    )


def merge_segment_page_counts(counts: DataFrame) -> DataFrame:
    """Combine partial counts into one row per cluster and page category."""
    return counts.groupBy("cluster", "page_category").agg(
        F.sum("event_count").alias("event_count"), F.max("last_seen").alias("last_seen")
    )


def segment_page_counts(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the event count and latest event time per segment and page category."""
    user_counts = log.groupBy(user_id_or_unknown(), category("page_category")).agg(
        count("*").alias("event_count"), F.max("timestamp").alias("last_seen")
    )
    return merge_segment_page_counts(user_counts.join(segments, "user_id"))


def segment_page_ranking(
    log: DataFrame, segments: DataFrame, segment_names: DataFrame
) -> DataFrame:
    """Rank page categories by event count within each segment, and add segment names."""
    rank_window = Window.partitionBy("cluster").orderBy(
        desc("event_count"), "page_category"
    )
    counts = segment_page_counts(log, segments).drop("last_seen")
    ranked = counts.withColumn("page_rank", row_number().over(rank_window))
    return with_segment_names(ranked, segment_names)


def segment_top_pages(
    log: DataFrame, segments: DataFrame, segment_names: DataFrame, top: int = 5
) -> DataFrame:
    """Return each segment's top page categories. Segments that share a name are not merged."""
    return (
        segment_page_ranking(log, segments, segment_names)
        .where(col("page_rank") <= top)
        .select("cluster", "page_rank", "page_category", "event_count", "cluster_name")
    )


def session_summary_with_user(log: DataFrame) -> DataFrame:
    """Return the session summary with the user_id of each session's first ingested event."""
    return session_summary(
        log, first_by_arrival(user_id_or_unknown())["user_id"].alias("user_id")
    )


def segment_scorecard(
    log: DataFrame, segments: DataFrame, segment_names: DataFrame
) -> DataFrame:
    """Compute size, session duration, bounce and conversion rates per segment, even if inactive."""
    user_metrics = (
        session_summary_with_user(log)
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.sum("purchase_count").alias("purchases"),
            F.sum("session_duration_minutes").alias("minutes"),
            count("session_duration_minutes").alias("timed_sessions"),
            count_if(is_bounced()).alias("bounces"),
            count_if(is_converted()).alias("conversions"),
        )
    )
    segment_metrics = (
        segments.join(user_metrics, "user_id", "left")
        .groupBy("cluster")
        .agg(
            count("*").alias("members"),
            count("sessions").alias("active_users"),
            zeroifnull(F.sum("sessions")).alias("sessions"),
            zeroifnull(F.sum("purchases")).alias("purchases"),
            try_divide(F.sum("minutes"), F.sum("timed_sessions")).alias(
                "avg_duration_minutes"
            ),
            percent(F.sum("bounces"), F.sum("sessions")).alias("bounce_rate"),
            percent(F.sum("conversions"), F.sum("sessions")).alias("conversion_rate"),
        )
    )
    return with_segment_names(segment_metrics, segment_names).select(
        "cluster", "cluster_name", *segment_metrics.columns[1:]
    )
