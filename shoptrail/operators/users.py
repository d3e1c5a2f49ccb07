"""Per-user behaviour metrics. All anonymous visitors are grouped under the user 'unknown'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    map_from_entries,
    raise_error,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType

from shoptrail.functions.numbers import flag
from shoptrail.functions.text import (
    category,
    user_id_or_unknown,
    null_to_unknown,
    string_array_literal,
)
from shoptrail.operators.categories import collect_categories
from shoptrail.operators.funnel import STAGES
from shoptrail.operators.sessions import (
    is_bounced,
    merge_session_aggs,
    partial_session_aggs,
    summary_from_partial_aggs,
)
from shoptrail.operators.skew import HotKeys
from shoptrail.schema import UNKNOWN, build_schema
from shoptrail.sources.workspace import materialize

PROFILE_SCHEMA = build_schema(
    user_id=StringType(),
    avg_events_per_session=DoubleType(),
    avg_pageviews_per_session=DoubleType(),
    avg_clicks_per_session=DoubleType(),
    avg_add_to_cart_per_session=DoubleType(),
    total_purchases=DecimalType(38),
    avg_time_spent=DoubleType(),
    avg_session_duration=DoubleType(),
    bounce_rate=DoubleType(),
    session_count=LongType(),
    most_used_device=StringType(),
    most_common_referrer=StringType(),
)

# Maps each mode (most frequent value) column of a profile to its source column in the log.
MODE_COLUMNS = {"most_used_device": "device_type", "most_common_referrer": "referrer"}
PROFILE_NUMERIC_COLUMNS = tuple(
    name for name in PROFILE_SCHEMA.names[1:] if name not in MODE_COLUMNS
)

_SESSION_NUMERIC_COLUMNS = (
    "session_event_count",
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "purchase_count",
    "avg_time_spent",
    "session_duration_minutes",
)

# Grouping keys for pre-aggregating the log. Profiles need no finer grain.
ACTIVITY_KEYS = ("session_id", "user_id", *MODE_COLUMNS.values())


def _aggregate_user_metrics(user_sessions: DataFrame) -> DataFrame:
    """Aggregate weighted session metrics per user, given one row per user and session."""
    weight = col("weight")

    def weighted_mean(metric: Column) -> Column:
        return F.sum(weight.cast("double") * metric) / F.sum(weight)

    purchases = F.sum(weight.cast("decimal(17,0)") * col("purchase_count"))
    is_known_session = null_to_unknown("session_id") != UNKNOWN
    return (
        user_sessions.fillna(0)
        .groupBy("user_id")
        .agg(
            weighted_mean(col("session_event_count")).alias("avg_events_per_session"),
            weighted_mean(col("pageview_count")).alias("avg_pageviews_per_session"),
            weighted_mean(col("click_count")).alias("avg_clicks_per_session"),
            weighted_mean(col("add_to_cart_count")).alias(
                "avg_add_to_cart_per_session"
            ),
            purchases.alias("total_purchases"),
            weighted_mean(col("avg_time_spent")).alias("avg_time_spent"),
            weighted_mean(col("session_duration_minutes")).alias(
                "avg_session_duration"
            ),
            weighted_mean(flag(is_bounced())).alias("bounce_rate"),
            (count_if(is_known_session) + F.max(flag(~is_known_session))).alias(
                "session_count"
            ),
        )
    )


def _compute_user_modes(activity: DataFrame) -> DataFrame:
    """Return each user's most frequent device and referrer, breaking ties by lowest code point."""
    counts = (
        activity.unpivot(
            ["user_id", "weight"], list(MODE_COLUMNS.values()), "column", "value"
        )
        .groupBy("user_id", "column", "value")
        .agg(F.sum("weight").alias("count"))
    )
    sort_key = struct(-col("count"), "value")
    return counts.groupBy("user_id").agg(
        *[
            F.min(when(col("column") == source_column, sort_key))["value"].alias(
                mode_column
            )
            for mode_column, source_column in MODE_COLUMNS.items()
        ]
    )


def user_activity(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the log by ``ACTIVITY_KEYS`` into an event count (``weight``) and ``extra_aggs``."""
    keys = "session_id", user_id_or_unknown(), *map(category, MODE_COLUMNS.values())
    return log.groupBy(*keys).agg(count("*").alias("weight"), *extra_aggs)


def _summarize_activity_sessions(activity: DataFrame) -> DataFrame:
    session_activity = activity.where(isnotnull("session_id"))
    return summary_from_partial_aggs(
        session_activity.groupBy("session_id").agg(*merge_session_aggs())
    )


def profile_from_activity(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build profiles from each user's complete activity and the matching session summaries."""
    weights = activity.groupBy("user_id", "session_id").agg(
        F.sum("weight").alias("weight")
    )
    user_sessions = HotKeys.find(activity, "session_id").join(weights, sessions, "left")
    return _aggregate_user_metrics(user_sessions).join(
        _compute_user_modes(activity), "user_id"
    )


def user_profile(log: DataFrame) -> DataFrame:
    """Compute each user's behaviour metrics and modes, weighting every event equally.

    Each event carries its session's metrics, so long sessions weigh more, and total_purchases
    counts a purchase once for each of the user's events in that session. That total grows
    quadratically with session size, so it is stored as a decimal. The log is scanned once.
    """
    activity = materialize(user_activity(log, *partial_session_aggs()))
    return profile_from_activity(activity, _summarize_activity_sessions(activity))


def user_profile_from_enriched(events: DataFrame) -> DataFrame:
    """Compute the same rows as ``user_profile`` from events enriched with session metrics."""
    user_sessions = events.groupBy(
        "user_id", "session_id", *_SESSION_NUMERIC_COLUMNS
    ).agg(count("*").alias("weight"))
    return _aggregate_user_metrics(user_sessions).join(
        _compute_user_modes(events.withColumn("weight", lit(1))), "user_id"
    )


def user_profile_by_session(log: DataFrame) -> DataFrame:
    """Compute each user's behaviour metrics, counting each session and each purchase once."""
    events = log.where(isnotnull("session_id"))
    activity = materialize(
        events.groupBy(user_id_or_unknown(), "session_id").agg(*partial_session_aggs())
    )
    unit_weights = activity.select("user_id", "session_id", lit(1).alias("weight"))
    user_sessions = HotKeys.find(activity, "session_id").join(
        unit_weights, _summarize_activity_sessions(activity)
    )
    return with_bigint_purchases(_aggregate_user_metrics(user_sessions))


def with_bigint_purchases(profiles: DataFrame) -> DataFrame:
    """Cast total_purchases to bigint for consumers that need it, raising an error on overflow."""
    overflow_message = format_string(
        "The total_purchases of %s, %s, do not fit a bigint",
        "user_id",
        "total_purchases",
    )
    total = coalesce(
        col("total_purchases").try_cast("bigint"), raise_error(overflow_message)
    )
    return profiles.withColumn("total_purchases", total)


def user_event_pivot(log: DataFrame) -> DataFrame:
    """Pivot each user's event counts to a column per funnel type and parallel arrays for the rest.

    The arrays keep the schema stable regardless of which event types the log contains.
    """
    funnel_types = [stage.event_type for stage in STAGES]
    events = log.select(user_id_or_unknown(), category("event_type"))
    other_types_df = (
        events.where(~col("event_type").isin(funnel_types))
        .select("event_type")
        .distinct()
    )
    other_types = sorted(row.event_type for row in collect_categories(other_types_df))

    def get_event_count(event_type: Column) -> Column:
        return zeroifnull(try_element_at("counts", event_type))

    return (
        events.groupBy("user_id", "event_type")
        .count()
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("event_type", "count"))).alias(
                "counts"
            )
        )
        .withColumn("other_types", string_array_literal(other_types))
        .select(
            "user_id",
            *[
                get_event_count(lit(event_type)).alias(event_type)
                for event_type in funnel_types
            ],
            "other_types",
            transform("other_types", get_event_count).alias("other_counts"),
        )
    )
