"""Traffic metrics by channel, date, landing page and URL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from shoptrail.functions.numbers import nan_to_null, percent
from shoptrail.functions.text import (
    category,
    is_event,
    null_to_unknown,
    strip_query_string,
)
from shoptrail.operators.key_sets import KeySet
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.sessions import (
    is_bounced,
    converted_sessions,
    is_converted,
    first_by_arrival,
    session_summary,
)
from shoptrail.operators.skew import HotKeys
from shoptrail.schema import PAGE_VIEW, PURCHASE, TIME_ORDER_COLUMNS
from shoptrail.sources.workspace import materialize

# Aggregation levels of the device and referrer cube, indexed by Spark's grouping ID.
_CHANNEL_LEVELS = ["device_referrer", "device", "referrer", "total"]


def _session_outcome_aggs() -> list[Column]:
    """Return session count, bounce and conversion aggregates over session summaries."""
    sessions = count("*")
    bounces = count_if(is_bounced())
    conversions = count_if(is_converted())
    return [
        sessions.alias("sessions"),
        bounces.alias("bounces"),
        conversions.alias("converted_sessions"),
        percent(bounces, sessions).alias("bounce_rate"),
        percent(conversions, sessions).alias("conversion_rate"),
    ]


def channel_conversion(log: DataFrame) -> DataFrame:
    """Compute conversion and bounce rates by device and referrer, with subtotals.

    Each session is attributed to its first logged device and referrer.
    """
    channel = first_by_arrival("device_type", "referrer").alias("channel")
    return (
        session_summary(log, channel)
        .select("*", "channel.*")
        .withColumns({name: category(name) for name in ("device_type", "referrer")})
        .cube("device_type", "referrer")
        .agg(
            lit(_CHANNEL_LEVELS)[grouping_id()].alias("level"), *_session_outcome_aggs()
        )
        .fillna("All")
        .select(
            "level",
            "device_type",
            "referrer",
            "sessions",
            "converted_sessions",
            "conversion_rate",
            "bounce_rate",
        )
    )


def daily_session_kpis(log: DataFrame) -> DataFrame:
    """Compute session, user, bounce, conversion and duration metrics by session start date."""
    sessions = materialize(
        session_summary(log)
        .where(isnotnull("session_start"))
        .select(
            "session_id",
            to_date("session_start").alias("session_date"),
            "session_event_count",
            "pageview_count",
            "purchase_count",
            "session_duration_minutes",
        )
    )
    totals = sessions.groupBy("session_date").agg(
        *_session_outcome_aggs(),
        F.sum("session_event_count").alias("event_count"),
        avg("session_duration_minutes").alias("avg_duration_minutes"),
    )
    medians = exact_quantiles(
        sessions,
        ["session_date"],
        "session_duration_minutes",
        {"median_duration_minutes": 0.5},
    )
    session_users = log.select("session_id", "user_id").dropna()
    user_counts = (
        HotKeys.find(session_users, "session_id")
        .join(session_users.distinct(), sessions)
        .groupBy("session_date")
        .agg(count_distinct("user_id").alias("users"))
    )
    return (
        totals.join(medians, "session_date")
        .join(user_counts, "session_date", "left")
        .select(
            "session_date",
            "sessions",
            "event_count",
            zeroifnull("users").alias("users"),
            "bounce_rate",
            "conversion_rate",
            "avg_duration_minutes",
            "median_duration_minutes",
        )
    )


def landing_page_performance(log: DataFrame) -> DataFrame:
    """Compute bounce and conversion rates by landing page.

    The landing page is the URL of a session's earliest page view, without its query string.
    """
    nulls_last_sort_key = struct(isnull("timestamp"), *TIME_ORDER_COLUMNS, "page_url")
    first_view = F.min(when(is_event(PAGE_VIEW), nulls_last_sort_key)).alias(
        "first_view"
    )
    return (
        session_summary(log.where(is_event(PAGE_VIEW) | is_event(PURCHASE)), first_view)
        .where(isnotnull("first_view"))
        .groupBy(
            null_to_unknown(strip_query_string("first_view.page_url")).alias(
                "landing_page"
            )
        )
        .agg(*_session_outcome_aggs())
    )


def top_urls_per_category(log: DataFrame, top: int = 10) -> DataFrame:
    """Return each category's most viewed URLs, with time spent, sessions and converted sessions.

    The top URLs are selected first so that only their sessions are joined to purchases.
    """
    page_keys = ["page_category", "page_url"]
    views = log.where(is_event(PAGE_VIEW) & isnotnull("page_url")).select(
        "event_seq", category("page_category"), "page_url", "session_id", "time_spent"
    )
    rank_window = Window.partitionBy("page_category").orderBy(desc("views"), "page_url")
    top_urls = materialize(
        views.groupBy(page_keys)
        .agg(
            count("*").alias("views"),
            avg(nan_to_null("time_spent")).alias("avg_time_spent"),
        )
        .withColumn("url_rank", row_number().over(rank_window))
        .where(col("url_rank") <= top)
    )
    session_counts = (
        KeySet(top_urls.select(page_keys))
        .keep(views)
        .select(*page_keys, "session_id")
        .distinct()
        .join(converted_sessions(log), "session_id", "left")
        .groupBy(page_keys)
        .agg(
            count("session_id").alias("sessions"),
            count("converted").alias("converted_sessions"),
        )
    )
    return top_urls.join(session_counts, page_keys).select(
        "page_category",
        "url_rank",
        "page_url",
        "views",
        "avg_time_spent",
        "sessions",
        "converted_sessions",
    )
