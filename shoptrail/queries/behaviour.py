"""Session-level and user-level behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audit, carts, sessions, users, visits
from shoptrail.queries.preparation import (
    ENRICHED_EVENTS_SQL,
    LOWERED_LOG_SQL,
    SESSION_SUMMARY_SQL,
)
from shoptrail.sources.tables import load

SESSION_EXAMPLES_SQL = f"""
SELECT session_id, user_id, pageview_count, click_count, add_to_cart_count,
    session_duration_minutes, avg_time_spent, is_weekend, hour, is_returning_user,
    device_type, referrer, page_category, if(purchase_count > 0, 1, 0) AS converted
FROM ({ENRICHED_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_seq) = 1
"""


def session_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per session with the features for conversion prediction."""
    return sessions.session_examples(load(spark, data_dir, "click_log"))


_BEHAVIOUR_METRICS_SQL = """
    avg(session_event_count) AS avg_events_per_session,
    avg(pageview_count) AS avg_pageviews_per_session, avg(click_count) AS avg_clicks_per_session,
    avg(add_to_cart_count) AS avg_add_to_cart_per_session,
    sum(purchase_count)::BIGINT AS total_purchases,
    avg(coalesce(avg_time_spent, 0)) AS avg_time_spent,
    avg(coalesce(session_duration_minutes, 0)) AS avg_session_duration,
    avg(if(pageview_count = 1, 1, 0)) AS bounce_rate, count(DISTINCT session_id) AS session_count
"""

USER_PROFILE_SQL = f"""
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, device_type) AS on_device,
        count(*) OVER (PARTITION BY user_id, referrer) AS from_referrer
    FROM ({ENRICHED_EVENTS_SQL})
)
SELECT user_id, {_BEHAVIOUR_METRICS_SQL},
    first(device_type ORDER BY on_device DESC, device_type) AS most_used_device,
    first(referrer ORDER BY from_referrer DESC, referrer) AS most_common_referrer
FROM events GROUP BY user_id
"""


def overflow_safe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profiles used for model training, with overflow-safe sums."""
    return users.user_profile(load(spark, data_dir, "click_log"))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event-weighted behaviour metrics and most frequent device and referrer."""
    return users.with_bigint_purchases(overflow_safe_profiles(spark, data_dir))


USER_PROFILE_BY_SESSION_SQL = f"""
SELECT user_id, {_BEHAVIOUR_METRICS_SQL}
FROM (SELECT DISTINCT coalesce(user_id, 'unknown') AS user_id, session_id FROM click_log)
JOIN ({SESSION_SUMMARY_SQL}) USING (session_id)
GROUP BY user_id
"""


def user_profile_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's behaviour metrics with all sessions weighted equally."""
    return users.user_profile_by_session(load(spark, data_dir, "click_log"))


USER_EVENT_COUNTS_SQL = """
WITH events AS (
    SELECT coalesce(user_id, 'unknown') AS user_id, coalesce(lower(event_type), 'unknown') AS kind
    FROM click_log
), counts AS (
    SELECT user_id, histogram(kind) AS n, (
        SELECT coalesce(list(DISTINCT kind ORDER BY kind), []) FROM events
        WHERE kind NOT IN ('page_view', 'click', 'add_to_cart', 'purchase')) AS other_types
    FROM events GROUP BY user_id
)
SELECT user_id, coalesce(n['page_view'], 0)::BIGINT AS page_view,
    coalesce(n['click'], 0)::BIGINT AS click, coalesce(n['add_to_cart'], 0)::BIGINT AS add_to_cart,
    coalesce(n['purchase'], 0)::BIGINT AS purchase, other_types,
    [coalesce(n[kind], 0)::BIGINT FOR kind IN other_types] AS other_counts
FROM counts
"""


def user_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event counts, pivoted by event type."""
    return users.user_event_pivot(load(spark, data_dir, "click_log"))


RETURNING_SESSIONS_SQL = f"""
WITH visits AS (
    SELECT user_id, session_id, min(timestamp) AS started_at,
        max(if(event_type = 'purchase', 1, 0)) AS converted
    FROM ({LOWERED_LOG_SQL})
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT user_id, session_id, started_at, row_number() OVER in_time AS visit_number,
    if(row_number() OVER in_time > 1, 1, 0) AS is_return,
    date_diff('microsecond', lag(started_at) OVER in_time, started_at) / 36e8
        AS hours_since_previous,
    converted
FROM visits WINDOW in_time AS (PARTITION BY user_id ORDER BY started_at, session_id)
"""


def returning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's sessions chronologically and flag return visits."""
    return visits.returning_sessions(load(spark, data_dir, "click_log"))


# Events with a non-null session ID and timestamp, numbered chronologically within each session.
SESSION_STEPS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, event_seq) AS step
FROM ({LOWERED_LOG_SQL}) WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
"""

ABANDONED_CARTS_SQL = f"""
WITH steps AS (
    SELECT *, max(if(event_type = 'purchase', step, 0)) OVER (PARTITION BY session_id) AS bought_at
    FROM ({SESSION_STEPS_SQL})
)
SELECT session_id, last(user_id ORDER BY step) FILTER (event_type = 'add_to_cart') AS user_id,
    count(*) FILTER (event_type = 'add_to_cart') AS adds,
    count(*) FILTER (event_type = 'remove_from_cart') AS removes,
    max(timestamp) FILTER (event_type = 'add_to_cart') AS last_add_at,
    arg_max(coalesce(page_category, 'unknown'), step) AS exit_page,
    if(max(bought_at) > 0, 1, 0) AS bought_before
FROM steps WHERE step > bought_at GROUP BY session_id HAVING adds > removes
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that ended with items still in the cart."""
    return carts.abandoned_carts(load(spark, data_dir, "click_log"))


SESSION_AUDIT_SQL = """
WITH marked AS (
    SELECT *, max(timestamp) OVER (PARTITION BY session_id ORDER BY event_seq) AS latest_so_far
    FROM click_log WHERE session_id IS NOT NULL
)
SELECT session_id, count(*) AS event_count, count(DISTINCT user_id) AS users,
    count(*) FILTER (timestamp < latest_so_far) AS late_events,
    count(*) - count(DISTINCT (user_id, timestamp, page_category, page_url, event_type,
        device_type, referrer, time_spent, ip_address, browser)) AS repeated_events
FROM marked GROUP BY session_id HAVING users > 1 OR late_events > 0 OR repeated_events > 0
"""


def session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with multiple users, out-of-order events or duplicate events."""
    return audit.session_audit(load(spark, data_dir, "click_log"))


LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, nullif(session_id, 'unknown') AS session_id
    FROM click_log WHERE user_id <> 'unknown'
), links AS (
    SELECT DISTINCT a.user_id AS near, b.user_id AS far
    FROM members a JOIN members b USING (session_id)
), reachable(user_id, near) AS (
    SELECT user_id, user_id FROM members
    UNION SELECT user_id, far FROM reachable JOIN links USING (near)
)
SELECT user_id, min(near) AS group_id, count(DISTINCT near) AS group_size
FROM reachable GROUP BY user_id
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of users whose profiles overlap through shared sessions."""
    return audit.linked_user_groups(load(spark, data_dir, "click_log"))
