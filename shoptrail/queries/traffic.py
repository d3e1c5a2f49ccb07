"""Exact and approximate traffic metrics by channel, day and page."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import acquisition, sketches, traffic
from shoptrail.queries.preparation import LOWERED_LOG_SQL, SESSION_SUMMARY_SQL
from shoptrail.sources.tables import load

# Each session's summary and outcomes, with attributes taken from its first logged event.
SESSION_OUTCOMES_SQL = f"""
SELECT summary.*, coalesce(user_id, 'unknown') AS user_id,
    coalesce(device_type, 'unknown') AS device_type, coalesce(referrer, 'unknown') AS referrer,
    if(pageview_count = 1, 1, 0) AS bounced, if(purchase_count > 0, 1, 0) AS converted
FROM ({SESSION_SUMMARY_SQL}) summary JOIN ({LOWERED_LOG_SQL}) USING (session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_seq) = 1
"""

CHANNEL_CONVERSION_SQL = f"""
SELECT CASE grouping(s.device_type, s.referrer)
        WHEN 0 THEN 'device_referrer' WHEN 1 THEN 'device' WHEN 2 THEN 'referrer' ELSE 'total'
    END AS level,
    coalesce(s.device_type, 'All') AS device_type, coalesce(s.referrer, 'All') AS referrer,
    count(*) AS sessions, sum(converted)::BIGINT AS converted_sessions,
    100 * avg(converted) AS conversion_rate, 100 * avg(bounced) AS bounce_rate
FROM ({SESSION_OUTCOMES_SQL}) s GROUP BY CUBE (s.device_type, s.referrer) HAVING sessions > 0
"""


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and bounce rates by device and referrer, with subtotals and a total."""
    return traffic.channel_conversion(load(spark, data_dir, "click_log"))


DAILY_SESSION_KPIS_SQL = f"""
WITH sessions AS (
    SELECT *, session_start::DATE AS session_date FROM ({SESSION_OUTCOMES_SQL})
), reach AS (
    SELECT session_date, count(*) AS event_count, count(DISTINCT e.user_id) AS users
    FROM sessions JOIN click_log e USING (session_id) GROUP BY ALL
)
SELECT session_date, count(*) AS sessions, event_count, users, 100 * avg(bounced) AS bounce_rate,
    100 * avg(converted) AS conversion_rate, avg(session_duration_minutes) AS avg_duration_minutes,
    median(session_duration_minutes) AS median_duration_minutes
FROM sessions JOIN reach USING (session_date) GROUP BY session_date, event_count, users
"""


def daily_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session and user counts, bounce and conversion rates, and session duration."""
    return traffic.daily_session_kpis(load(spark, data_dir, "click_log"))


LANDING_PAGES_SQL = f"""
WITH landings AS (
    SELECT session_id,
        if(page_url IS NULL, 'unknown', split_part(page_url, '?', 1)) AS landing_page
    FROM click_log WHERE lower(event_type) = 'page_view'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY timestamp NULLS LAST, event_seq) = 1
)
SELECT landing_page, count(*) AS sessions, sum(bounced)::BIGINT AS bounces,
    sum(converted)::BIGINT AS converted_sessions, 100 * avg(bounced) AS bounce_rate,
    100 * avg(converted) AS conversion_rate
FROM landings JOIN ({SESSION_OUTCOMES_SQL}) USING (session_id) GROUP BY landing_page
"""


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session bounce and conversion rates by landing page."""
    return traffic.landing_page_performance(load(spark, data_dir, "click_log"))


TOP_URLS_SQL = f"""
WITH pages AS (
    SELECT coalesce(page_category, 'unknown') AS page_category, page_url, count(*) AS views,
        avg(time_spent) AS avg_time_spent, count(DISTINCT session_id) AS sessions,
        count(DISTINCT session_id) FILTER (purchase_count > 0) AS converted_sessions
    FROM ({LOWERED_LOG_SQL}) LEFT JOIN ({SESSION_SUMMARY_SQL}) USING (session_id)
    WHERE event_type = 'page_view' AND page_url IS NOT NULL GROUP BY 1, 2
)
SELECT page_category,
    row_number() OVER (PARTITION BY page_category ORDER BY views DESC, page_url)::INT AS url_rank,
    * EXCLUDE page_category
FROM pages QUALIFY url_rank <= 10
"""


def top_urls_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed URLs per page category, with time spent and conversions."""
    return traffic.top_urls_per_category(load(spark, data_dir, "click_log"))


USER_RETENTION_SQL = """
WITH cohorts AS (
    SELECT user_id, min(timestamp)::DATE AS cohort_date,
        count(*) OVER (PARTITION BY cohort_date) AS n
    FROM click_log WHERE user_id <> 'unknown' GROUP BY user_id
)
SELECT cohort_date, (timestamp::DATE - cohort_date)::INT AS days_later,
    count(DISTINCT user_id) AS users, 100 * users / max(n) AS retention_rate
FROM click_log JOIN cohorts USING (user_id) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first-seen date."""
    return acquisition.user_retention(load(spark, data_dir, "click_log"))


REFERRER_ATTRIBUTION_SQL = f"""
WITH visits AS (
    SELECT nullif(user_id, 'unknown') AS member, session_id, min(timestamp) AS started_at,
        first(coalesce(referrer, 'unknown') ORDER BY timestamp, event_seq) AS source,
        count(*) FILTER (event_type = 'purchase') AS n
    FROM ({LOWERED_LOG_SQL})
    WHERE session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), touches AS (
    SELECT n, [first(source) OVER so_far, source, coalesce(
        last(if(source IN ('direct', 'unknown', ''), NULL, source) IGNORE NULLS) OVER so_far,
        source)] AS credited
    FROM visits WINDOW so_far AS (
        PARTITION BY member, if(member IS NULL, session_id, '') ORDER BY started_at, session_id)
    UNION ALL SELECT 1, ['Unattributed', 'Unattributed', 'Unattributed'] FROM ({LOWERED_LOG_SQL})
    WHERE event_type = 'purchase' AND (session_id IS NULL OR timestamp IS NULL)
)
SELECT referrer, sum(if(rule = 1, n, 0))::BIGINT AS first_touch,
    sum(if(rule = 2, n, 0))::BIGINT AS last_touch,
    sum(if(rule = 3, n, 0))::BIGINT AS last_referred_touch
FROM (SELECT n, unnest(credited) AS referrer, unnest([1, 2, 3]) AS rule FROM touches WHERE n > 0)
GROUP BY referrer
"""


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to referrers by first touch, last touch and last non-direct touch."""
    return acquisition.referrer_attribution(load(spark, data_dir, "click_log"))


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of time spent, per event type and overall."""
    return sketches.approx_time_quantiles(load(spark, data_dir, "click_log"))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per day and page category, and rolling 7-day users."""
    return sketches.approx_daily_reach(load(spark, data_dir, "click_log"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sessions, users, IP addresses and URLs with at least 0.5% of events."""
    return sketches.approx_heavy_keys(load(spark, data_dir, "click_log"))
