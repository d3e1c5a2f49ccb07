"""Streaming jobs replayed over historical data in batches, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries.conversion import fit_and_reload_scorer
from shoptrail.queries.deliveries import LATEST_VERSIONS_SQL, PERIOD_FUNNEL_COLUMNS_SQL
from shoptrail.queries.funnels import CONVERSION_BY_TIME_SQL
from shoptrail.queries.preparation import ENRICHED_EXPORT_SQL, SESSION_SUMMARY_SQL
from shoptrail.queries.segments import SEGMENT_PAGE_COUNTS_SQL
from shoptrail.sources.tables import load
from shoptrail.sources.workspace import RunFolder
from shoptrail.streaming import export_jobs, feed_jobs, log_jobs
from shoptrail.streaming.replay import replay_in_batches

CLEAN_EXPORT_SQL = f"""
SELECT event_seq, user_id, session_id, timestamp, page_category, page_url, event_type, device_type,
    referrer, time_spent, ip_address, browser, hour, day, day_of_week, is_weekend, page_domain
FROM ({ENRICHED_EXPORT_SQL})
"""


def stream_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and clean export lines as they arrive, appending them to an event table."""
    job = export_jobs.CleanExport(spark, RunFolder.fresh(spark, "stream_clean_export"))
    return replay_in_batches(job, load(spark, data_dir, "click_export"), "line_id")


FLAGGED_SESSIONS_SQL = f"""
SELECT *, if(pageview_count = 1, 1, 0) AS is_bounce, if(purchase_count > 0, 1, 0) AS converted
FROM ({SESSION_SUMMARY_SQL})
"""


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each session's counts and duration from the event stream."""
    job = log_jobs.LiveSessions(spark, RunFolder.fresh(spark, "stream_session_summary"))
    return replay_in_batches(job, load(spark, data_dir, "click_log"), "event_seq")


HOURLY_FUNNEL_SQL = f"""
SELECT date_trunc('hour', timestamp) AS window_start, {PERIOD_FUNNEL_COLUMNS_SQL}
FROM click_log WHERE timestamp IS NOT NULL GROUP BY 1
"""


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain funnel metrics over hourly tumbling event-time windows."""
    job = log_jobs.LiveHourlyFunnel(
        spark, RunFolder.fresh(spark, "stream_hourly_funnel")
    )
    return replay_in_batches(job, load(spark, data_dir, "click_log"), "event_seq")


SEGMENT_ACTIVITY_SQL = f"""
SELECT cluster, page_category, cluster_name, event_count, last_seen FROM ({SEGMENT_PAGE_COUNTS_SQL})
"""


def stream_segment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running event counts per stored segment and page category."""
    job = log_jobs.LiveSegmentPages(
        spark,
        RunFolder.fresh(spark, "stream_segment_pages"),
        segments=load(spark, data_dir, "prior_segments"),
        names=load(spark, data_dir, "segment_names"),
    )
    return replay_in_batches(job, load(spark, data_dir, "click_log"), "event_seq")


IDLE_VISITS_SQL = """
WITH marked AS (
    SELECT *, if(timestamp - lag(timestamp) OVER in_time > INTERVAL 30 MINUTE, 1, 0) AS after_pause
    FROM click_log WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY timestamp, event_seq)
), numbered AS (
    SELECT *, sum(after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM marked
)
SELECT user_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(*) AS event_count,
    count(*) FILTER (lower(event_type) = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""


def stream_idle_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    job = log_jobs.LiveVisits(spark, RunFolder.fresh(spark, "stream_idle_visits"))
    return replay_in_batches(job, load(spark, data_dir, "click_log"), "event_seq")


FEED_CONVERSION_BY_TIME_SQL = f"""
WITH click_log AS ({LATEST_VERSIONS_SQL}) FROM ({CONVERSION_BY_TIME_SQL})
"""


def stream_feed_conversion_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain purchase rates by hour and weekday from a feed with duplicates and corrections."""
    run_folder = RunFolder.fresh(spark, "stream_feed_conversion_by_time")
    job = feed_jobs.LiveConversionByTime(spark, run_folder)
    return replay_in_batches(job, load(spark, data_dir, "click_feed"), "delivered_at")


def stream_session_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore new sessions with the saved conversion model as their events are delivered."""
    run_folder = RunFolder.fresh(spark, "stream_session_scoring")
    scorer = fit_and_reload_scorer(spark, data_dir, run_folder)
    job = feed_jobs.LiveSessionScores(
        spark, run_folder, scorer, load(spark, data_dir, "click_log")
    )
    return replay_in_batches(job, load(spark, data_dir, "click_feed"), "delivered_at")
