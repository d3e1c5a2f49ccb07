"""Queries that incrementally update tables from the feed of new, late and corrected events."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.deliveries import (
    apply_delivery,
    open_event_table,
    to_feed_schema,
)
from shoptrail.incremental.refresh import (
    DailyFunnelTable,
    DerivedTable,
    ProfileTable,
    SessionTable,
)
from shoptrail.operators.users import with_bigint_purchases
from shoptrail.queries.behaviour import USER_PROFILE_SQL
from shoptrail.queries.preparation import SESSION_SUMMARY_SQL
from shoptrail.sources.tables import load
from shoptrail.sources.workspace import RunFolder
from shoptrail.streaming.replay import split_into_ordered_batches

LATEST_VERSIONS_SQL = """
FROM click_feed QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY delivered_at DESC) = 1
"""

CURRENT_LOG_SQL = f"""
({LATEST_VERSIONS_SQL}) UNION ALL BY NAME (FROM click_log ANTI JOIN click_feed USING (event_seq))
"""


def _wrap_with_current_log(sql: str) -> str:
    """Wrap a query so that ``click_log`` refers to the log with the entire feed upserted."""
    return f"WITH merged AS ({CURRENT_LOG_SQL}) FROM (WITH click_log AS (FROM merged) FROM ({sql}))"


def upsert_click_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log, upsert the feed into it in batches, and return the updated log."""
    events = open_event_table(
        spark, RunFolder.fresh(spark, "upsert_click_feed").table("click_log")
    )
    events.overwrite(to_feed_schema(load(spark, data_dir, "click_log")))
    for batch in split_into_ordered_batches(
        load(spark, data_dir, "click_feed"), "delivered_at", 2
    ):
        apply_delivery(events, batch)
    return events.read()


def _build_and_refresh(
    spark: SparkSession, data_dir: str, derived_table: DerivedTable, out: RunFolder
) -> DataFrame:
    log = load(spark, data_dir, "click_log")
    derived_table.build(log)
    events = open_event_table(spark, out.table("click_log"), history=log)
    apply_delivery(events, load(spark, data_dir, "click_feed"), derived_table.refresh)
    return derived_table.read()


REFRESHED_SESSIONS_SQL = f"""
SELECT *, if(session_id IN (
    SELECT session_id FROM click_feed
    UNION SELECT session_id FROM click_log SEMI JOIN click_feed USING (event_seq)
), 1, 0) AS refreshed
FROM ({_wrap_with_current_log(SESSION_SUMMARY_SQL)})
"""


def refresh_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from the log, then recompute only sessions affected by the feed."""
    out = RunFolder.fresh(spark, "refresh_session_table")
    return _build_and_refresh(
        spark, data_dir, SessionTable(spark, out.table("sessions")), out
    )


REFRESHED_PROFILES_SQL = _wrap_with_current_log(USER_PROFILE_SQL)


def refresh_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles from the log, then recompute only users whose sessions the feed affects."""
    out = RunFolder.fresh(spark, "refresh_user_profiles")
    profiles = ProfileTable(spark, out.table("profiles"))
    return with_bigint_purchases(_build_and_refresh(spark, data_dir, profiles, out))


PERIOD_FUNNEL_COLUMNS_SQL = """
    count(*) FILTER (lower(event_type) = 'page_view') AS page_views,
    count(*) FILTER (lower(event_type) = 'click') AS click_events,
    count(*) FILTER (lower(event_type) = 'add_to_cart') AS cart_adds,
    count(*) FILTER (lower(event_type) = 'purchase') AS purchases,
    100 * purchases / nullif(page_views, 0) AS conversion_rate
"""

REFRESHED_DAILY_FUNNEL_SQL = f"""
SELECT timestamp::DATE AS event_date, {PERIOD_FUNNEL_COLUMNS_SQL}
FROM ({CURRENT_LOG_SQL}) WHERE timestamp IS NOT NULL GROUP BY 1
"""


def refresh_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily funnel from the log, then overwrite only dates affected by the feed."""
    out = RunFolder.fresh(spark, "refresh_daily_funnel")
    return _build_and_refresh(
        spark, data_dir, DailyFunnelTable(spark, out.table("funnel")), out
    )
