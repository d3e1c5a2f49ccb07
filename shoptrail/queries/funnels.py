"""Queries for funnel analysis and conversion rates by hour and day of week."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import funnel, timing
from shoptrail.plans import reporting
from shoptrail.queries.behaviour import SESSION_STEPS_SQL
from shoptrail.queries.preparation import LOWERED_LOG_SQL
from shoptrail.sources.tables import load
from shoptrail.sources.workspace import RunFolder

_STAGES_SQL = """
(VALUES (1, 'Page Views', 'page_view'), (2, 'Clicks', 'click'), (3, 'Add to Cart', 'add_to_cart'),
    (4, 'Purchase', 'purchase')) AS stages(stage_order, stage, event_type)
"""

CONVERSION_FUNNEL_SQL = f"""
SELECT *,
    100 * event_count / nullif(first(event_count) OVER (ORDER BY stage_order), 0) AS conversion_rate
FROM (
    SELECT stage_order, stage, count(event_seq) AS event_count
    FROM {_STAGES_SQL} LEFT JOIN ({LOWERED_LOG_SQL}) USING (event_type) GROUP BY ALL)
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event counts for the four funnel stages, each also as a percentage of page views."""
    out = RunFolder.fresh(spark, "conversion_funnel")
    return reporting.write_funnel(load(spark, data_dir, "click_log"), out)


FUNNEL_DROPOFF_SQL = f"""
WITH funnel AS ({CONVERSION_FUNNEL_SQL})
SELECT a.stage_order AS step, a.stage AS from_stage, b.stage AS to_stage,
    a.event_count AS from_count, b.event_count AS to_count, a.event_count - b.event_count AS dropoff
FROM funnel a JOIN funnel b ON b.stage_order = a.stage_order + 1
"""


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off in event count between consecutive funnel stages."""
    return funnel.funnel_dropoff(
        funnel.conversion_funnel(load(spark, data_dir, "click_log"))
    )


VISITOR_FUNNEL_SQL = f"""
SELECT *, 100 * users / nullif(first(users) OVER (ORDER BY stage_order), 0) AS user_rate,
    100 * sessions / nullif(first(sessions) OVER (ORDER BY stage_order), 0) AS session_rate
FROM (
    SELECT stage_order, stage, count(DISTINCT user_id) AS users,
        count(DISTINCT session_id) AS sessions
    FROM {_STAGES_SQL} LEFT JOIN ({LOWERED_LOG_SQL}) USING (event_type) GROUP BY ALL)
"""


def visitor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and sessions at each funnel stage."""
    return funnel.visitor_funnel(load(spark, data_dir, "click_log"))


ORDERED_FUNNEL_SQL = f"""
WITH RECURSIVE steps AS (
    FROM ({SESSION_STEPS_SQL}) JOIN {_STAGES_SQL} USING (event_type)
), reached AS (
    SELECT session_id, stage_order, min(step) AS step, min(timestamp) AS began,
        min(timestamp) AS arrived
    FROM steps WHERE stage_order = 1 GROUP BY ALL
    UNION ALL
    SELECT s.session_id, s.stage_order, min(s.step), min(r.began), min(s.timestamp)
    FROM reached r JOIN steps s
        ON s.session_id = r.session_id AND s.stage_order = r.stage_order + 1 AND s.step > r.step
    GROUP BY ALL
)
SELECT stage_order, stage, count(session_id) AS sessions,
    100 * count(session_id) / nullif((SELECT count(*) FROM reached WHERE stage_order = 1), 0)
        AS conversion_rate,
    avg(date_diff('microsecond', began, arrived)) / 1e6 AS avg_seconds
FROM {_STAGES_SQL} LEFT JOIN reached USING (stage_order) GROUP BY stage_order, stage
"""


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach each funnel stage in order, with the average time to reach it."""
    return funnel.ordered_session_funnel(load(spark, data_dir, "click_log"))


SEGMENT_FUNNEL_SQL = f"""
WITH per_segment AS (
    SELECT cluster, histogram(lower(event_type)) AS n, unnest([1, 2, 3, 4]) AS stage_order
    FROM click_log e JOIN prior_segments s ON s.user_id = coalesce(e.user_id, 'unknown')
    GROUP BY cluster
), counts AS (
    SELECT cluster, stage_order, stage, coalesce(n[event_type], 0)::BIGINT AS event_count
    FROM per_segment JOIN {_STAGES_SQL} USING (stage_order)
)
SELECT *, 100 * event_count / nullif(first(event_count) OVER in_order, 0) AS conversion_rate,
    event_count - lead(event_count) OVER in_order AS dropoff
FROM counts WINDOW in_order AS (PARTITION BY cluster ORDER BY stage_order)
"""


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event funnel, with conversion rates and drop-offs, for each stored segment."""
    return funnel.funnel_by_segment(
        load(spark, data_dir, "click_log"), load(spark, data_dir, "prior_segments")
    )


CONVERSION_BY_TIME_SQL = """
SELECT hour(timestamp)::INT AS hour_of_day, strftime(timestamp, '%a') AS day_of_week,
    count(*) AS total_events, count(*) FILTER (lower(event_type) = 'purchase') AS conversions,
    100 * conversions / total_events AS conversion_rate
FROM click_log WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def conversion_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, purchase count and conversion rate by hour and day of week."""
    return timing.conversion_by_time(load(spark, data_dir, "click_log"))


CONVERSION_HEATMAP_SQL = f"""
SELECT hour_of_day, coalesce(COLUMNS(* EXCLUDE hour_of_day), 0)
FROM (
    PIVOT ({CONVERSION_BY_TIME_SQL})
    ON lower(day_of_week) IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun')
    USING max(conversion_rate) GROUP BY hour_of_day)
"""


def conversion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion rate by hour of day, pivoted on day of week."""
    out = RunFolder.fresh(spark, "conversion_heatmap")
    return reporting.write_heatmap(load(spark, data_dir, "click_log"), out)


PEAK_TIMES_SQL = f"""
SELECT day_of_week,
    row_number() OVER (
        PARTITION BY day_of_week ORDER BY conversion_rate DESC, total_events DESC, hour_of_day
    )::INT AS peak_rank,
    hour_of_day, total_events, conversions, conversion_rate,
    conversion_rate / nullif(100 * sum(conversions) OVER () / sum(total_events) OVER (), 0) AS lift
FROM ({CONVERSION_BY_TIME_SQL}) QUALIFY peak_rank <= 3
"""


def peak_conversion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours by conversion rate for each day of the week."""
    return timing.peak_conversion_times(load(spark, data_dir, "click_log"))
