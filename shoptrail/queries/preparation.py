"""Queries that ingest, profile, clean and export the click log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import profiling, sessions
from shoptrail.plans import preprocessing
from shoptrail.sources.csv_files import read_log_csv, write_log_csv
from shoptrail.sources.raw_export import HEADER, NULL_MARKERS
from shoptrail.sources.tables import input_path, load, read_table
from shoptrail.sources.workspace import RunFolder

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_CHECKED_LINES_SQL = rf"""
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1) AS raw
    FROM click_export WHERE line NOT IN ('', '{HEADER}')
), unquoted AS (
    SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS texts FROM split
), fields AS (
    SELECT *, [if(x IN {NULL_MARKERS}, NULL, x) FOR x IN texts] AS f FROM unquoted
)
SELECT line_id, file_name, line, f, CASE
    WHEN NOT regexp_full_match(line || ',', '({_FIELD_PATTERN},){{11}}') THEN 'fields'
    WHEN f[3] LIKE '0000%' OR length(f[3]) <> 19
        OR f[3] IS DISTINCT FROM strftime(try_cast(f[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        THEN 'timestamp'
    WHEN f[9] IS NOT NULL AND NOT (
        regexp_full_match(f[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND coalesce(isfinite(try_cast(f[9] AS DOUBLE)), false)) THEN 'time_spent'
END AS reason
FROM fields
"""

ACCEPTED_RECORDS_SQL = f"""
SELECT line_id AS event_seq, f[1] AS user_id, f[2] AS session_id,
    try_cast(f[3] AS TIMESTAMP) AS timestamp, f[4] AS page_category, f[5] AS page_url,
    f[6] AS event_type, f[7] AS device_type, f[8] AS referrer,
    try_cast(f[9] AS DOUBLE) AS time_spent, f[10] AS ip_address, f[11] AS browser
FROM ({_CHECKED_LINES_SQL}) WHERE reason IS NULL
"""


def ingest_click_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid export records as a typed log and quarantine malformed lines."""
    out = RunFolder.fresh(spark, "ingest_click_export")
    return preprocessing.ingest(load(spark, data_dir, "click_export"), out)


REJECTED_LINES_SQL = f"""
SELECT line_id, file_name, line, reason FROM ({_CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed export line, recording the first validation check it fails."""
    out = RunFolder.fresh(spark, "rejected_export_lines")
    return preprocessing.quarantine_rejected_lines(
        load(spark, data_dir, "click_export"), out
    )


LOG_PROFILE_SQL = """
WITH log AS (
    SELECT * REPLACE (if(isnan(time_spent), NULL, time_spent) AS time_spent) FROM click_log
), missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM log) ON COLUMNS(*) INTO NAME item VALUE n
), items AS (
    UNPIVOT (SELECT hour(timestamp)::TEXT AS hour, event_type, page_category, device_type FROM log)
    ON COLUMNS(*) INTO NAME section VALUE item
), counts AS (
    SELECT section, item, count(*) AS n FROM items GROUP BY ALL
    UNION ALL SELECT 'missing', item, n FROM missing WHERE n > 0
    UNION ALL SELECT 'shape', 'rows', count(*) FROM log
    UNION ALL SELECT 'shape', 'columns', count(*) FROM (DESCRIBE click_log)
)
SELECT *, if(section = 'device_type', 100 * n / (SELECT count(device_type) FROM log), NULL) AS pct
FROM counts
"""


def profile_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw log's shape, missing values, and event counts by hour and category."""
    out = RunFolder.fresh(spark, "profile_raw_log")
    return preprocessing.write_profile(
        read_table(spark, input_path(data_dir, "click_log")), out
    )


# Normalize the log: lowercase categorical columns and replace NaN with null.
LOWERED_LOG_SQL = """
SELECT * REPLACE (
    lower(page_category) AS page_category, lower(event_type) AS event_type,
    lower(device_type) AS device_type, lower(referrer) AS referrer, lower(browser) AS browser,
    if(isnan(time_spent), NULL, time_spent) AS time_spent)
FROM click_log
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, count(*) AS session_event_count,
    count(*) FILTER (event_type = 'page_view') AS pageview_count,
    count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    avg(time_spent) AS avg_time_spent,
    min(timestamp) AS session_start, max(timestamp) AS session_end,
    date_diff('microsecond', min(timestamp), max(timestamp)) / 6e7 AS session_duration_minutes
FROM ({LOWERED_LOG_SQL}) WHERE session_id IS NOT NULL GROUP BY session_id
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, average time spent, start, end and duration for each session."""
    return sessions.session_summary(load(spark, data_dir, "click_log"))


ENRICHED_EVENTS_SQL = f"""
SELECT event_seq, coalesce(user_id, 'unknown') AS user_id,
    coalesce(session_id, 'unknown') AS session_id, timestamp,
    coalesce(page_category, 'unknown') AS page_category, coalesce(page_url, 'unknown') AS page_url,
    coalesce(event_type, 'unknown') AS event_type, coalesce(device_type, 'unknown') AS device_type,
    coalesce(referrer, 'unknown') AS referrer, coalesce(time_spent, 0) AS time_spent,
    coalesce(ip_address, 'unknown') AS ip_address, coalesce(browser, 'unknown') AS browser,
    coalesce(hour(timestamp), 0)::INT AS hour, coalesce(day(timestamp), 0)::INT AS day,
    coalesce(isodow(timestamp) - 1, 0)::INT AS day_of_week,
    if(isodow(timestamp) > 5, 1, 0) AS is_weekend,
    if(page_url LIKE '/%' AND split_part(page_url, '/', 2) <> '',
        split_part(page_url, '/', 2), 'unknown') AS page_domain,
    coalesce(session_event_count, 0) AS session_event_count,
    coalesce(pageview_count, 0) AS pageview_count, coalesce(click_count, 0) AS click_count,
    coalesce(add_to_cart_count, 0) AS add_to_cart_count,
    coalesce(purchase_count, 0) AS purchase_count, coalesce(avg_time_spent, 0) AS avg_time_spent,
    session_start, session_end, coalesce(session_duration_minutes, 0) AS session_duration_minutes,
    if(session_event_count > 1, 1, 0) AS is_returning_user,
    if(pageview_count = 1, 1, 0) AS is_bounce
FROM ({LOWERED_LOG_SQL}) LEFT JOIN ({SESSION_SUMMARY_SQL}) USING (session_id)
"""


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned events enriched with calendar fields, session metrics and behaviour flags."""
    out = RunFolder.fresh(spark, "enriched_events")
    log = read_table(spark, input_path(data_dir, "click_log"))
    return preprocessing.write_enriched_events(log, out)


ENRICHED_EXPORT_SQL = (
    f"WITH click_log AS ({ACCEPTED_RECORDS_SQL}) FROM ({ENRICHED_EVENTS_SQL})"
)


def preprocess_click_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and profile the raw export, then write the enriched events."""
    out = RunFolder.fresh(spark, "preprocess_click_export")
    return preprocessing.preprocess(load(spark, data_dir, "click_export"), out)


EXPORTED_LOG_SQL = """
SELECT * REPLACE (
    nullif(user_id, '') AS user_id, nullif(session_id, '') AS session_id,
    nullif(page_category, '') AS page_category, nullif(page_url, '') AS page_url,
    nullif(event_type, '') AS event_type, nullif(device_type, '') AS device_type,
    nullif(referrer, '') AS referrer, if(isnan(time_spent), NULL, time_spent) AS time_spent,
    nullif(ip_address, '') AS ip_address, nullif(browser, '') AS browser)
FROM click_log
"""


def export_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full log as CSV for external tools and read it back."""
    path = RunFolder.fresh(spark, "export_log_csv").report("click_log")
    write_log_csv(load(spark, data_dir, "click_log"), path)
    return read_log_csv(spark, path)


NUMERIC_SUMMARY_SQL = """
WITH cells(table_name, column_name, raw) AS (
    SELECT 'click_log', 'time_spent', time_spent FROM click_log
    UNION ALL SELECT 'user_sheet', 'feature1', feature1 FROM user_sheet
    UNION ALL SELECT 'user_sheet', 'feature2', feature2 FROM user_sheet
    UNION ALL SELECT 'user_sheet', 'feature4', feature4 FROM user_sheet
    UNION ALL SELECT 'session_sheet', 'feature1', feature1 FROM session_sheet
    UNION ALL SELECT 'session_sheet', 'feature2', feature2 FROM session_sheet
    UNION ALL SELECT 'session_sheet', 'video_plays', video_plays FROM session_sheet
    UNION ALL SELECT 'session_sheet', 'did_buy', did_buy FROM session_sheet
    UNION ALL SELECT 'click_log', 'time_spent', NULL
    UNION ALL SELECT 'user_sheet', unnest(['feature1', 'feature2', 'feature4']), NULL
    UNION ALL
    SELECT 'session_sheet', unnest(['feature1', 'feature2', 'video_plays', 'did_buy']), NULL
)
SELECT table_name, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT *, if(isnan(raw), NULL, raw) AS v FROM cells) GROUP BY ALL
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the numeric columns of the log and analyst sheets."""
    table_names = ("click_log", "user_sheet", "session_sheet")
    return profiling.numeric_summary(
        {name: load(spark, data_dir, name) for name in table_names}
    )
