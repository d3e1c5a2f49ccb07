"""Check that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.queries import (
    behaviour,
    conversion,
    deliveries,
    features,
    funnels,
    preparation,
    reports,
    segments,
    streams,
    traffic,
)
from shoptrail.settings import session_settings
from tests.support import LARGE_DATA_CONF, assert_rows_equal, executed_plans, run_sql

SQL_BY_QUERY = {
    preparation.ingest_click_export: preparation.ACCEPTED_RECORDS_SQL,
    preparation.rejected_export_lines: preparation.REJECTED_LINES_SQL,
    preparation.profile_raw_log: preparation.LOG_PROFILE_SQL,
    preparation.numeric_summary: preparation.NUMERIC_SUMMARY_SQL,
    preparation.session_summary: preparation.SESSION_SUMMARY_SQL,
    preparation.enriched_events: preparation.ENRICHED_EVENTS_SQL,
    preparation.preprocess_click_export: preparation.ENRICHED_EXPORT_SQL,
    preparation.export_log_csv: preparation.EXPORTED_LOG_SQL,
    behaviour.session_examples: behaviour.SESSION_EXAMPLES_SQL,
    behaviour.user_profile: behaviour.USER_PROFILE_SQL,
    behaviour.user_profile_by_session: behaviour.USER_PROFILE_BY_SESSION_SQL,
    behaviour.user_event_pivot: behaviour.USER_EVENT_COUNTS_SQL,
    behaviour.returning_sessions: behaviour.RETURNING_SESSIONS_SQL,
    behaviour.abandoned_carts: behaviour.ABANDONED_CARTS_SQL,
    behaviour.session_audit: behaviour.SESSION_AUDIT_SQL,
    behaviour.linked_user_groups: behaviour.LINKED_USER_GROUPS_SQL,
    funnels.conversion_funnel: funnels.CONVERSION_FUNNEL_SQL,
    funnels.funnel_dropoff: funnels.FUNNEL_DROPOFF_SQL,
    funnels.visitor_funnel: funnels.VISITOR_FUNNEL_SQL,
    funnels.ordered_session_funnel: funnels.ORDERED_FUNNEL_SQL,
    funnels.funnel_by_segment: funnels.SEGMENT_FUNNEL_SQL,
    funnels.conversion_by_time: funnels.CONVERSION_BY_TIME_SQL,
    funnels.conversion_heatmap: funnels.CONVERSION_HEATMAP_SQL,
    funnels.peak_conversion_times: funnels.PEAK_TIMES_SQL,
    traffic.channel_conversion: traffic.CHANNEL_CONVERSION_SQL,
    traffic.daily_session_kpis: traffic.DAILY_SESSION_KPIS_SQL,
    traffic.landing_page_performance: traffic.LANDING_PAGES_SQL,
    traffic.top_urls_per_category: traffic.TOP_URLS_SQL,
    traffic.user_retention: traffic.USER_RETENTION_SQL,
    traffic.referrer_attribution: traffic.REFERRER_ATTRIBUTION_SQL,
    features.user_features: features.USER_FEATURES_SQL,
    features.conversion_features: features.CONVERSION_FEATURES_SQL,
    features.build_feature_tables: features.FEATURE_DESCRIPTIONS_SQL,
    features.encode_new_sessions: features.NEW_SESSION_FEATURES_SQL,
    features.feature_drift: features.FEATURE_DRIFT_SQL,
    features.coerce_numeric: features.NUMERIC_SHEET_SQL,
    features.resolve_columns: features.RENAMED_SHEET_SQL,
    segments.cluster_profile: segments.CLUSTER_PROFILE_SQL,
    segments.segment_traits: segments.SEGMENT_TRAITS_SQL,
    segments.segment_page_ranking: segments.SEGMENT_PAGE_RANKING_SQL,
    segments.segment_top_pages: segments.SEGMENT_TOP_PAGES_SQL,
    segments.segment_scorecard: segments.SEGMENT_SCORECARD_SQL,
    segments.segment_page_transitions: segments.PAGE_TRANSITIONS_SQL,
    segments.segment_top_paths: segments.TOP_PATHS_SQL,
    conversion.class_weights: conversion.CLASS_WEIGHTS_SQL,
    reports.confusion_matrix: reports.CONFUSION_MATRIX_SQL,
    reports.prediction_metrics: reports.PREDICTION_METRICS_SQL,
    reports.prediction_quality_by_segment: reports.METRICS_BY_SEGMENT_SQL,
    reports.business_insights: reports.INSIGHT_FINDINGS_SQL,
    reports.evaluation_reports: reports.REPORT_CELLS_SQL,
    deliveries.upsert_click_feed: deliveries.CURRENT_LOG_SQL,
    deliveries.refresh_session_table: deliveries.REFRESHED_SESSIONS_SQL,
    deliveries.refresh_user_profiles: deliveries.REFRESHED_PROFILES_SQL,
    deliveries.refresh_daily_funnel: deliveries.REFRESHED_DAILY_FUNNEL_SQL,
    streams.stream_clean_export: streams.CLEAN_EXPORT_SQL,
    streams.stream_session_summary: streams.FLAGGED_SESSIONS_SQL,
    streams.stream_hourly_funnel: streams.HOURLY_FUNNEL_SQL,
    streams.stream_segment_pages: streams.SEGMENT_ACTIVITY_SQL,
    streams.stream_idle_visits: streams.IDLE_VISITS_SQL,
    streams.stream_feed_conversion_by_time: streams.FEED_CONVERSION_BY_TIME_SQL,
}

# Free-text columns that the reference SQL for the business summary omits.
FREE_TEXT_COLUMNS = ("title", "description", "recommendation")

# Spark settings for each data directory fixture. The edge-case tables in awkward_dir span a
# daylight saving time transition in New York.
CONF_BY_DATA_DIR = {
    "small_dir": {},
    "awkward_dir": {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


def check(spark, query, data_dir, settings):
    with session_settings(spark, settings), executed_plans(spark) as plans:
        result = query(spark, data_dir).drop(*FREE_TEXT_COLUMNS)
        expected = run_sql(data_dir, SQL_BY_QUERY[query])
        assert result.columns == [column[0] for column in expected.description]
        assert_rows_equal(result, expected.fetchall())
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert not any(operator in plan for plan in plans)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(
                check,
                spark.newSession(),
                case["query"],
                request.getfixturevalue(case["folder"]),
                CONF_BY_DATA_DIR[case["folder"]],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", CONF_BY_DATA_DIR)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query, folder):
    checks[query, folder].result()
