"""Report tests against a synthetic twelve-event log with hand-calculated expected results."""

from datetime import date

import pytest

from shoptrail.ml import contrasts
from shoptrail.ml.silhouette import silhouette_by_cluster
from shoptrail.operators import (
    acquisition,
    audit,
    carts,
    evaluation,
    funnel,
    journeys,
    segments,
    timing,
    traffic,
    users,
    visits,
)
from shoptrail.plans.segmentation import cluster_profile
from shoptrail.schema import SEGMENT_NAMES_SCHEMA, SEGMENTS_SCHEMA
from shoptrail.sources.tables import create_local_table
from tests.support import assert_rows_equal, minutes_after_noon, make_log

MINUTES_PER_DAY = 24 * 60
FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)

EVENT_COLUMNS = (
    "user_id session_id timestamp event_type page_category page_url referrer".split()
)

# Session a has two page views with the same timestamp, and its earliest view arrives late.
# Session b includes an anonymous event (null user_id).
EVENTS = [
    ("ann", "a", minutes_after_noon(1), "page_view", "Product", "/p", "Email"),
    ("ann", "a", minutes_after_noon(1), "PAGE_VIEW", "cart", "/c", None),
    ("ann", "a", minutes_after_noon(0), "page_view", "home", "/?from=ad", "ad"),
    ("ann", "a", minutes_after_noon(4), "purchase", "cart", "/c", None),
    ("ann", "a", minutes_after_noon(6), "add_to_cart", None, "/p", None),
    (
        "ann",
        "b",
        minutes_after_noon(MINUTES_PER_DAY),
        "page_view",
        "home",
        "/",
        "direct",
    ),
    (
        None,
        "b",
        minutes_after_noon(MINUTES_PER_DAY + 1),
        "purchase",
        "cart",
        "/c",
        "social",
    ),
    (
        "ann",
        "b",
        minutes_after_noon(MINUTES_PER_DAY + 60),
        "purchase",
        "cart",
        "/c",
        None,
    ),
    ("bob", "c", minutes_after_noon(60), "page_view", "home", None, None),
    ("bob", "c", minutes_after_noon(60), "page_view", "home", None, None),
    ("unknown", None, minutes_after_noon(120), "purchase", "cart", "/c", None),
    ("cy", "d", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_log(
        spark, [dict(zip(EVENT_COLUMNS, event, strict=True)) for event in EVENTS]
    ).coalesce(1)


@pytest.fixture(scope="module")
def prior(spark):
    rows = [("ann", 0), ("bob", 1), ("unknown", 1), ("gone", 2)]
    return create_local_table(spark, rows, SEGMENTS_SCHEMA)


@pytest.fixture(scope="module")
def names(spark):
    rows = [(1, 0, "Old"), (2, 0, "Loyal"), (3, 1, "Loyal"), (4, 1, None)]
    return create_local_table(spark, rows, SEGMENT_NAMES_SCHEMA)


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [("x", 10.0, 2.0, 5), ("kind=a", 0.2, None, 5), ("kind=b", 0.8, None, 5)]
    return create_local_table(
        spark, rows, "feature string, mean double, scale double, row_count bigint"
    )


def test_user_profile_by_session_weights_sessions_equally(log):
    assert_rows_equal(
        users.user_profile_by_session(log),
        [
            ("ann", 4, 2, 0, 0.5, 3, 0, 33, 0.5, 2),
            ("bob", 2, 2, 0, 0, 0, 0, 0, 0, 1),
            ("cy", 1, 0, 0, 0, 0, 0, 0, 0, 1),
            ("unknown", 3, 1, 0, 0, 2, 0, 60, 1, 1),
        ],
    )


def test_event_counts_by_user(log):
    assert_rows_equal(
        users.user_event_pivot(log),
        [
            ("ann", 4, 0, 1, 2, ["unknown"], [0]),
            ("bob", 2, 0, 0, 0, ["unknown"], [0]),
            ("cy", 0, 0, 0, 0, ["unknown"], [1]),
            ("unknown", 0, 0, 0, 2, ["unknown"], [0]),
        ],
    )


def test_return_visits_and_retention(log):
    assert_rows_equal(
        visits.returning_sessions(log),
        [
            ("ann", "a", minutes_after_noon(0), 1, 0, None, 1),
            ("ann", "b", minutes_after_noon(MINUTES_PER_DAY), 2, 1, 24, 1),
            ("bob", "c", minutes_after_noon(60), 1, 0, None, 0),
        ],
    )
    assert_rows_equal(
        acquisition.user_retention(log), [(FRIDAY, 0, 2, 100), (FRIDAY, 1, 1, 50)]
    )


def test_add_to_cart_after_purchase_counts_as_abandoned(log):
    assert_rows_equal(
        carts.abandoned_carts(log),
        [("a", "ann", 1, 0, minutes_after_noon(6), "unknown", 1)],
    )


def test_audit_flags_late_events_multi_user_sessions_and_duplicates(log):
    assert_rows_equal(audit.session_audit(log), [("a", 5, 1, 1, 0), ("c", 2, 1, 0, 1)])
    multi_user_log = log.fillna("unknown", ["user_id"]).where("session_id = 'b'")
    assert_rows_equal(audit.session_audit(multi_user_log), [("b", 3, 2, 0, 0)])


def test_funnels_by_segment(log, prior):
    assert_rows_equal(
        funnel.funnel_by_segment(log, prior).drop("stage"),
        [
            *[
                (0, 1, 4, 100, 4),
                (0, 2, 0, 0, -1),
                (0, 3, 1, 25, -1),
                (0, 4, 2, 50, None),
            ],
            *[
                (1, 1, 2, 100, 2),
                (1, 2, 0, 0, 0),
                (1, 3, 0, 0, -2),
                (1, 4, 2, 100, None),
            ],
        ],
    )


def test_peak_hours_report_lift_over_baseline_conversion_rate(log):
    # The baseline is 4 purchases in 11 timestamped events.
    assert_rows_equal(
        timing.peak_conversion_times(log),
        [
            ("Fri", 1, 14, 1, 1, 100, 2.75),
            ("Fri", 2, 12, 5, 1, 20, 0.55),
            ("Fri", 3, 13, 2, 0, 0, 0),
            ("Sat", 1, 13, 1, 1, 100, 2.75),
            ("Sat", 2, 12, 2, 1, 50, 1.375),
        ],
    )


def test_channel_conversion_uses_first_logged_event(log):
    referrers = [
        ("direct", 1, 1, 100, 100),
        ("email", 1, 1, 100, 0),
        ("unknown", 2, 0, 0, 0),
    ]
    assert_rows_equal(
        traffic.channel_conversion(log),
        [
            *[("device_referrer", "unknown", *row) for row in referrers],
            *[("referrer", "All", *row) for row in referrers],
            ("device", "unknown", "All", 4, 2, 50, 25),
            ("total", "All", "All", 4, 2, 50, 25),
        ],
    )


def test_daily_kpis_group_sessions_by_start_date(log):
    expected = [(FRIDAY, 2, 7, 2, 0, 50, 3, 3), (SATURDAY, 1, 3, 1, 100, 100, 60, 60)]
    assert_rows_equal(traffic.daily_session_kpis(log), expected)


def test_landing_pages_use_event_time_and_strip_query_string(log):
    expected = [("/", 2, 1, 2, 50, 100), ("unknown", 1, 0, 0, 0, 0)]
    assert_rows_equal(traffic.landing_page_performance(log), expected)


def test_top_urls_break_ties_by_code_point(log):
    assert_rows_equal(
        traffic.top_urls_per_category(log, top=1).drop("avg_time_spent"),
        [
            ("cart", 1, "/c", 1, 1, 1),
            ("home", 1, "/", 1, 1, 1),
            ("product", 1, "/p", 1, 1, 1),
        ],
    )


def test_each_attribution_model_accounts_for_all_purchases(log):
    assert_rows_equal(
        acquisition.referrer_attribution(log),
        [
            ("ad", 2, 1, 2),
            ("direct", 0, 1, 0),
            ("social", 1, 1, 1),
            ("Unattributed", 1, 1, 1),
        ],
    )


def test_segments_with_same_name_are_ranked_separately(log, prior, names):
    assert_rows_equal(
        segments.segment_top_pages(log, prior, names, top=3).where(
            "cluster_name = 'Loyal'"
        ),
        [
            (0, 1, "cart", 3, "Loyal"),
            (0, 2, "home", 2, "Loyal"),
            (0, 3, "product", 1, "Loyal"),
            (1, 1, "cart", 2, "Loyal"),
            (1, 2, "home", 2, "Loyal"),
        ],
    )


def test_scorecard_includes_inactive_segments(log, prior, names):
    assert_rows_equal(
        segments.segment_scorecard(log, prior, names),
        [
            (0, "Loyal", 1, 1, 2, 3, 33, 50, 100),
            (1, "Loyal", 2, 1, 1, 0, 0, 0, 0),
            (2, "Cluster 2", 1, 0, 0, 0, None, None, None),
        ],
    )


def test_transitions_and_paths_order_by_event_time_then_arrival(log, prior):
    assert_rows_equal(
        journeys.segment_page_transitions(log, prior),
        [
            (0, "home", "product", 1, 1, 60),
            (0, "product", "cart", 1, 1, 0),
            (1, "home", "home", 1, 1, 0),
        ],
    )
    assert_rows_equal(
        journeys.segment_top_paths(log, prior),
        [(0, 1, "home", "product", "cart", 1, 1)],
    )


def test_prediction_metrics_overall_and_by_segment(spark, prior):
    rows = [
        ("ann", 1, 1),
        ("ann", 1, 1),
        ("ann", 0, 1),
        (None, 1, 0),
        ("bob", 1, 0),
        ("cy", 0, 0),
    ]
    rows += [("ann", None, 1), ("ann", 1, 2)]
    predictions = create_local_table(
        spark, rows, "user_id string, converted int, prediction int"
    )
    assert_rows_equal(
        evaluation.prediction_metrics(predictions), [(6, 2, 0.5, 2 / 3, 0.5, 4 / 7)]
    )
    assert_rows_equal(
        evaluation.prediction_metrics_by_segment(predictions, prior),
        [
            ("0", 2, 1, 0, 0, 2 / 3, 2 / 3, 1),
            ("1", 0, 0, 2, 0, 0, None, 0),
            ("none", 0, 0, 0, 1, 1, None, None),
        ],
    )


def test_profiles_and_traits_of_stored_segments(spark, prior, fitted, out):
    rows = [
        ("ann", [3, 1, 0]),
        ("bob", [-1, 0, 1]),
        ("unknown", [0.5, 0, 1]),
        ("cy", [9, 0, 1]),
    ]
    vectors = create_local_table(spark, rows, "user_id string, features array<double>")
    profile = cluster_profile(vectors, ["x", "kind=a", "kind=b"], prior, out)
    assert_rows_equal(
        profile.where("feature <> 'kind=b'"),
        [(0, "x", 3, 1), (0, "kind=a", 1, 1), (1, "x", -0.25, 2), (1, "kind=a", 0, 2)],
    )
    assert_rows_equal(
        contrasts.segment_traits(profile, fitted, top=2).drop("users"),
        [
            (0, 1, "x", 3),
            (0, 2, "kind=a", 2),
            (1, 1, "kind=a", -0.5),
            (1, 2, "kind=b", 0.5),
        ],
    )


def test_feature_drift_reports_missing_and_unseen_categories(spark, fitted):
    rows = [("x", 13.0, 1.0, 5), ("kind=a", 0.6, None, 5), ("kind=c", 0.4, None, 5)]
    assert_rows_equal(
        contrasts.feature_drift(fitted, create_local_table(spark, rows, fitted.schema)),
        [
            ("x", 10, 13, 1.5, 0),
            ("kind=a", 0.2, 0.6, 1, 0),
            ("kind=b", 0.8, 0, -2, 0),
            ("kind=c", 0, 0.4, None, 1),
        ],
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            {7: [0, 2], 8: [3]},
            [("7", 2, -7 / 72, 1), ("8", 1, 0, 0), ("All", 3, -7 / 108, 1)],
        ),
        (
            {7: [0.1] * 3, 8: [0.1] * 2},
            [("7", 3, 0, 0), ("8", 2, 0, 0), ("All", 5, 0, 0)],
        ),
        ({7: [0, 1]}, [("7", 2, 0, 0), ("All", 2, 0, 0)]),
        ({}, []),
    ],
)
def test_silhouette_by_cluster(spark, points, expected):
    rows = [(cluster, [x, 5]) for cluster, members in points.items() for x in members]
    df = create_local_table(spark, rows, "cluster bigint, features array<double>")
    assert_rows_equal(silhouette_by_cluster(df, 2), expected)
