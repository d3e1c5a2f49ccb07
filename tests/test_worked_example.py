"""Tests against a ten-event log with hand-calculated expected results."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from shoptrail.ml.encoding import Encoder, FeatureSpec
from shoptrail.operators import cleaning, funnel, profiling, sessions, timing, users
from shoptrail.plans.preprocessing import write_profile
from shoptrail.schema import EXPORT_LINES_SCHEMA
from shoptrail.settings import session_settings
from shoptrail.sources.raw_export import parse_export
from shoptrail.sources.tables import create_local_table
from shoptrail.sources.workspace import materialize
from tests.support import (
    assert_rows_equal,
    minutes_after_noon,
    make_log,
    read_report_lines,
    collect_sorted_rows,
)

# Synthetic data covering mixed case, out-of-order events, a two-user session spanning midnight,
# tied modes, a bounce with a purchase, and nulls in a numeric column, a category and session_id.
EXPORT_CSV = """\
u1,s1,2024-01-05 10:02:00,Product,/product/7,click,Mobile,search,4.0,192.0.2.1,Lumen
u1,s1,2024-01-05 10:00:00,home,/,PAGE_VIEW,mobile,search,60.0,192.0.2.1,Lumen
u1,s1,2024-01-05 10:05:00,cart,/cart,add_to_cart,desktop,email,,192.0.2.1,Lumen
u1,s1,2024-01-05 10:07:30,payment,/payment,purchase,desktop,email,20.0,192.0.2.1,Lumen
u1,s2,2024-01-06 09:00:00,product,/product/9,click,tablet,direct,6.0,192.0.2.1,Orbit
u2,s3,2024-01-07 23:50:00,home,/home,page_view,tablet,,30.0,192.0.2.2,Quill
u3,s3,2024-01-08 00:10:00,category,/category/sports,page_view,desktop,social,90.0,192.0.2.3,Vane
u2,s3,2024-01-08 00:20:00,cart,/cart,remove_from_cart,tablet,,15.0,192.0.2.2,Quill
u3,s4,2024-01-08 12:00:00,home,/,page_view,desktop,direct,,192.0.2.3,Vane
u3,,2024-01-08 12:30:00,confirmation,/confirmation,purchase,mobile,direct,10.0,192.0.2.3,Vane
"""


@pytest.fixture(scope="module")
def log(spark):
    lines = [
        (line_id, "day.csv", line)
        for line_id, line in enumerate(EXPORT_CSV.splitlines(), start=1)
    ]
    accepted, _ = parse_export(create_local_table(spark, lines, EXPORT_LINES_SCHEMA))
    return materialize(accepted)


@pytest.fixture(scope="module")
def enriched(log):
    return materialize(cleaning.enrich_events(log))


def test_calendar_fields_and_page_domain(enriched):
    _, weekdays, weekend_flags, domains = zip(
        *collect_sorted_rows(
            enriched, "event_seq", "day_of_week", "is_weekend", "page_domain"
        )
    )
    assert weekdays == (4, 4, 4, 4, 5, 6, 0, 0, 0, 0)
    assert weekend_flags == (0, 0, 0, 0, 1, 1, 0, 0, 0, 0)
    assert " ".join(domains) == (
        "product unknown cart payment product home category cart unknown confirmation"
    )


def test_every_event_is_enriched_with_session_metrics(enriched):
    numeric_columns = [
        name for name in sessions.SESSION_METRICS if not name.endswith(("start", "end"))
    ]
    assert_rows_equal(
        enriched.select(
            "session_id", *numeric_columns, "is_returning_user", "is_bounce"
        ).distinct(),
        [
            ("s1", 4, 1, 1, 1, 1, 28, 7.5, 1, 1),
            ("s2", 1, 0, 1, 0, 0, 6, 0, 0, 0),
            ("s3", 3, 2, 0, 0, 0, 45, 30, 1, 0),
            ("s4", 1, 1, 0, 0, 0, 0, 0, 0, 1),
            ("unknown", 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_session_examples_use_first_logged_event(log, enriched):
    expected = [
        ("s1", "u1", 1, 1, 1, 7.5, 28, 0, 10, 1, "mobile", "search", "product", 1),
        ("s2", "u1", 0, 1, 0, 0, 6, 1, 9, 0, "tablet", "direct", "product", 0),
        ("s3", "u2", 2, 0, 0, 30, 45, 1, 23, 1, "tablet", "unknown", "home", 0),
        ("s4", "u3", 1, 0, 0, 0, 0, 0, 12, 0, "desktop", "direct", "home", 0),
        (
            "unknown",
            "u3",
            0,
            0,
            0,
            0,
            0,
            0,
            12,
            0,
            "mobile",
            "direct",
            "confirmation",
            0,
        ),
    ]
    assert_rows_equal(sessions.session_examples(log), expected)
    assert_rows_equal(sessions.session_examples_from_enriched(enriched), expected)


@pytest.mark.parametrize(("first", "converted"), [(None, 0), ("unknown", 1)])
def test_first_event_determines_whether_unknown_session_id_is_literal_or_null(
    spark, first, converted
):
    events = [
        {"session_id": session_id, "event_type": "purchase"}
        for session_id in (first, None, "unknown")
    ]
    examples = sessions.session_examples(make_log(spark, events))
    assert collect_sorted_rows(examples, "converted", "is_returning_user") == [
        (converted, converted)
    ]


def test_user_profiles_are_event_weighted(log, enriched):
    expected = [
        ("u1", 3.4, 0.8, 1, 0.8, 4, 23.6, 6, 0.8, 2, "desktop", "email"),
        ("u2", 3, 2, 0, 0, 0, 45, 30, 0, 1, "tablet", "unknown"),
        ("u3", 4 / 3, 1, 0, 0, 0, 15, 10, 1 / 3, 3, "desktop", "direct"),
    ]
    assert_rows_equal(users.user_profile(log), expected)
    assert_rows_equal(users.user_profile_from_enriched(enriched), expected)


def test_total_purchases_exceeding_bigint_reach_encoder_without_precision_loss(log):
    inflated_summary = sessions.session_summary(log).withColumn(
        "purchase_count", lit(2**61)
    )
    profiles = users.profile_from_activity(users.user_activity(log), inflated_summary)
    totals = dict(collect_sorted_rows(profiles, "user_id", "total_purchases"))
    assert totals == {"u1": 5 * 2**61, "u2": 2**62, "u3": 2**62}
    (scaling,) = Encoder.fit(profiles, FeatureSpec(["total_purchases"], {})).scalings
    assert scaling.mean == 3 * 2**61
    with pytest.raises(PySparkException, match=f"u1, {5 * 2**61}, do not fit a bigint"):
        users.with_bigint_purchases(profiles).collect()


def test_funnel_counts_events_and_allows_negative_dropoff(log):
    stages = funnel.conversion_funnel(log)
    assert collect_sorted_rows(stages.drop("stage")) == [
        (1, 4, 100),
        (2, 2, 50),
        (3, 1, 25),
        (4, 2, 50),
    ]
    assert collect_sorted_rows(funnel.funnel_dropoff(stages), "step", "dropoff") == [
        (1, 2),
        (2, 1),
        (3, -1),
    ]


def test_ordered_funnel_ignores_out_of_order_steps(spark):
    steps = [
        "click",
        "page_view",
        "add_to_cart",
        "purchase",
        "click",
        "purchase",
        "add_to_cart",
    ]
    events = [
        {"session_id": "s", "timestamp": minutes_after_noon(n), "event_type": e}
        for n, e in enumerate(steps)
    ]
    stages = funnel.ordered_session_funnel(make_log(spark, events))
    actual = collect_sorted_rows(stages, "stage_order", "sessions", "avg_seconds")
    assert actual == [(1, 1, 0), (2, 1, 180), (3, 1, 300), (4, 0, None)]


def test_conversion_by_time(log):
    assert collect_sorted_rows(timing.conversion_by_time(log)) == [
        (0, "Mon", 2, 0, 0),
        (9, "Sat", 1, 0, 0),
        (10, "Fri", 4, 1, 25),
        (12, "Mon", 2, 1, 50),
        (23, "Sun", 1, 0, 0),
    ]


def test_time_spent_summary(log):
    (summary,) = collect_sorted_rows(profiling.numeric_summary({"log": log}))
    assert summary[:3] == ("log", "time_spent", 8)
    assert summary[3:] == pytest.approx((29.375, 30.411170, 4, 9, 17.5, 37.5, 90))


def test_profile_reports_use_raw_values(log, out):
    profile = write_profile(log, out)
    null_counts = collect_sorted_rows(profile.where("section = 'missing'"), "item", "n")
    assert null_counts == [("referrer", 2), ("session_id", 1), ("time_spent", 2)]
    assert read_report_lines(out.report("events_by_device_type")) == [
        "device_type,n,pct",
        "desktop,4,40.0",
        "tablet,3,30.0",
        "mobile,2,20.0",
        "Mobile,1,10.0",
    ]
    hours = [
        line.split(",")[0] for line in read_report_lines(out.report("events_by_hour"))
    ]
    assert hours == ["hour", "0", "9", "10", "12", "23"]
    assert [
        line[0] for line in read_report_lines(out.report("first_rows"))[1:]
    ] == list("12345")
    assert read_report_lines(out.report("columns"))[4] == "4,timestamp,timestamp_ntz"
    assert read_report_lines(out.report("numeric_summary"))[1].startswith(
        "click_log,time_spent,8,"
    )


def test_session_duration_is_unaffected_by_dst_transition(spark):
    events = [
        {"session_id": "s", "timestamp": datetime(2024, 3, 10, hour, 30)}
        for hour in (2, 23)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        summary = sessions.session_summary(make_log(spark, events))
        assert collect_sorted_rows(summary, "session_duration_minutes") == [(1260,)]


def test_accepts_string_timestamps_extra_columns_and_missing_browser(log, enriched):
    variant_log = log.drop("browser").withColumns(
        {
            "timestamp": col("timestamp").cast("string"),
            "shop.region": lit(None).cast("string"),
        }
    )
    result = cleaning.enrich_events(variant_log)
    assert set(collect_sorted_rows(result, "`shop.region`")) == {("unknown",)}
    assert_rows_equal(result.drop("shop.region"), enriched.drop("browser"))


def test_rejects_invalid_schema_and_malformed_timestamps(log):
    with pytest.raises(ValueError, match="session_id is missing; time_spent is string"):
        cleaning.enrich_events(
            log.drop("session_id").withColumn("time_spent", lit("long"))
        )
    with pytest.raises(PySparkException, match="Malformed timestamp: soon"):
        cleaning.conform_log(log.withColumn("timestamp", lit("soon"))).collect()
