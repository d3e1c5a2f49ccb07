"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from shoptrail.operators import cleaning, funnel, profiling, sessions, timing, users
from shoptrail.plans import conversion, features, preprocessing
from shoptrail.sources.raw_export import parse_export
from shoptrail.sources.tables import load
from shoptrail.sources.workspace import materialize
from tests.support import executed_plans, make_log, get_physical_plan


@pytest.fixture
def log(spark, small_dir):
    return load(spark, small_dir, "click_log")


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize(
    ("operator", "columns"),
    [
        (funnel.conversion_funnel, {"event_type"}),
        (funnel.visitor_funnel, {"event_type", "user_id", "session_id"}),
        (timing.conversion_heatmap, {"event_type", "timestamp"}),
        (timing.peak_conversion_times, {"event_type", "timestamp"}),
        (
            sessions.session_summary,
            {"event_type", "timestamp", "session_id", "time_spent"},
        ),
    ],
)
def test_log_is_scanned_once_with_column_pruning(log, operator, columns):
    assert get_scanned_columns(operator(log)) == [columns]


def test_profile_log_uses_single_scan(log):
    assert len(get_scanned_columns(profiling.profile_log(log))) == 1


def test_funnel_over_enriched_events_eliminates_session_join(log):
    stages = funnel.conversion_funnel(cleaning.enrich_events(log))
    assert get_scanned_columns(stages) == [{"event_type"}]


def test_session_examples_partially_aggregates_before_single_shuffle(log):
    plan = get_physical_plan(sessions.session_examples(log))
    assert (
        plan.count("Exchange") == 1
        and "partial_min_by" in plan
        and "Window" not in plan
    )


def test_session_examples_sort_input_has_no_redundant_columns(spark):
    events = make_log(spark, [{"session_id": "a", "event_type": "Click"}, {}])
    with executed_plans(spark) as plans:
        sessions.session_examples(materialize(events)).collect()
    sort_inputs = re.findall(
        r"\) Sort\b.*\nInput \[\d+\]: (.*event_seq.*)", "".join(plans)
    )
    base_columns = (
        "session_id",
        "type_number",
        "event_seq",
        "timestamp",
        "time_spent",
        "user_id",
    )
    columns = {tuple(re.findall(r"(\w+)#", sort_input)) for sort_input in sort_inputs}
    assert columns == {(*base_columns, *sessions.EXAMPLE_CATEGORICAL_COLUMNS)}


def test_early_session_examples_limits_events_before_shuffle(log):
    plan = get_physical_plan(sessions.early_session_examples(log))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_parse_export_parses_lines_once_without_shuffle(spark, small_dir):
    for df in parse_export(load(spark, small_dir, "click_export")):
        plan = get_physical_plan(df)
        assert plan.count("split(") == 1 and "Exchange" not in plan


def test_user_profile_scans_log_once(spark, log):
    with executed_plans(spark) as plans:
        users.user_profile(log).collect()
    assert "".join(plans).count("click_log.parquet") == 1


def test_ingest_scans_export_once(spark, small_dir, out):
    lines = load(spark, small_dir, "click_export")
    with executed_plans(spark) as plans:
        preprocessing.ingest(lines, out).collect()
    assert "".join(plans).count("click_export.parquet") == 1


def test_predictions_include_user_id_without_join(spark, log, out):
    features.write_conversion_features(sessions.session_examples(log), out)
    with executed_plans(spark) as plans:
        conversion.train_conversion_model(spark, out)
    (write_plan,) = [plan for plan in plans if "conversion_predictions, false" in plan]
    assert "user_id" in write_plan and "Join" not in write_plan
