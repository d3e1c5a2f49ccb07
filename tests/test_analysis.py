"""End-to-end pipeline tests: files to reports, resuming after failure, and the CLI."""

import math
import os
from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.plans import analysis, reporting
from shoptrail.queries import features, funnels, preparation, reports
from shoptrail.schema import FACTORS_SCHEMA
from shoptrail.settings import session_settings
from shoptrail.sources.csv_files import read_side_file, write_report
from shoptrail.sources.tables import input_path, read_table
from shoptrail.sources.workspace import RunFolder
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    read_report_lines,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def export_folder(small_dir, tmp_path_factory) -> str:
    """Recreate the source CSV files of the sample export and return their directory."""
    folder = tmp_path_factory.mktemp("export")
    lines_sql = "SELECT file_name, list(line ORDER BY line_id) FROM click_export GROUP BY file_name"
    for name, lines in run_sql(small_dir, lines_sql).fetchall():
        (folder / name).write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def finished_run(spark, export_folder, tmp_path_factory) -> RunFolder:
    out = RunFolder(str(tmp_path_factory.mktemp("run")))
    assert cli.main(["analyze", export_folder, out.root]) == 0
    return out


def test_full_run_row_counts_reconcile_with_input(
    spark, small_dir, export_folder, finished_run
):
    mtimes_before = get_file_mtimes(finished_run.table(""))
    outputs = collect_sorted_rows(
        analysis.analyze_export(spark, export_folder, finished_run.root)
    )
    assert get_file_mtimes(finished_run.table("")) == mtimes_before

    events, users, sessions, hours, funnel_events, rejected = run_sql(
        small_dir,
        f"""SELECT count(*), count(DISTINCT user_id), count(DISTINCT session_id),
            count(DISTINCT hour(timestamp)),
            count(*) FILTER (event_type IN ('page_view', 'click', 'add_to_cart', 'purchase')),
            (SELECT count(*) FROM ({preparation.REJECTED_LINES_SQL}))
        FROM ({preparation.ENRICHED_EXPORT_SQL})""",
    ).fetchone()
    encoded_row = read_table(spark, finished_run.table("conversion_features")).first()
    assert {name: n for name, n, _ in outputs} == {
        "rejected_lines": rejected,
        "enriched_events": events,
        "user_features": users,
        "conversion_features": sessions,
        "kmeans_elbow": 9,
        "user_clusters": users,
        "conversion_predictions": math.ceil(sessions / 5),
        "feature_importance": 8 + sum(map(len, encoded_row[9:12])),
        "conversion_funnel": funnel_events,
        "conversion_heatmap": hours,
        "segment_page_ranking": events,
        "confusion_matrix": math.ceil(sessions / 5),
        "business_insights": 5,
    }
    scores = {name: score for name, _, score in outputs if score is not None}
    costs = dict(
        collect_sorted_rows(
            read_side_file(spark, finished_run.report("kmeans_elbow")), "k", "cost"
        )
    )
    assert scores.pop("user_clusters") == pytest.approx(costs[4])
    assert scores.pop("confusion_matrix") == pytest.approx(
        scores.pop("conversion_predictions")
    )
    assert not scores


def test_summary_uses_segments_and_top_features_from_same_run(finished_run):
    summary = read_report_lines(finished_run.report("business_insights"))
    top_features = [
        line.split(",")[0]
        for line in read_report_lines(finished_run.report("top_features"))
    ]
    assert "Cluster 3 (Cluster 3)" in summary[1]
    assert '"",""'.join(top_features[1:4]) in summary[4]


def test_cli_applies_saved_models_to_new_feed(spark, awkward_dir, finished_run):
    for command in ("score", "assign"):
        assert (
            cli.main(
                [command, input_path(awkward_dir, "click_feed"), finished_run.root]
            )
            == 0
        )
    for name in ("session_scores", "new_user_clusters"):
        assert "new0" in [
            row[0]
            for row in collect_sorted_rows(read_table(spark, finished_run.table(name)))
        ]


def test_cli_query_save_does_not_overwrite_existing_path(spark, awkward_dir, out):
    command = [
        "query",
        "funnels.visitor_funnel",
        awkward_dir,
        "--save",
        out.table("funnel"),
    ]
    assert [cli.main(command), cli.main(command)] == [0, 1]
    expected = run_sql(awkward_dir, funnels.VISITOR_FUNNEL_SQL).fetchall()
    assert_rows_equal(read_table(spark, out.table("funnel")), expected)


def test_table_and_file_inputs_produce_same_results(
    spark, small_dir, export_folder, finished_run
):
    from_files_df = analysis.analyze_export(spark, export_folder, finished_run.root)
    assert_rows_equal(reports.full_analysis_run(spark, small_dir), from_files_df)


def test_reports_raise_on_missing_input_without_fallback(spark, finished_run, out):
    inputs = reporting.ReportInputs.of_run(spark, finished_run)
    without_fallback = reporting.ReportInputs(**(vars(inputs) | {"fallbacks": {}}))
    with pytest.raises(FileNotFoundError, match="segment_names"):
        reporting.write_reports(spark, without_fallback, out)
    assert not Path(out.root).exists()


def test_cli_exits_nonzero_when_stage_fails(spark, out):
    assert cli.main(["analyze", out.table("no_such_export"), out.root]) == 1
    for command in ("features", "segment", "train", "report"):
        assert cli.main([command, out.root]) == 1


def test_restart_keeps_completed_outputs_and_overwrites_partial_output(
    spark, awkward_dir, out, monkeypatch
):
    def fail_after_partial_write(*_):
        spark.range(3).write.parquet(out.table("conversion_features"))
        raise RuntimeError("power cut")

    log_path = input_path(awkward_dir, "click_log")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(
            "shoptrail.plans.features.build_conversion_features",
            fail_after_partial_write,
        )
        analysis.analyze_log(spark, log_path, out.root)
    assert not Path(out.report("conversion_funnel")).exists()
    completed_mtimes = get_file_mtimes(out.table("enriched_events")) | get_file_mtimes(
        out.table("user_features")
    )

    outputs = analysis.analyze_log(spark, log_path, out.root)
    assert collect_sorted_rows(outputs, "position", "attempt") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
    ]
    assert completed_mtimes.items() <= get_file_mtimes(out.root).items()
    assert_rows_equal(
        read_table(spark, out.table("conversion_features")).select(
            "session_id", "user_id"
        ),
        read_table(spark, out.table("session_examples")).select(
            "session_id", "user_id"
        ),
    )
    assert_rows_equal(
        read_table(spark, out.table("conversion_features")).drop("user_id"),
        run_sql(awkward_dir, features.CONVERSION_FEATURES_SQL).fetchall(),
    )
    assert_rows_equal(
        read_side_file(spark, out.report("conversion_heatmap")),
        run_sql(awkward_dir, funnels.CONVERSION_HEATMAP_SQL).fetchall(),
    )


def test_stages_rerun_after_input_change_or_upstream_rerun(spark, tmp_path, out):
    source, executed = tmp_path / "input.csv", []
    stages = {name: lambda name=name: executed.append(name) for name in "abc"}

    def run_pipeline(stop_after=None) -> str:
        executed.clear()
        analysis.run_stages(spark, stages, str(source), out, stop_after)
        return "".join(executed)

    source.write_text("one")
    assert [run_pipeline("a"), run_pipeline(), run_pipeline()] == ["a", "bc", ""]
    Path(out.progress("b.json")).write_bytes(b"")
    assert [run_pipeline("b"), run_pipeline()] == ["b", "c"]
    source.write_text("one more")
    assert run_pipeline() == "abc"
    with pytest.raises(ValueError, match="no stage 'z'"):
        run_pipeline("z")


def test_stages_rerun_when_file_is_modified_without_size_change(spark, tmp_path, out):
    source = tmp_path / "export" / "day.csv"
    executed = []
    source.parent.mkdir()
    for mtime, content in enumerate(["one", "two"]):
        source.write_text(content)
        os.utime(source, (mtime, mtime))
        analysis.run_stages(
            spark, {"a": lambda: executed.append("a")}, str(source.parent), out
        )
    assert executed == ["a", "a"]


def test_factors_preserve_rank_order_across_part_files(spark, out):
    ranked = spark.range(1, 41).selectExpr(
        "repeat('f', int(id)) feature", "1 / id importance"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_report(ranked, out.report("factors"), [ranked.importance.desc()])
        factors = read_side_file(spark, out.report("factors"), FACTORS_SCHEMA)
        assert collect_sorted_rows(factors, "row_no", "feature") == [
            (n, "f" * n) for n in range(1, 41)
        ]
    assert len(list(Path(out.report("factors")).glob("*.csv"))) > 1
