"""Resumable end-to-end analysis pipeline, from a raw export or a typed log to the reports.

Stages share data only through the run folder. Each writes a small checkpoint record once all
its outputs are written, so a restart can identify completed stages from the folder alone.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.plans import conversion, features, preprocessing, reporting, segmentation
from shoptrail.sources import files
from shoptrail.sources.csv_files import read_side_file, write_report
from shoptrail.sources.raw_export import read_export_lines
from shoptrail.sources.tables import read_table, create_local_table
from shoptrail.sources.workspace import RunFolder, temporary_tables

logger = logging.getLogger(__name__)


class OutputSpec(NamedTuple):
    """An output table or report, with the SQL aggregates that compute its size and score."""

    name: str
    kind: Literal["table", "report"]
    size: str = "count(*)"
    score: str = "NULL"

    def measure(self, spark: SparkSession, run_folder: RunFolder) -> DataFrame:
        """Read the output from the run folder and return one row with its name, size and score."""
        if self.kind == "table":
            output_df = read_table(spark, run_folder.table(self.name))
        else:
            output_df = read_side_file(spark, run_folder.report(self.name))
        return output_df.selectExpr(
            f"'{self.name}' AS output",
            f"bigint({self.size}) AS n",
            f"double({self.score}) AS score",
        )


_EVALUATED_COUNT_SQL = "sum(total) FILTER (WHERE actual <> 'All')"
_CORRECT_COUNT_SQL = (
    "sum(CASE actual WHEN '0' THEN predicted_0 WHEN '1' THEN predicted_1 END)"
)

_EXPORT_OUTPUTS = (
    OutputSpec("rejected_lines", "table"),
    OutputSpec("enriched_events", "table"),
    OutputSpec("user_features", "table"),
    OutputSpec("conversion_features", "table"),
    OutputSpec("kmeans_elbow", "report"),
    OutputSpec("user_clusters", "table", score="sum(sq_distance)"),
    OutputSpec(
        "conversion_predictions", "table", score="avg(int(prediction = converted))"
    ),
    OutputSpec("feature_importance", "report"),
    OutputSpec("conversion_funnel", "report", size="sum(event_count)"),
    OutputSpec("conversion_heatmap", "report"),
    OutputSpec("segment_page_ranking", "report", size="sum(event_count)"),
    OutputSpec(
        "confusion_matrix",
        "report",
        size=_EVALUATED_COUNT_SQL,
        score=f"{_CORRECT_COUNT_SQL} / {_EVALUATED_COUNT_SQL}",
    ),
    OutputSpec("business_insights", "report"),
)

_LOG_OUTPUTS = (
    OutputSpec("enriched_events", "table"),
    OutputSpec("user_features", "table"),
    OutputSpec("conversion_features", "table"),
    OutputSpec("conversion_funnel", "report"),
    OutputSpec("conversion_heatmap", "report"),
)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    input_path: str,
    run_folder: RunFolder,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the stages in order, skipping those already completed for this input.

    The first failure aborts the run. A stage without a completed checkpoint is rerun regardless
    of any partial output, as is every later stage. Returns each completed stage's position,
    attempt number and duration in seconds, which are also written to the 'run_stages' report.
    """
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"There is no stage {stop_after!r} among {list(stages)}")
    start_time = time.monotonic()
    input_fingerprint = files.fingerprint_path(spark, input_path)
    attempts_record = files.read_json_record(
        spark, run_folder.progress("attempts.json")
    ) or {"attempts": 0}
    attempt = attempts_record["attempts"] + 1
    files.write_json_record(
        spark, run_folder.progress("attempts.json"), {"attempts": attempt}
    )

    completed_stages, latest_attempt = [], 0
    for position, (name, stage) in enumerate(stages.items(), start=1):
        checkpoint_path = run_folder.progress(f"{name}.json")
        checkpoint = files.read_json_record(spark, checkpoint_path) or {}
        if (
            checkpoint.get("input") == input_fingerprint
            and checkpoint["attempt"] >= latest_attempt
        ):
            logger.info(
                "Stage %s was completed by attempt %d", name, checkpoint["attempt"]
            )
        else:
            logger.info("Stage %s is starting", name)
            files.write_json_record(
                spark, checkpoint_path, {"started_by_attempt": attempt}
            )
            stage_start_time = time.monotonic()
            with temporary_tables(spark):
                stage()
            elapsed_seconds = time.monotonic() - stage_start_time
            checkpoint = {
                "input": input_fingerprint,
                "attempt": attempt,
                "seconds": elapsed_seconds,
            }
            files.write_json_record(spark, checkpoint_path, checkpoint)
        latest_attempt = checkpoint["attempt"]
        completed_stages.append(
            (name, position, checkpoint["attempt"], checkpoint["seconds"])
        )
        if name == stop_after:
            break

    logger.info("Attempt %d took %.1f seconds", attempt, time.monotonic() - start_time)
    schema = "stage string, position int, attempt int, seconds double"
    summary = create_local_table(spark, completed_stages, schema)
    return write_report(summary, run_folder.report("run_stages"), ["position"])


def _summarize_outputs(
    spark: SparkSession, run_folder: RunFolder, outputs: Sequence[OutputSpec]
) -> DataFrame:
    summaries = run_concurrently(
        spark, *[partial(output.measure, spark, run_folder) for output in outputs]
    )
    return reduce(DataFrame.union, summaries)


def analyze_export(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Run preprocessing, feature engineering, both models and all reports on a raw CSV export.

    Calling it again with the same arguments resumes an interrupted run. Returns the size and
    score of every output, or the completed stages if ``stop_after`` is set.
    """
    run_folder = RunFolder(output_folder)
    stages = {
        "preprocess": lambda: preprocessing.preprocess(
            read_export_lines(spark, input_path), run_folder
        ),
        "features": lambda: features.build_feature_tables(spark, run_folder),
        "models": lambda: run_concurrently(
            spark,
            lambda: segmentation.segment_users(spark, run_folder),
            lambda: conversion.train_conversion_model(spark, run_folder),
        ),
        "reports": lambda: reporting.write_reports(
            spark, reporting.ReportInputs.of_run(spark, run_folder), run_folder
        ),
    }
    completed_stages = run_stages(spark, stages, input_path, run_folder, stop_after)
    if stop_after is not None:
        return completed_stages
    return _summarize_outputs(spark, run_folder, _EXPORT_OUTPUTS)


def analyze_log(
    spark: SparkSession,
    log_path: str,
    output_folder: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Build enriched events, features and model-independent reports from a typed Parquet log.

    Calling it again with the same arguments resumes an interrupted run. Returns one row per
    completed output with its position, the attempt that wrote it and its row count.
    """
    run_folder = RunFolder(output_folder)

    def read_enriched_events() -> DataFrame:
        return read_table(spark, run_folder.table("enriched_events"))

    stages = {
        "enriched_events": lambda: preprocessing.write_enriched_events(
            read_table(spark, log_path), run_folder
        ),
        "user_features": lambda: features.build_user_features(spark, run_folder),
        "conversion_features": lambda: features.build_conversion_features(
            spark, run_folder
        ),
        "conversion_funnel": lambda: reporting.write_funnel(
            read_enriched_events(), run_folder
        ),
        "conversion_heatmap": lambda: reporting.write_heatmap(
            read_enriched_events(), run_folder
        ),
    }
    completed_stages = run_stages(spark, stages, log_path, run_folder, stop_after)
    completed_outputs = (
        _LOG_OUTPUTS[: list(stages).index(stop_after) + 1]
        if stop_after
        else _LOG_OUTPUTS
    )
    return (
        completed_stages.withColumnRenamed("stage", "output")
        .join(_summarize_outputs(spark, run_folder, completed_outputs), "output")
        .selectExpr("output", "position", "attempt", "n AS row_count")
    )
