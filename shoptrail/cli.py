"""Command-line interface for running the full analysis pipeline or an individual job."""

import argparse
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.deliveries import (
    build_new_session_examples,
    build_new_user_profiles,
)
from shoptrail.plans import (
    analysis,
    conversion,
    features,
    preprocessing,
    reporting,
    segmentation,
    tuning,
)
from shoptrail.sources.headed_logs import read_log_by_header
from shoptrail.sources.raw_export import read_export_lines
from shoptrail.sources.tables import read_table
from shoptrail.sources.workspace import RunFolder

logger = logging.getLogger("shoptrail")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the full analysis pipeline on a raw CSV export."""
    return analysis.analyze_export(spark, args.input, args.folder, args.stop_after)


def _run_analyze_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the events, features, funnel and heatmap stages on a typed Parquet log."""
    return analysis.analyze_log(spark, args.input, args.folder, args.stop_after)


def _run_preprocess(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, profile and enrich a raw CSV export."""
    return preprocessing.preprocess(
        read_export_lines(spark, args.input), RunFolder(args.folder)
    )


def _run_preprocess_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile and enrich CSV logs with varying schemas, using each file's header."""
    log_df = read_log_by_header(spark, args.input)
    return preprocessing.profile_and_enrich(log_df, RunFolder(args.folder))


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune random forest hyperparameters on the run's sessions and save the best model."""
    run_folder = RunFolder(args.folder)
    return tuning.tune_forest(
        read_table(spark, run_folder.table("session_examples")), run_folder
    )


def _run_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build both feature tables from the run's enriched events."""
    return features.build_feature_tables(spark, RunFolder(args.folder))


def _run_segment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster users based on the run's user features."""
    k = None if args.choose_k else args.k
    assignments_df = segmentation.segment_users(spark, RunFolder(args.folder), k)
    return assignments_df.groupBy("cluster").count().orderBy("cluster")


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and evaluate a random forest on the run's conversion features."""
    return conversion.train_conversion_model(spark, RunFolder(args.folder))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the five business reports from the run's events, segments and predictions."""
    run_folder = RunFolder(args.folder)
    reports = reporting.write_reports(
        spark, reporting.ReportInputs.of_run(spark, run_folder), run_folder
    )
    return reports["business_insights"].select("title", "figure", "details")


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a feed's new sessions with the run's saved encoder and random forest."""
    run_folder = RunFolder(args.folder)
    feed_df = read_table(spark, args.input)
    existing_df = read_table(spark, run_folder.table("session_examples"))
    scorer = conversion.SessionScorer.load(spark, run_folder)
    return conversion.write_session_scores(
        scorer, build_new_session_examples(feed_df, existing_df), run_folder
    )


def _run_assign(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assign a feed's new users to the run's saved segments."""
    run_folder = RunFolder(args.folder)
    feed_df = read_table(spark, args.input)
    existing_df = read_table(spark, run_folder.table("user_profiles"))
    return segmentation.assign_users(
        build_new_user_profiles(feed_df, existing_df), run_folder
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    result_df = pkgutil.resolve_name(f"shoptrail.queries.{args.name}")(
        spark, args.data_dir
    )
    if args.save is None:
        return result_df
    result_df.write.parquet(args.save)
    return read_table(spark, args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Click-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, input_help: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        if input_help:
            subparser.add_argument("input", help=input_help)
        subparser.add_argument(
            "folder", help="the run's folder of tables, models and reports"
        )
        subparser.set_defaults(command=command)
        return subparser

    export_help = "CSV files, or a Parquet table of their lines named *.parquet"
    for analyze_parser in add_command(
        "analyze", _run_analyze, export_help
    ), add_command("analyze-log", _run_analyze_log, "a Parquet log"):
        analyze_parser.add_argument(
            "--stop-after", metavar="STAGE", help="the last stage to run for now"
        )
    add_command("preprocess", _run_preprocess, export_help)
    add_command("preprocess-logs", _run_preprocess_logs, "CSV files with headers")
    add_command("features", _run_features)
    k_group = add_command("segment", _run_segment).add_mutually_exclusive_group()
    k_group.add_argument(
        "--k", type=int, default=segmentation.DEFAULT_SEGMENT_COUNT, help="how many"
    )
    k_group.add_argument(
        "--choose-k", action="store_true", help="take k from the cost curve"
    )
    add_command("train", _run_train)
    add_command("tune", _run_tune)
    add_command("report", _run_report)
    add_command("score", _run_score, "a Parquet feed of delivered events")
    add_command("assign", _run_assign, "a Parquet feed of delivered events")

    query_parser = subparsers.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query_parser.add_argument(
        "name", help="module and query, such as funnels.visitor_funnel"
    )
    query_parser.add_argument(
        "data_dir", help="the folder that holds click_log.parquet and the others"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="a new Parquet table for the whole result"
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    spark = SparkSession.builder.appName("shoptrail").getOrCreate()
    try:
        args.command(spark, args).show(truncate=False)
    except Exception:
        logger.exception("Failed after %.1f seconds", time.monotonic() - start_time)
        return 1
    logger.info("Finished in %.1f seconds", time.monotonic() - start_time)
    return 0
