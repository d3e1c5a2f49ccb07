"""Write the five business reports as CSV and return each as read back from storage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.operators import evaluation, funnel, insights, segments, timing
from shoptrail.schema import FACTORS_SCHEMA, SEGMENT_NAMES_SCHEMA
from shoptrail.sources.csv_files import read_side_file, write_report
from shoptrail.sources.tables import read_table
from shoptrail.sources.workspace import RunFolder


@dataclass(frozen=True)
class ReportInputs:
    """Input paths for the reports.

    Segments and predictions are each read from the first candidate path that exists. A missing
    input raises an error unless ``fallbacks`` has a DataFrame keyed by that field's name.
    """

    events: str
    segments: Sequence[str]
    predictions: Sequence[str]
    names: str
    factors: str
    fallbacks: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_run(cls, spark: SparkSession, out: RunFolder) -> "ReportInputs":
        """Use a run's outputs, defaulting to numbered segments if 'segment_names' is missing."""
        assignments = read_table(spark, out.table("user_clusters"))
        return cls(
            events=out.table("enriched_events"),
            segments=[out.table("user_clusters")],
            predictions=[out.table("conversion_predictions")],
            names=out.report("segment_names"),
            factors=out.report("feature_importance"),
            fallbacks={"names": segments.default_segment_names(assignments)},
        )


def write_funnel(events: DataFrame, out: RunFolder) -> DataFrame:
    """Write the event counts for each funnel stage."""
    report = funnel.conversion_funnel(events)
    return write_report(report, out.report("conversion_funnel"), ["stage_order"])


def write_heatmap(events: DataFrame, out: RunFolder) -> DataFrame:
    """Write the purchase rate by hour and weekday."""
    report = timing.conversion_heatmap(events)
    return write_report(report, out.report("conversion_heatmap"), ["hour_of_day"])


def write_page_ranking(
    events: DataFrame, assignments: DataFrame, names: DataFrame, out: RunFolder
) -> DataFrame:
    """Write the page category ranking for each segment."""
    report = segments.segment_page_ranking(
        events, segments.standardize_segments(assignments), names
    )
    return write_report(
        report, out.report("segment_page_ranking"), ["cluster", "page_rank"]
    )


def write_confusion_matrix(predictions: DataFrame, out: RunFolder) -> DataFrame:
    """Write the confusion matrix of actual versus predicted conversions."""
    report = evaluation.confusion_matrix(predictions)
    return write_report(report, out.report("confusion_matrix"), ["actual"])


def write_insights(
    stages: DataFrame, names: DataFrame, factors: DataFrame, out: RunFolder
) -> DataFrame:
    """Write the business insights summary."""
    report = insights.business_insights(stages, names, factors)
    return write_report(report, out.report("business_insights"), ["position"])


def write_reports(
    spark: SparkSession, inputs: ReportInputs, out: RunFolder
) -> dict[str, DataFrame]:
    """Write all five reports and return them by name. Nothing is written if an input is missing."""
    get_fallback = inputs.fallbacks.get
    events, assignments, predictions, names, factors = run_concurrently(
        spark,
        lambda: read_table(spark, inputs.events, fallback=get_fallback("events")),
        lambda: read_table(spark, *inputs.segments, fallback=get_fallback("segments")),
        lambda: read_table(
            spark, *inputs.predictions, fallback=get_fallback("predictions")
        ),
        lambda: read_side_file(
            spark, inputs.names, SEGMENT_NAMES_SCHEMA, get_fallback("names")
        ),
        lambda: read_side_file(
            spark, inputs.factors, FACTORS_SCHEMA, get_fallback("factors")
        ),
    )

    def write_funnel_and_insights() -> tuple[DataFrame, DataFrame]:
        stages = write_funnel(events, out)
        return stages, write_insights(stages, names, factors, out)

    (stages, summary), heatmap, ranking, confusion = run_concurrently(
        spark,
        write_funnel_and_insights,
        lambda: write_heatmap(events, out),
        lambda: write_page_ranking(events, assignments, names, out),
        lambda: write_confusion_matrix(predictions, out),
    )
    return {
        "conversion_funnel": stages,
        "conversion_heatmap": heatmap,
        "segment_page_ranking": ranking,
        "confusion_matrix": confusion,
        "business_insights": summary,
    }


def _unpivot_grid(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table to long format, using its first column as the row label."""
    return wide_df.unpivot(
        wide_df.columns[0], wide_df.columns[1:], "column_label", "value"
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine all five reports' metrics in long format, for dashboards and run comparisons."""
    confusion = reports["confusion_matrix"].toDF("actual", "0", "1", "All")
    long_reports = {
        "conversion_funnel": _unpivot_grid(
            reports["conversion_funnel"].drop("stage_order")
        ),
        "conversion_heatmap": _unpivot_grid(reports["conversion_heatmap"]),
        "segment_page_ranking": reports["segment_page_ranking"].drop(
            "page_rank", "cluster_name"
        ),
        "confusion_matrix": _unpivot_grid(confusion),
        "business_insights": _unpivot_grid(
            reports["business_insights"].select("topic", "figure")
        ),
    }
    labelled_reports = [
        df.toDF("row_label", "column_label", "value").selectExpr(
            f"'{name}' AS report", "string(row_label)", "column_label", "double(value)"
        )
        for name, df in long_reports.items()
    ]
    return reduce(DataFrame.union, labelled_reports)
