"""Queries for prediction evaluation, business insights and end-to-end reporting runs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.operators import evaluation, funnel
from shoptrail.plans import analysis, preprocessing, reporting
from shoptrail.queries.funnels import (
    CONVERSION_FUNNEL_SQL,
    CONVERSION_HEATMAP_SQL,
    FUNNEL_DROPOFF_SQL,
)
from shoptrail.queries.segments import SEGMENT_PAGE_COUNTS_SQL
from shoptrail.sources.csv_files import write_report
from shoptrail.sources.tables import input_path, load
from shoptrail.sources.workspace import RunFolder

_VALID_PREDICTIONS_SQL = (
    "FROM scored_sessions WHERE converted IN (0, 1) AND prediction IN (0, 1)"
)

CONFUSION_MATRIX_SQL = f"""
SELECT actual, count(*) FILTER (prediction = 0) AS predicted_0,
    count(*) FILTER (prediction = 1) AS predicted_1, count(prediction) AS total
FROM (VALUES ('0', 0), ('1', 1), ('All', 0), ('All', 1)) AS labels(actual, converted)
LEFT JOIN ({_VALID_PREDICTIONS_SQL}) USING (converted) GROUP BY actual
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix for the stored predictions, with row and column totals."""
    out = RunFolder.fresh(spark, "confusion_matrix")
    return reporting.write_confusion_matrix(
        load(spark, data_dir, "scored_sessions"), out
    )


_METRIC_COLUMNS_SQL = """
    avg(if(prediction = converted, 1, 0)) AS accuracy,
    avg(converted) FILTER (prediction = 1) AS precision_score,
    avg(prediction) FILTER (converted = 1) AS recall_score
"""

PREDICTION_METRICS_SQL = f"""
SELECT count(*) AS judged_rows, (SELECT count(*) FROM scored_sessions) - count(*) AS skipped_rows,
    {_METRIC_COLUMNS_SQL},
    2 * sum(converted * prediction) / nullif(sum(converted + prediction), 0) AS f1_score
{_VALID_PREDICTIONS_SQL}
"""


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 for the stored predictions."""
    return evaluation.prediction_metrics(load(spark, data_dir, "scored_sessions"))


METRICS_BY_SEGMENT_SQL = f"""
SELECT coalesce(cluster::TEXT, 'none') AS segment,
    count(*) FILTER (converted = 1 AND prediction = 1) AS tp,
    count(*) FILTER (converted = 0 AND prediction = 1) AS fp,
    count(*) FILTER (converted = 1 AND prediction = 0) AS fn,
    count(*) FILTER (converted = 0 AND prediction = 0) AS tn, {_METRIC_COLUMNS_SQL}
FROM ({_VALID_PREDICTIONS_SQL}) j LEFT JOIN prior_segments s ON s.user_id = coalesce(j.user_id, 'unknown')
GROUP BY segment
"""


def prediction_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification metrics for the stored predictions by user segment."""
    return evaluation.prediction_metrics_by_segment(
        load(spark, data_dir, "scored_sessions"),
        load(spark, data_dir, "prior_segments"),
    )


INSIGHT_FINDINGS_SQL = f"""
SELECT 1 AS position, 'segments' AS topic, count(*)::DOUBLE AS figure,
    coalesce(list(cluster_name || ' (Cluster ' || cluster_id || ')' ORDER BY row_no), []) AS details
FROM segment_names WHERE cluster_id IS NOT NULL AND cluster_name IS NOT NULL
UNION ALL
SELECT 2, 'funnel', (SELECT conversion_rate FROM ({CONVERSION_FUNNEL_SQL}) WHERE stage_order = 4),
    list(from_stage || ' to ' || to_stage || ': ' || dropoff ORDER BY step)
FROM ({FUNNEL_DROPOFF_SQL})
UNION ALL SELECT 3, 'peak_times', NULL, []
UNION ALL
SELECT 4, 'factors', NULL, coalesce(list(feature ORDER BY row_no)[:3], [])
FROM scorer_factors WHERE feature IS NOT NULL
UNION ALL SELECT 5, 'journey', NULL, []
"""


def business_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one insight row per topic: segments, funnel, peak times, top features and journeys."""
    return reporting.write_insights(
        funnel.conversion_funnel(load(spark, data_dir, "click_log")),
        load(spark, data_dir, "segment_names"),
        load(spark, data_dir, "scorer_factors"),
        RunFolder.fresh(spark, "business_insights"),
    )


REPORT_CELLS_SQL = f"""
SELECT 'conversion_funnel' AS report, stage AS row_label,
    unnest(['event_count', 'conversion_rate']) AS column_label,
    unnest([event_count, conversion_rate]) AS value
FROM ({CONVERSION_FUNNEL_SQL})
UNION ALL
SELECT 'conversion_heatmap', hour_of_day::TEXT,
    unnest(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun']),
    unnest([mon, tue, wed, thu, fri, sat, sun])
FROM ({CONVERSION_HEATMAP_SQL})
UNION ALL
SELECT 'segment_page_ranking', cluster::TEXT, page_category, event_count
FROM ({SEGMENT_PAGE_COUNTS_SQL})
UNION ALL
SELECT 'confusion_matrix', actual, unnest(['0', '1', 'All']),
    unnest([predicted_0, predicted_1, total])
FROM ({CONFUSION_MATRIX_SQL})
UNION ALL
SELECT 'business_insights', topic, 'figure', figure FROM ({INSIGHT_FINDINGS_SQL})
"""


def evaluation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five reports from stored inputs and return their numeric values in long format."""
    out = RunFolder.fresh(spark, "evaluation_reports")
    inputs = reporting.ReportInputs(
        events=out.table("enriched_events"),
        segments=[out.table("user_clusters"), input_path(data_dir, "prior_segments")],
        predictions=[
            out.table("conversion_predictions"),
            input_path(data_dir, "scored_sessions"),
        ],
        names=out.report("segment_names"),
        factors=out.report("scorer_factors"),
    )
    run_concurrently(
        spark,
        lambda: preprocessing.write_enriched_events(
            load(spark, data_dir, "click_log"), out
        ),
        lambda: write_report(load(spark, data_dir, "segment_names"), inputs.names),
        lambda: write_report(load(spark, data_dir, "scorer_factors"), inputs.factors),
    )
    return reporting.unpivot_reports(reporting.write_reports(spark, inputs, out))


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw export and return the size and score of each output."""
    out = RunFolder.fresh(spark, "full_analysis_run")
    return analysis.analyze_export(
        spark, input_path(data_dir, "click_export"), out.root
    )
