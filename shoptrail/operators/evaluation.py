"""Evaluation metrics for stored conversion predictions.

Only rows whose label and prediction are each 0 or 1 are evaluated; 1 is the positive class.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
)

from shoptrail.functions.text import user_id_or_unknown
from shoptrail.operators.sheets import resolve_column

# Maps each confusion matrix outcome to its (label, prediction) pair.
CONFUSION_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Metrics derived from the confusion counts; each is null when its denominator is 0.
_METRIC_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "precision_score": "try_divide(tp, tp + fp)",
    "recall_score": "try_divide(tp, tp + fn)",
    "f1_score": "try_divide(2 * tp, 2 * tp + fp + fn)",
}


def standardize_predictions(df: DataFrame) -> DataFrame:
    """Resolve label and prediction columns by substring ('convert', 'predict'); cast to double."""
    df = resolve_column(df, "prediction", ["predict"], taken=["converted"])
    df = resolve_column(df, "converted", ["convert"], taken=["prediction"])
    return df.withColumns(
        {name: col(name).try_cast("double") for name in ("converted", "prediction")}
    )


def confusion_count_aggs() -> list[Column]:
    """Return aggregate expressions for tp, fp, fn and tn."""
    return [
        expr(f"count_if(converted = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in CONFUSION_OUTCOMES.items()
    ]


def metric_columns(*names: str) -> list[Column]:
    """Return expressions that compute the named metrics from confusion counts."""
    return [expr(f"{_METRIC_EXPRESSIONS[name]} AS {name}") for name in names]


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix with row and column totals. It always has three rows."""
    return (
        standardize_predictions(predictions)
        .agg(*confusion_count_aggs())
        .selectExpr(
            "stack(3, '0', tn, fp, '1', fn, tp, 'All', tn + fn, fp + tp)"
            " AS (actual, predicted_0, predicted_1)"
        )
        .selectExpr("*", "predicted_0 + predicted_1 AS total")
    )


def prediction_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the evaluated and skipped row counts and the classification metrics."""
    return (
        standardize_predictions(predictions)
        .agg(*confusion_count_aggs(), count("*").alias("all_rows"))
        .withColumn("judged_rows", expr("tp + fp + fn + tn"))
        .select(
            "judged_rows",
            expr("all_rows - judged_rows AS skipped_rows"),
            *metric_columns("accuracy", "precision_score", "recall_score", "f1_score"),
        )
    )


def prediction_metrics_by_segment(
    predictions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute confusion counts and metrics per user segment; unmatched users fall under 'none'."""
    segment = coalesce(col("cluster").cast("string"), lit("none")).alias("segment")
    return (
        standardize_predictions(predictions)
        .where("converted IN (0, 1) AND prediction IN (0, 1)")
        .groupBy(user_id_or_unknown())
        .agg(*confusion_count_aggs())
        .join(segments, "user_id", "left")
        .groupBy(segment)
        .agg(*[F.sum(name).alias(name) for name in CONFUSION_OUTCOMES])
        .select("*", *metric_columns("accuracy", "precision_score", "recall_score"))
    )


def metrics_by_threshold(predictions: DataFrame, steps: int = 20) -> DataFrame:
    """Compute confusion counts and metrics at evenly spaced probability thresholds.

    A session is predicted positive if its probability exceeds the threshold. Rows are
    pre-aggregated per step, so additional thresholds need no extra pass over the data.
    """
    step = ceil(col("probability") * steps).alias("step")
    step_counts = predictions.groupBy("converted", step).count()
    confusion_aggs = [
        expr(
            f"sum(if(converted = {label} AND int(step > cut) = {prediction}, count, 0)) AS {name}"
        )
        for name, (label, prediction) in CONFUSION_OUTCOMES.items()
    ]
    return (
        step_counts.withColumn("cut", explode(sequence(lit(1), lit(steps - 1))))
        .groupBy((col("cut") / steps).alias("threshold"))
        .agg(*confusion_aggs)
        .select("*", *metric_columns("precision_score", "recall_score", "f1_score"))
    )


def roc_curve(predictions: DataFrame, steps: int = 200) -> DataFrame:
    """Compute false and true positive rates at evenly spaced probability thresholds."""
    return metrics_by_threshold(predictions, steps).selectExpr(
        "threshold",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "recall_score AS true_positive_rate",
    )


def calibration_curve(
    predictions: DataFrame, score_columns: list[str], bins: int = 10
) -> DataFrame:
    """Compare predicted and observed conversion rates per score in equal-width bins over [0, 1]."""
    return (
        predictions.unpivot("converted", score_columns, "score", "value")
        .groupBy("score", least(floor(col("value") * bins), lit(bins - 1)).alias("bin"))
        .agg(
            count("*").alias("sessions"),
            avg("value").alias("predicted"),
            avg("converted").alias("observed"),
        )
    )
