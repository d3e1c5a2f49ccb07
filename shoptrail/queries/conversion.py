"""Queries that train, evaluate and apply the session conversion model."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.ml import splits
from shoptrail.operators.evaluation import metrics_by_threshold
from shoptrail.operators.sessions import early_session_examples
from shoptrail.plans import conversion, features, tuning
from shoptrail.queries.behaviour import SESSION_EXAMPLES_SQL, session_examples
from shoptrail.queries.features import load_new_session_examples
from shoptrail.sources.tables import load, write_table
from shoptrail.sources.workspace import RunFolder, materialize


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions 80/20 into exactly sized train and test sets, stratified by label."""
    labels = materialize(
        session_examples(spark, data_dir).select("session_id", "converted")
    )
    split, _ = splits.stratified_split(labels)
    return split


CLASS_WEIGHTS_SQL = f"""
WITH classes AS (
    SELECT converted, count(*) AS sessions, sum(count(*)) OVER () AS n
    FROM ({SESSION_EXAMPLES_SQL}) GROUP BY converted
), quotas AS (
    SELECT *, (n + 4) // 5 AS held_out, held_out * sessions // n AS quota,
        held_out * sessions % n AS remainder
    FROM classes
), kept AS (
    SELECT *, sessions - quota - if(
        row_number() OVER (ORDER BY remainder DESC, converted) <= held_out - sum(quota) OVER (),
        1, 0) AS train_rows
    FROM quotas
)
SELECT converted, sessions, sessions / n AS share, train_rows::BIGINT AS train_rows,
    sum(train_rows) OVER () / nullif(train_rows * sum(sign(train_rows)) OVER (), 0) AS weight
FROM kept
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session class distribution and the balanced class weights for training."""
    return splits.compute_class_balance(session_examples(spark, data_dir)).describe(
        spark
    )


def train_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions, train and evaluate the random forest, and save the model and results."""
    out = RunFolder.fresh(spark, "train_conversion_model")
    features.write_conversion_features(session_examples(spark, data_dir), out)
    return conversion.train_conversion_model(spark, out)


def conversion_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write test set predictions for evaluation and return every session with its split."""
    out = RunFolder.fresh(spark, "conversion_predictions")
    _, fit_result = conversion.fit_scorer(session_examples(spark, data_dir))
    test_predictions = write_table(
        fit_result.held_out(), out.table("conversion_predictions")
    )
    return fit_result.with_training_rows(test_predictions)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report features ranked by random forest feature importance."""
    out = RunFolder.fresh(spark, "feature_importance")
    scorer, _ = conversion.fit_scorer(session_examples(spark, data_dir))
    return conversion.write_importances(
        spark, scorer.forest, scorer.encoder.feature_names, out
    )


def classify_session_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the random forest on the analyst-provided sheet of labelled sessions."""
    out = RunFolder.fresh(spark, "classify_session_sheet")
    return conversion.classify_sheet(load(spark, data_dir, "session_sheet"), out)


def fit_and_reload_scorer(
    spark: SparkSession, data_dir: str, out: RunFolder
) -> conversion.SessionScorer:
    """Fit and save the encoder and model on the log, then reload them as a downstream job would."""
    scorer, _ = conversion.fit_scorer(session_examples(spark, data_dir))
    scorer.save(spark, out)
    return conversion.SessionScorer.load(spark, out)


def score_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new sessions in the feed with the saved encoder and model fitted on the log."""
    out = RunFolder.fresh(spark, "score_new_sessions")
    scorer, examples = run_concurrently(
        spark,
        lambda: fit_and_reload_scorer(spark, data_dir, out),
        lambda: materialize(load_new_session_examples(spark, data_dir)),
    )
    return conversion.write_session_scores(scorer, examples, out)


def early_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion from a session's first three events, for use on in-progress sessions."""
    examples = early_session_examples(load(spark, data_dir, "click_log"))
    scorer, fit_result = conversion.fit_scorer(examples, encode_from_training_only=True)
    scorer.save(spark, RunFolder.fresh(spark, "early_conversion_model"))
    return fit_result.with_training_rows(fit_result.held_out()).drop(
        "user_id", "prediction"
    )


def cross_validate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the random forest's metrics with five-fold cross-validation."""
    return conversion.cross_validate(session_examples(spark, data_dir))


def conversion_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set precision and recall at each decision threshold from 0.05 to 0.95.

    Balanced class weights inflate predicted probabilities, so 0.5 is rarely the best threshold.
    """
    _, fit_result = conversion.fit_scorer(session_examples(spark, data_dir))
    return metrics_by_threshold(fit_result.held_out())


def tune_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and count by cross-validation; refit, evaluate and save the best model."""
    out = RunFolder.fresh(spark, "tune_conversion_model")
    return tuning.tune_forest(session_examples(spark, data_dir), out)


def calibrate_conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate model scores into conversion probabilities for held-out and new sessions."""
    out = RunFolder.fresh(spark, "calibrate_conversion_scores")
    examples = session_examples(spark, data_dir)
    return tuning.calibrate_scores(
        examples, load_new_session_examples(spark, data_dir), out
    )
