"""Tests for the random forest conversion model and its jobs, evaluated on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import count, expr

from shoptrail.ml.forest import ForestSettings
from shoptrail.ml.splits import stratified_split
from shoptrail.operators.evaluation import CONFUSION_OUTCOMES, metrics_by_threshold
from shoptrail.operators.sessions import early_session_examples
from shoptrail.plans import conversion as jobs
from shoptrail.plans.features import write_conversion_features
from shoptrail.queries import behaviour, conversion, features
from shoptrail.sources.csv_files import read_side_file
from shoptrail.sources.tables import load, read_table, create_local_table
from tests.support import (
    assert_rows_equal,
    balanced_accuracy,
    read_report_lines,
    collect_sorted_rows,
    run_sql,
)


def test_forest_learns_synthetic_signal_without_test_label_leakage(spark):
    points = np.random.default_rng(5).random((300, 3))
    rows = [
        (f"s{n}", [*point, 0.0], int(point[0] > 0.8)) for n, point in enumerate(points)
    ]
    df = create_local_table(
        spark, rows, "session_id string, features array<double>, converted int"
    )
    split_df, class_balance = stratified_split(df)
    trial = jobs.Trial.run(split_df, class_balance, ForestSettings())
    assert (
        balanced_accuracy(
            collect_sorted_rows(trial.held_out(), "converted", "prediction")
        )
        > 0.9
    )

    importances = trial.forest.importances(spark, ["signal", "b", "c", "constant"])
    ranked = collect_sorted_rows(
        importances, "importance_rank", "feature", "importance"
    )
    assert ranked[0][1] == "signal" and ranked[-1] == (4, "constant", 0)
    assert sum(row[2] for row in ranked) == pytest.approx(1)

    flipped_df = split_df.withColumn(
        "converted", expr("if(split = 'test', 1 - converted, converted)")
    )
    flipped_trial = jobs.Trial.run(
        flipped_df.repartition(3), class_balance, ForestSettings()
    )
    assert_rows_equal(
        flipped_trial.held_out().drop("converted"), trial.held_out().drop("converted")
    )


def test_training_job_writes_consistent_outputs(spark, medium_dir, out):
    write_conversion_features(behaviour.session_examples(spark, medium_dir), out)
    result = jobs.train_conversion_model(spark, out).first()
    examples = read_table(spark, out.table("session_examples"))
    assert result.train_rows + result.test_rows == examples.count()
    assert result.test_rows == math.ceil(examples.count() / 5)
    assert result.accuracy == (result.tp + result.tn) / result.test_rows

    predictions = read_table(spark, out.table("conversion_predictions"))
    outcomes = collect_sorted_rows(predictions, "converted", "prediction")
    assert (len(outcomes), outcomes.count((1, 1))) == (result.test_rows, result.tp)
    assert balanced_accuracy(outcomes) >= 0.78

    test_df = examples.join(predictions, "session_id", "left_semi")
    assert_rows_equal(jobs.SessionScorer.load(spark, out).score(test_df), predictions)

    top_features = read_report_lines(out.report("top_features"))
    assert top_features == read_report_lines(out.report("feature_importance"))[:11]
    assert top_features[1].startswith("add_to_cart_count,")
    class_distribution = read_side_file(spark, out.report("class_distribution"))
    assert_rows_equal(
        class_distribution, run_sql(medium_dir, conversion.CLASS_WEIGHTS_SQL).fetchall()
    )


def test_training_raises_on_single_class(spark, small_dir):
    negatives_df = behaviour.session_examples(spark, small_dir).where("converted = 0")
    with pytest.raises(ValueError, match="at least two rows"):
        jobs.fit_scorer(negatives_df)


def test_only_held_out_sessions_are_predicted(spark, awkward_dir):
    result = conversion.conversion_predictions(spark, awkward_dir)
    labels_sql = (
        f"SELECT session_id, user_id, converted FROM ({behaviour.SESSION_EXAMPLES_SQL})"
    )
    assert_rows_equal(
        result.select(result.columns[:3]), run_sql(awkward_dir, labels_sql).fetchall()
    )
    for split, probability, prediction in collect_sorted_rows(
        result, "split", "probability", "prediction"
    ):
        if split == "train":
            assert probability is None and prediction is None
        else:
            assert 0 <= probability <= 1 and prediction == int(probability > 0.5)


def test_every_feature_is_ranked(spark, awkward_dir):
    ranked = collect_sorted_rows(conversion.feature_importance(spark, awkward_dir))
    descriptions = run_sql(awkward_dir, features.FEATURE_DESCRIPTIONS_SQL).fetchall()
    names = [row[1] for row in descriptions if row[0] == "conversion_features"]
    assert [row[0] for row in ranked] == sorted(names)
    by_importance = sorted(ranked, key=lambda row: (-row[1], row[0]))
    assert [row[2] for row in by_importance] == list(range(1, len(names) + 1))


def test_saved_model_generalizes_to_new_sessions(spark, medium_dir):
    scores = conversion.score_new_sessions(spark, medium_dir)
    labels_sql = (
        f"SELECT session_id, converted FROM ({features.NEW_SESSION_EXAMPLES_SQL})"
    )
    assert_rows_equal(
        scores.select("session_id", "converted"),
        run_sql(medium_dir, labels_sql).fetchall(),
    )
    assert (
        balanced_accuracy(collect_sorted_rows(scores, "converted", "prediction"))
        >= 0.72
    )


def test_sheet_classifier_meets_accuracy_threshold(spark, medium_dir):
    test_df = conversion.classify_session_sheet(spark, medium_dir).where(
        "split = 'test'"
    )
    assert (
        balanced_accuracy(collect_sorted_rows(test_df, "converted", "prediction"))
        >= 0.78
    )


def test_sheet_split_sizes_are_exact_with_duplicates_and_nulls(spark, awkward_dir):
    result = conversion.classify_session_sheet(spark, awkward_dir)
    labels_sql = "SELECT visit_id, did_buy FROM session_sheet WHERE did_buy IN (0, 1)"
    rows = run_sql(awkward_dir, labels_sql).fetchall()
    assert_rows_equal(result.select("session_id", "converted"), rows)
    test_size = math.ceil(len(rows) / 5)
    assert_rows_equal(
        result.groupBy("split").agg(count("*"), count("prediction")),
        [("test", test_size, test_size), ("train", len(rows) - test_size, 0)],
    )


def test_early_session_features_use_only_first_three_events(spark, awkward_dir):
    expected_sql = f"""
        WITH steps AS ({behaviour.SESSION_STEPS_SQL})
        SELECT examples.* REPLACE (bought AS converted)
        FROM (WITH click_log AS (FROM steps WHERE step <= 3)
            {behaviour.SESSION_EXAMPLES_SQL}) examples
        JOIN (
            SELECT session_id, max(if(event_type = 'purchase', 1, 0)) AS bought
            FROM steps GROUP BY session_id HAVING count(*) >= 3) USING (session_id)
        WHERE examples.converted = 0"""
    examples = early_session_examples(load(spark, awkward_dir, "click_log"))
    assert_rows_equal(examples, run_sql(awkward_dir, expected_sql).fetchall())


def test_early_conversion_model_meets_auc_threshold(spark, large_dir):
    test_df = conversion.early_conversion_model(spark, large_dir).where(
        "split = 'test'"
    )
    labels, scores = np.array(
        collect_sorted_rows(test_df, "converted", "probability")
    ).T
    roc_auc = (scores[labels == 1][:, None] > scores[labels == 0]).mean()
    assert roc_auc >= 0.58


def test_cross_validation_folds_cover_all_sessions_and_meet_accuracy_threshold(
    spark, medium_dir
):
    folds, sizes, positives, _, balanced_accuracies = zip(
        *collect_sorted_rows(conversion.cross_validate_conversion(spark, medium_dir))
    )
    totals_sql = (
        f"SELECT count(*), sum(converted) FROM ({behaviour.SESSION_EXAMPLES_SQL})"
    )
    assert folds == (1, 2, 3, 4, 5)
    assert (sum(sizes), sum(positives)) == run_sql(medium_dir, totals_sql).fetchone()
    assert max(positives) - min(positives) <= 1 and min(balanced_accuracies) >= 0.78


def compute_confusion_counts_by_threshold(scores):
    for threshold in (step / 20 for step in range(1, 20)):
        outcomes = [
            (label, int(probability > threshold)) for label, probability in scores
        ]
        yield threshold, *map(outcomes.count, CONFUSION_OUTCOMES.values())


def test_probability_equal_to_threshold_is_classified_negative(spark):
    scores = [(step % 2, step / 20) for step in range(21)]
    df = create_local_table(spark, scores, "converted int, probability double")
    result = metrics_by_threshold(df)
    assert_rows_equal(
        result.select("threshold", *CONFUSION_OUTCOMES),
        compute_confusion_counts_by_threshold(scores),
    )


def test_thresholds_are_evaluated_on_held_out_predictions(spark, awkward_dir):
    test_df = conversion.conversion_predictions(spark, awkward_dir).where(
        "split = 'test'"
    )
    scores = collect_sorted_rows(test_df, "converted", "probability")
    result = conversion.conversion_thresholds(spark, awkward_dir)
    assert_rows_equal(
        result.select("threshold", *CONFUSION_OUTCOMES),
        compute_confusion_counts_by_threshold(scores),
    )


def test_forest_is_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(30_000).selectExpr(
        "string(id) AS session_id",
        "array(double(hash(id) % 99), double(hash(id, 1) % 99)) AS features",
        "int(hash(id) % 99 > hash(id, 2) % 99) AS converted",
    )
    split_df, class_balance = stratified_split(df)
    scores = []
    for cores in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        trial = jobs.Trial.run(
            split_df.repartition(cores), class_balance, ForestSettings(trees=5)
        )
        scores.append(
            collect_sorted_rows(trial.held_out(), "session_id", "probability")
        )
    assert dict(scores[0]) == pytest.approx(dict(scores[1]))


def test_sheet_split_is_independent_of_partitioning_and_column_names(spark, out):
    sheet = spark.range(300).selectExpr(
        "string(nullif(id % 250, 7)) AS visit_id",
        "int(id % 5 = 0) AS did_buy",
        *[
            f"id % 5 AS {name}"
            for name in ("users", "cluster", "features", "split", "count")
        ],
    )
    results = [
        collect_sorted_rows(jobs.classify_sheet(df, out, ForestSettings(trees=5)))
        for df in (sheet, sheet.repartition(5))
    ]
    assert results[0] == results[1] and len(results[0]) == 300
