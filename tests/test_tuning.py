"""Tests for random forest hyperparameter tuning and probability calibration."""

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from shoptrail.ml.forest import Forest, ForestSettings
from shoptrail.ml.splits import stratified_folds, stratified_split
from shoptrail.plans import tuning
from shoptrail.plans.conversion import SessionScorer, Trial
from shoptrail.queries import behaviour, features
from shoptrail.sources.csv_files import read_side_file
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_isotonic_regression(scores, labels):
    """Return the distinct scores and their isotonic fit, using pool adjacent violators (PAVA)."""
    unique_scores, group_ids = np.unique(scores, return_inverse=True)
    pools = []
    for total, size in zip(
        np.bincount(group_ids, labels), np.bincount(group_ids), strict=True
    ):
        pool = np.array([total, size, 1])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    return unique_scores, [
        total / size for total, size, width in pools for _ in range(int(width))
    ]


def test_best_candidate_is_refitted_evaluated_and_saved(spark, medium_dir, out):
    examples = behaviour.session_examples(spark, medium_dir)
    stump_result, forest_result = collect_sorted_rows(
        tuning.tune_forest(examples, out, [ForestSettings(20, 5), ForestSettings(1, 0)])
    )
    assert stump_result[4:] == (pytest.approx(0.5, abs=0.01), 0, None)
    assert forest_result[2] + forest_result[3] == examples.count()
    assert (
        forest_result[4] >= 0.8 and forest_result[5] == 1 and forest_result[6] >= 0.75
    )
    assert SessionScorer.load(spark, out).forest.model.getNumTrees == 20
    with pytest.raises(ValueError, match="9999 folds"):
        tuning.tune_forest(examples, out, folds=9999)


@pytest.fixture
def vectors(spark):
    """Labelled vectors with six features, two of which are informative."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "string(id) AS session_id",
        "transform(sequence(1, 6), n -> double(pmod(hash(id, n), 50))) AS features",
        "int(features[0] + features[3] + pmod(hash(id), 60) > 100) AS converted",
    )


def test_truncated_forest_matches_forest_fitted_at_same_depth(spark, vectors):
    split, class_balance = stratified_split(vectors)
    deep_forest = Trial.run(split, class_balance, ForestSettings(10, 8)).forest
    truncated = deep_forest.shallower(spark, [3, 5])
    for depth in (3, 5):
        fitted = Trial.run(split, class_balance, ForestSettings(10, depth)).forest
        assert truncated[depth].model.totalNumNodes == fitted.model.totalNumNodes
        assert_rows_equal(truncated[depth].score(vectors), fitted.score(vectors))


def test_candidates_differing_only_in_depth_share_one_fit_per_fold(
    vectors, monkeypatch
):
    original_fit, fitted_settings = Forest.fit, []

    def fit_spy(*args, settings):
        fitted_settings.append(settings)
        return original_fit(*args, settings=settings)

    monkeypatch.setattr(Forest, "fit", fit_spy)
    deep = ForestSettings(4, 3)
    shallow = ForestSettings(4, 1)
    other = ForestSettings(5, 1)
    assert tuning._group_depth_variants([deep, shallow, other]) == [
        [shallow, deep],
        [other],
    ]
    results = tuning._out_of_fold_scores(*stratified_folds(vectors, 2), [shallow, deep])
    assert fitted_settings == [deep, deep] and results.keys() == {shallow, deep}


def test_calibration_matches_reference_isotonic_fit_on_held_out_scores(
    spark, medium_dir, out
):
    examples = behaviour.session_examples(spark, medium_dir)
    result = tuning.calibrate_scores(
        examples, features.load_new_session_examples(spark, medium_dir), out
    )
    assert result.where(
        "(split = 'train') <> isnull(probability + calibrated)"
    ).isEmpty()
    test, new = (
        np.array(
            collect_sorted_rows(
                result.where(condition), "probability", "converted", "calibrated"
            )
        ).T
        for condition in ("split = 'test'", "source = 'feed' AND split = 'new'")
    )
    curve = reference_isotonic_regression(*test[:2])
    for scores, _, calibrated in (test, new):
        assert calibrated == pytest.approx(np.interp(scores, *curve))

    margins = test[0][test[1] == 1, None] - test[0][test[1] == 0]
    roc = read_side_file(spark, out.report("roc_curve")).first()
    assert roc.area_under_curve == pytest.approx((np.sign(margins).mean() + 1) / 2)
    session_totals = (
        read_side_file(spark, out.report("reliability"))
        .groupBy("score")
        .sum("sessions")
    )
    assert collect_sorted_rows(session_totals) == [
        ("calibrated", len(new[0])),
        ("probability", len(new[0])),
    ]
    saved_model = IsotonicRegressionModel.load(out.model("calibration"))
    assert saved_model.predict(0.5) == pytest.approx(np.interp(0.5, *curve))
