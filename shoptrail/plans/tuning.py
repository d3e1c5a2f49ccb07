"""Hyperparameter tuning and probability calibration for the conversion model."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from shoptrail.concurrency import run_concurrently
from shoptrail.ml.encoding import CONVERSION_FEATURES, Encoder
from shoptrail.ml.forest import Forest, ForestSettings
from shoptrail.ml.splits import ClassBalance, stratified_folds, stratified_split
from shoptrail.operators.evaluation import (
    confusion_count_aggs,
    calibration_curve,
    roc_curve,
    metric_columns,
)
from shoptrail.plans.conversion import SessionScorer, Trial, fit_scorer
from shoptrail.sources import files
from shoptrail.sources.csv_files import write_report
from shoptrail.sources.tables import create_local_table, write_table
from shoptrail.sources.workspace import RunFolder, materialize, temporary_tables

DEFAULT_PARAM_GRID = tuple(
    ForestSettings(trees, depth) for depth in (3, 5, 8) for trees in (50, 100)
)


def _balanced_accuracy(scored: DataFrame) -> float | None:
    return (
        scored.agg(*confusion_count_aggs())
        .select(*metric_columns("balanced_accuracy"))
        .first()[0]
    )


def _group_depth_variants(
    param_grid: Sequence[ForestSettings],
) -> list[list[ForestSettings]]:
    """Group settings that differ only in depth, sorting each group by ascending depth."""
    groups = defaultdict(list)
    for params in sorted(param_grid, key=lambda params: params.depth):
        groups[replace(params, depth=0)].append(params)
    return list(groups.values())


def _out_of_fold_scores(
    folds_df: DataFrame,
    balances: dict[int, ClassBalance],
    variants: Sequence[ForestSettings],
) -> dict[ForestSettings, float]:
    """Return each depth variant's balanced accuracy over the pooled out-of-fold predictions."""
    spark = folds_df.sparkSession
    deepest = variants[-1]

    def fit_fold(fold: int) -> tuple[int, dict[int, Forest]]:
        forest = Forest.fit(
            folds_df.where(col("fold") != fold), balances[fold], settings=deepest
        )
        pruned_forests = forest.shallower(
            spark, {params.depth for params in variants[:-1]}
        )
        return fold, {**pruned_forests, deepest.depth: forest}

    forests = dict(
        run_concurrently(spark, *(partial(fit_fold, fold) for fold in balances))
    )

    def evaluate(depth: int) -> float:
        scored = (
            forests[fold][depth].score(folds_df.where(col("fold") == fold))
            for fold in forests
        )
        return _balanced_accuracy(reduce(DataFrame.union, scored))

    scores = run_concurrently(
        spark, *(partial(evaluate, params.depth) for params in variants)
    )
    return dict(zip(variants, scores, strict=True))


def tune_forest(
    examples: DataFrame,
    out: RunFolder,
    param_grid: Sequence[ForestSettings] = DEFAULT_PARAM_GRID,
    folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search on the training sessions and save the best model.

    The best model is refitted on the full training set, evaluated once on the test set, and saved
    with its encoder. The metric is balanced accuracy; ties go to lower depth, then fewer trees.
    """
    spark = examples.sparkSession
    with temporary_tables(spark):
        split_df, balance = stratified_split(materialize(examples))
        if min(balance.train_rows.values()) < folds:
            raise ValueError(
                f"{folds} folds need as many training rows of each class, not {balance.train_rows}"
            )
        encoder = Encoder.fit(split_df, CONVERSION_FEATURES)
        vectors = materialize(encoder.vectors(split_df))
        folds_df, balances = stratified_folds(vectors.where("split = 'train'"), folds)
        cv_scores = {}
        for variants in _group_depth_variants(param_grid):
            cv_scores |= _out_of_fold_scores(folds_df, balances, variants)
        best = min(
            param_grid,
            key=lambda params: (-cv_scores[params], params.depth, params.trees),
        )
        trial = Trial.run(vectors, balance, best)
        test_score = _balanced_accuracy(trial.held_out())

    SessionScorer(encoder, trial.forest).save(spark, out)
    files.write_json_record(
        spark, f"{out.model('conversion_forest')}/settings.json", asdict(best)
    )
    sizes = sum(balance.train_rows.values()), sum(balance.test_rows.values())
    rows = [
        (
            params.depth,
            params.trees,
            *sizes,
            score,
            *((1, test_score) if params == best else (0, None)),
        )
        for params, score in cv_scores.items()
    ]
    report = create_local_table(
        spark,
        rows,
        "max_depth int, trees int, train_rows bigint, test_rows bigint, cv_score double, "
        "chosen int, test_score double",
    )
    return write_report(report, out.report("forest_candidates"), ["max_depth", "trees"])


def _write_roc(scored: DataFrame, out: RunFolder) -> None:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="converted", numBins=0
    )
    curve = roc_curve(scored).withColumn(
        "area_under_curve", lit(evaluator.evaluate(scored))
    )
    write_report(curve, out.report("roc_curve"), ["threshold"])


def calibrate_scores(
    examples: DataFrame, new_examples: DataFrame, out: RunFolder
) -> DataFrame:
    """Fit the forest and calibrate its class-weighted scores with isotonic regression.

    The calibrator is fitted on the test sessions, saved, and applied to the new sessions. Returns
    every session with its source and split; only training sessions have null scores.
    """
    spark = examples.sparkSession
    scorer, trial = fit_scorer(examples)
    test_predictions = materialize(trial.held_out())
    rates_by_score = test_predictions.groupBy("probability").agg(
        avg("converted").alias("label"), count("*").alias("weight")
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", weightCol="weight", predictionCol="calibrated"
    ).fit(rates_by_score)
    scored = scorer.score(new_examples).drop("user_id")
    new_scores = write_table(calibrator.transform(scored), out.table("session_scores"))
    run_concurrently(
        spark,
        lambda: scorer.save(spark, out),
        lambda: calibrator.write()
        .session(spark)
        .overwrite()
        .save(out.model("calibration")),
        lambda: _write_roc(test_predictions, out),
        lambda: write_report(
            calibration_curve(new_scores, ["probability", "calibrated"]),
            out.report("reliability"),
            ["score", "bin"],
        ),
    )
    historical_df = trial.with_training_rows(
        calibrator.transform(test_predictions)
    ).drop("user_id")
    return (
        historical_df.withColumn("source", lit("log"))
        .unionByName(
            new_scores.withColumns({"source": lit("feed"), "split": lit("new")})
        )
        .select(
            "source", "session_id", "converted", "split", "probability", "calibrated"
        )
    )
