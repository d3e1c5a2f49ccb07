"""Train, evaluate and apply the random forest conversion model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    md5,
    sequence,
    struct,
    to_json,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.ml.encoding import (
    CONVERSION_FEATURES,
    Encoder,
    assemble_unscaled_vectors,
)
from shoptrail.ml.forest import Forest, ForestSettings
from shoptrail.ml.splits import ClassBalance, stratified_folds, stratified_split
from shoptrail.operators.evaluation import (
    CONFUSION_OUTCOMES,
    confusion_count_aggs,
    metric_columns,
)
from shoptrail.operators.sheets import coerce_numeric, resolve_session_columns
from shoptrail.sources.csv_files import write_report
from shoptrail.sources.tables import read_table, write_table
from shoptrail.sources.workspace import RunFolder, materialize

logger = logging.getLogger(__name__)

_TOP_FEATURE_COUNT = 10
_DUPLICATES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Trial:
    """A random forest fitted on the training rows of feature vectors with a ``split`` column."""

    forest: Forest
    vectors: DataFrame
    balance: ClassBalance

    @classmethod
    def run(
        cls,
        vectors: DataFrame,
        balance: ClassBalance,
        settings: ForestSettings,
        id_column: str = "session_id",
    ) -> "Trial":
        """Fit the forest on the training split only, so test rows cannot leak into it."""
        forest = Forest.fit(
            vectors.where("split = 'train'"), balance, id_column, settings
        )
        return cls(forest, vectors, balance)

    def held_out(self) -> DataFrame:
        """Return the test rows with their probability and prediction."""
        return self.forest.score(self.vectors.where("split = 'test'"))

    def with_training_rows(self, test_predictions: DataFrame) -> DataFrame:
        """Union the scored test rows with the training rows, which get null scores."""
        train_df = self.vectors.where("split = 'train'").drop("features")
        return train_df.unionByName(test_predictions, allowMissingColumns=True)


@dataclass(frozen=True)
class SessionScorer:
    """A feature encoder paired with the random forest trained on its output."""

    encoder: Encoder
    forest: Forest

    def score(self, examples: DataFrame) -> DataFrame:
        """Score session examples, replacing their features with a probability and a prediction."""
        return self.forest.score(self.encoder.vectors(examples))

    def save(self, spark: SparkSession, out: RunFolder) -> None:
        """Save both models to the run folder as 'conversion_encoder' and 'conversion_forest'."""
        self.encoder.save(spark, out.model("conversion_encoder"))
        self.forest.save(spark, out.model("conversion_forest"))

    @classmethod
    def load(cls, spark: SparkSession, out: RunFolder) -> "SessionScorer":
        """Load the encoder and forest from a run folder."""
        return cls(
            Encoder.load(spark, out.model("conversion_encoder")),
            Forest.load(spark, out.model("conversion_forest")),
        )


def fit_scorer(
    examples: DataFrame,
    settings: ForestSettings = ForestSettings(),
    encode_from_training_only: bool = False,
) -> tuple[SessionScorer, Trial]:
    """Split and encode session examples and fit the forest, without writing run outputs."""
    split_df, balance = stratified_split(materialize(examples), seed=settings.seed)
    encoder_input = (
        split_df.where("split = 'train'") if encode_from_training_only else split_df
    )
    encoder = Encoder.fit(encoder_input, CONVERSION_FEATURES)
    trial = Trial.run(encoder.vectors(split_df), balance, settings)
    return SessionScorer(encoder, trial.forest), trial


def write_session_scores(
    scorer: SessionScorer, examples: DataFrame, out: RunFolder
) -> DataFrame:
    """Score session examples and write them to the 'session_scores' table."""
    return write_table(
        scorer.score(examples).drop("user_id"), out.table("session_scores")
    )


def write_importances(
    spark: SparkSession, forest: Forest, feature_names: Sequence[str], out: RunFolder
) -> DataFrame:
    """Write the ranked feature importances and a separate report of the top ten features."""
    ranked = forest.importances(spark, feature_names)
    top_features = ranked.where(col("importance_rank") <= _TOP_FEATURE_COUNT)
    report, _ = run_concurrently(
        spark,
        lambda: write_report(
            ranked, out.report("feature_importance"), ["importance_rank"]
        ),
        lambda: write_report(
            top_features, out.report("top_features"), ["importance_rank"]
        ),
    )
    return report


def _write_test_results(
    test_predictions: DataFrame, balance: ClassBalance, out: RunFolder
) -> tuple[DataFrame, DataFrame]:
    predictions = write_table(test_predictions, out.table("conversion_predictions"))
    metrics = predictions.agg(*confusion_count_aggs()).select(
        lit(sum(balance.train_rows.values())).cast("bigint").alias("train_rows"),
        expr("tp + fp + fn + tn AS test_rows"),
        expr("tp + fn AS test_converted"),
        *CONFUSION_OUTCOMES,
        *metric_columns("accuracy"),
    )
    return predictions, write_report(metrics, out.report("conversion_metrics"))


def _save_trial(
    trial: Trial,
    test_predictions: DataFrame,
    feature_names: Sequence[str],
    out: RunFolder,
) -> tuple[DataFrame, DataFrame]:
    """Save the model, test predictions and reports; return the predictions and metrics."""
    spark = test_predictions.sparkSession
    logger.info("Rows per class: %s", trial.balance.rows)
    class_distribution = trial.balance.describe(spark)
    results, *_ = run_concurrently(
        spark,
        lambda: _write_test_results(test_predictions, trial.balance, out),
        lambda: trial.forest.save(spark, out.model("conversion_forest")),
        lambda: write_importances(spark, trial.forest, feature_names, out),
        lambda: write_report(
            class_distribution, out.report("class_distribution"), ["converted"]
        ),
    )
    return results


def train_conversion_model(
    spark: SparkSession, out: RunFolder, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and evaluate on the run's saved conversion features; return one row of metrics.

    The features are aggregated over whole sessions, so this model classifies completed sessions.
    To score sessions still in progress, fit a scorer on ``early_session_examples``.
    """
    encoder = Encoder.load(spark, out.model("conversion_encoder"))
    features = read_table(spark, out.table("conversion_features"))
    split_df, balance = stratified_split(features, seed=settings.seed)
    trial = Trial.run(encoder.assemble(split_df), balance, settings)
    columns = "session_id", "user_id", "converted", "probability", "prediction"
    _, metrics = _save_trial(
        trial, trial.held_out().select(*columns), encoder.feature_names, out
    )
    return metrics


def _with_row_keys(df: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` built from each row's hash and its index among its duplicates.

    The key is independent of partitioning and row order. Duplicates are counted and then exploded
    back in chunks, which avoids skew by spreading a heavily duplicated row across tasks.
    """
    row_hash = md5(to_json(struct(*df.columns)))
    chunk_start = explode(sequence(lit(1), "count", lit(_DUPLICATES_PER_CHUNK)))
    copy_index = explode(
        sequence("first", least("count", col("first") + _DUPLICATES_PER_CHUNK - 1))
    )
    return (
        df.groupBy(df.columns)
        .count()
        .select("*", row_hash.alias("digest"), chunk_start.alias("first"))
        .repartition("digest", "first")
        .withColumn("copy", copy_index)
        .select(*df.columns, concat_ws("-", "digest", "copy").alias("row_key"))
    )


def classify_sheet(
    sheet: DataFrame, out: RunFolder, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and evaluate on an analyst's labelled table; return the rows labelled 0 or 1."""
    passthrough_cols = ["session_id", "converted"]
    label = col("converted").try_cast("double")
    labelled = resolve_session_columns(sheet).where(label.isin(0, 1))
    numeric = coerce_numeric(
        labelled.withColumn("converted", label.cast("int")), passthrough_cols
    )
    vectors, feature_names = assemble_unscaled_vectors(numeric, passthrough_cols)
    # Sheet IDs may be duplicated or missing, so split on a materialized surrogate key.
    keyed_df = materialize(_with_row_keys(vectors))
    split_df, balance = stratified_split(keyed_df, "row_key", seed=settings.seed)
    trial = Trial.run(split_df, balance, settings, "row_key")
    predictions, _ = _save_trial(
        trial, trial.held_out().drop("row_key"), feature_names, out
    )
    return trial.with_training_rows(predictions).select(
        *passthrough_cols, "split", "prediction"
    )


def _evaluate_fold(
    examples: DataFrame, fold: int, balance: ClassBalance, settings: ForestSettings
) -> DataFrame:
    train_df = examples.where(col("fold") != fold)
    test_df = examples.where(col("fold") == fold)
    encoder = Encoder.fit(train_df, CONVERSION_FEATURES)
    forest = Forest.fit(encoder.vectors(train_df), balance, settings=settings)
    confusion_counts = (
        SessionScorer(encoder, forest).score(test_df).agg(*confusion_count_aggs())
    )
    return confusion_counts.withColumn("fold", lit(fold))


def cross_validate(
    examples: DataFrame, folds: int = 5, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return metrics for each fold, fitting the encoder and forest on the remaining folds."""
    folds_df, balances = stratified_folds(
        materialize(examples), folds, seed=settings.seed
    )
    tasks = [
        partial(_evaluate_fold, folds_df, fold, balances[fold], settings)
        for fold in balances
    ]
    fold_results = run_concurrently(examples.sparkSession, *tasks)
    return reduce(DataFrame.union, fold_results).select(
        "fold",
        expr("tp + fp + fn + tn AS test_rows"),
        expr("tp + fn AS test_converted"),
        *metric_columns("accuracy", "balanced_accuracy"),
    )
