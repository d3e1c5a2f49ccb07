"""Random forest classifier for predicting session conversion."""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptrail.functions.numbers import flag
from shoptrail.ml.splits import SEED, ClassBalance
from shoptrail.sources.tables import create_local_table
from shoptrail.sources.workspace import get_scratch_dir

# Each task sends statistics for every tree node, so it needs enough rows to justify the overhead.
# Its rows are also cached with a bootstrap count per tree, so task size needs an upper bound too.
_MIN_ROWS_PER_TASK = 2_500
_MAX_ROWS_PER_TASK = 1_000_000

# Declaring the number of classes saves Spark ML a pass over the data to count them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Forest size, random seed and the task limit for moderately sized training sets.

    Bootstrap sampling depends on partitioning, so reproducibility requires a stable task count.
    It is derived from these settings and the row count, never from the hardware.
    """

    trees: int = 100
    depth: int = 5
    seed: int = SEED
    tasks: int = 8

    def task_count(self, row_count: int) -> int:
        """Return the number of partitions to use for ``row_count`` training rows."""
        preferred_tasks = min(self.tasks, row_count // _MIN_ROWS_PER_TASK)
        return max(preferred_tasks, math.ceil(row_count / _MAX_ROWS_PER_TASK), 1)


def _prune_tree(
    tree: dict[int, dict[str, Any]], depth: int, node_id: int = 0
) -> dict[str, Any]:
    """Prune a saved tree in place to ``depth`` levels below ``node_id``.

    As in training, sibling leaves that predict the same class are merged.
    """
    node = tree[node_id]
    child_keys = ("leftChild", "rightChild") if depth and node["leftChild"] >= 0 else ()
    children = [_prune_tree(tree, depth - 1, node[key]) for key in child_keys]
    same_prediction = len({child["prediction"] for child in children}) < 2
    if same_prediction and all(child["leftChild"] < 0 for child in children):
        node.update(leftChild=-1, rightChild=-1)
    return node


@dataclass(frozen=True)
class Forest:
    """A fitted random forest that reads a ``features`` column."""

    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        balance: ClassBalance,
        id_column: str = "session_id",
        settings: ForestSettings = ForestSettings(),
    ) -> "Forest":
        """Fit on all training rows with balanced class weights.

        Bootstrap counts depend on a row's position in its partition. Partitioning and sorting by
        id makes the fit reproducible, even if a lost partition is recomputed during training.
        """
        class_weights = balance.weights
        if len(class_weights) < 2:
            raise ValueError(
                f"Training needs rows of both classes, but has {balance.train_rows}"
            )
        num_partitions = settings.task_count(sum(balance.train_rows.values()))
        weighted_df = (
            train.repartition(num_partitions, id_column)
            .sortWithinPartitions(id_column)
            .select(
                array_to_vector("features").alias("vector"),
                col("converted")
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA),
                when(col("converted") == 1, class_weights[1])
                .otherwise(class_weights[0])
                .alias("weight"),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.depth,
            seed=settings.seed,
            impurity="gini",
            bootstrap=True,
            featureSubsetStrategy="sqrt",
            featuresCol="vector",
            weightCol="weight",
            probabilityCol="class_probabilities",
            predictionCol="",
            rawPredictionCol="",
        )
        return cls(classifier.fit(weighted_df))

    def shallower(
        self, spark: SparkSession, depths: Collection[int]
    ) -> dict[int, "Forest"]:
        """Return this forest pruned to each of ``depths``, without rereading the training data.

        Trees grow level by level from the same random samples, so pruning is equivalent to
        refitting at a lower depth.
        """
        if not depths:
            return {}
        path = f"{get_scratch_dir(spark)}/{uuid.uuid4().hex}"
        self.save(spark, path)
        nodes_df = spark.read.parquet(f"{path}/data")
        rows = [
            (row["treeID"], row["nodeData"]) for row in nodes_df.toArrow().to_pylist()
        ]
        trees, forests = defaultdict(dict), {}
        for tree, node in rows:
            trees[tree][node["id"]] = node
        for depth in sorted(depths, reverse=True):
            for tree in trees.values():
                _prune_tree(tree, depth)
            create_local_table(spark, rows, nodes_df.schema).write.parquet(
                f"{path}/data", "overwrite"
            )
            forests[depth] = self.load(spark, path)
        return forests

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with the conversion probability and a prediction (1 if over 0.5)."""
        scored = self.model.transform(
            vectors.withColumn("vector", array_to_vector("features"))
        )
        return (
            scored.withColumn("probability", vector_to_array("class_probabilities")[1])
            .withColumn("prediction", flag(col("probability") > 0.5))
            .drop("features", "vector", "class_probabilities")
        )

    def importances(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return each feature's Gini importance, ranked from 1 with ties broken by name."""
        importances = self.model.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(feature_names, importances, strict=True), key=lambda f: (-f[1], f[0])
        )
        rows = [(*feature, rank) for rank, feature in enumerate(ranked, start=1)]
        return create_local_table(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model in Spark ML format, overwriting any existing one."""
        self.model.write().session(spark).overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved model from a directory."""
        return cls(RandomForestClassificationModel.read().session(spark).load(path))
