"""Fit, profile, apply and refine k-means user segments."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.vectors import mean_vector
from shoptrail.ml.encoding import USER_FEATURES, Encoder, assemble_unscaled_vectors
from shoptrail.ml.kmeans import (
    Clustering,
    KMeansSettings,
    find_elbow,
    fit_kmeans,
    refine_centres,
    with_nearest_centre,
)
from shoptrail.operators.categories import collect_categories
from shoptrail.operators.sheets import coerce_numeric, resolve_id
from shoptrail.plans.features import fit_and_encode
from shoptrail.sources.csv_files import write_report
from shoptrail.sources.tables import read_table, create_local_table, write_table
from shoptrail.sources.workspace import RunFolder, materialize

DEFAULT_SEGMENT_COUNT = 4
DEFAULT_K_VALUES = range(2, 11)


def _select_clustering(models: Mapping[int, Clustering], k: int | None) -> Clustering:
    if not models:
        raise ValueError("There are no users to divide into segments")
    return models[
        k
        or find_elbow({n_clusters: model.cost for n_clusters, model in models.items()})
    ]


def _write_elbow_costs(
    spark: SparkSession,
    models: Mapping[int, Clustering],
    k_values: Sequence[int],
    out: RunFolder,
) -> DataFrame:
    rows = [
        (k, sum(model.sizes), model.cost)
        for k, model in models.items()
        if k in k_values and k <= sum(model.sizes)
    ]
    costs = create_local_table(spark, rows, "k int, users bigint, cost double")
    return write_report(costs, out.report("kmeans_elbow"), ["k"])


def kmeans_elbow(
    vectors: DataFrame,
    out: RunFolder,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Write the clustering cost for each k in ``k_values`` that does not exceed the user count."""
    models = fit_kmeans(vectors, k_values, settings, key="user_id")
    return _write_elbow_costs(vectors.sparkSession, models, k_values, out)


def _deduplicate_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Append underscores to each name until it is unique and not reserved, ignoring case."""
    seen, unique_names = set(reserved), []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def write_cluster_stats(
    clustered: DataFrame, feature_names: Sequence[str], out: RunFolder
) -> DataFrame:
    """Write each cluster's feature means (one column per feature) and user count."""
    stats = clustered.groupBy("cluster").agg(
        mean_vector("features", len(feature_names)).alias("means"),
        count("*").alias("users"),
    )
    means = [f"means[{index}]" for index in range(len(feature_names))]
    feature_cols = _deduplicate_column_names(
        feature_names, reserved=["cluster", "users"]
    )
    wide_df = stats.selectExpr("cluster", *means, "users").toDF(
        "cluster", *feature_cols, "users"
    )
    return write_report(wide_df, out.report("cluster_stats"), ["cluster"])


def cluster_profile(
    vectors: DataFrame,
    feature_names: Sequence[str],
    segments: DataFrame,
    out: RunFolder,
) -> DataFrame:
    """Write the feature means of saved segments; return one row per cluster and feature."""
    stats = write_cluster_stats(vectors.join(segments, "user_id"), feature_names, out)
    return stats.unpivot(["cluster", "users"], None, "feature", "mean_value").select(
        "cluster", "feature", "mean_value", "users"
    )


def _save_segments(
    vectors: DataFrame, feature_names: Sequence[str], model: Clustering, out: RunFolder
) -> DataFrame:
    model.save(vectors.sparkSession, out.model("user_segments"))
    clustered = model.assign(vectors)
    assignments, _ = run_concurrently(
        vectors.sparkSession,
        lambda: write_table(clustered.drop("features"), out.table("user_clusters")),
        lambda: write_cluster_stats(clustered, feature_names, out),
    )
    return assignments


def segment_users(
    spark: SparkSession,
    out: RunFolder,
    k: int | None = DEFAULT_SEGMENT_COUNT,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Cluster the run's saved user features and return each user's segment.

    Saves the cost curve, the model, the assignments and the cluster statistics. If ``k`` is
    None, the number of segments is chosen by the elbow method.
    """
    encoder = Encoder.load(spark, out.model("user_encoder"))
    vectors = encoder.assemble(read_table(spark, out.table("user_features")))
    models = fit_kmeans(
        vectors, [*k_values, k] if k else k_values, settings, key="user_id"
    )
    model = _select_clustering(models, k)
    assignments, _ = run_concurrently(
        spark,
        lambda: _save_segments(vectors, encoder.feature_names, model, out),
        lambda: _write_elbow_costs(spark, models, k_values, out),
    )
    return assignments


def cluster_sheet(
    sheet: DataFrame,
    out: RunFolder,
    k: int = DEFAULT_SEGMENT_COUNT,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Cluster every row of an analyst's table, using all non-ID columns as unscaled features."""
    numeric = coerce_numeric(resolve_id(sheet, "user"), keep=["user_id"])
    vectors, names = assemble_unscaled_vectors(numeric, keep=["user_id"])
    return _save_segments(
        vectors, names, _select_clustering(fit_kmeans(vectors, [k], settings), k), out
    )


def fit_segment_models(
    profiles: DataFrame,
    out: RunFolder,
    k: int = DEFAULT_SEGMENT_COUNT,
    settings: KMeansSettings = KMeansSettings(),
) -> None:
    """Fit and save only the encoder and centroids required by ``assign_users``."""
    spark = profiles.sparkSession
    encoder, encoded = fit_and_encode(profiles, USER_FEATURES)
    model = _select_clustering(
        fit_kmeans(encoder.assemble(encoded), [k], settings, key="user_id"), k
    )
    encoder.save(spark, out.model("user_encoder"))
    model.save(spark, out.model("user_segments"))


def assign_users(profiles: DataFrame, out: RunFolder) -> DataFrame:
    """Assign users to the run's saved segments and write the 'new_user_clusters' table."""
    spark = profiles.sparkSession
    encoder = Encoder.load(spark, out.model("user_encoder"))
    model = Clustering.load(spark, out.model("user_segments"))
    vectors = encoder.vectors(profiles.withColumn("sessions", col("session_count")))
    assignments = model.assign(vectors).select(
        "user_id", col("sessions").alias("session_count"), "cluster", "sq_distance"
    )
    return write_table(assignments, out.table("new_user_clusters"))


def refine_segments(
    vectors: DataFrame,
    feature_count: int,
    prior_segments: DataFrame,
    max_iterations: int = 20,
) -> DataFrame:
    """Warm-start k-means from prior segments on current features, preserving cluster IDs.

    Each centroid is initialized to the mean of its members' current features. Every user is
    assigned a cluster, and ``moved`` flags whether it differs from their prior cluster.
    """
    users = materialize(
        vectors.join(
            prior_segments.withColumnRenamed("cluster", "prior_cluster"),
            "user_id",
            "left",
        )
    )
    means = (
        users.where(isnotnull("prior_cluster"))
        .groupBy("prior_cluster")
        .agg(mean_vector("features", feature_count))
    )
    initial_centres = dict(sorted(collect_categories(means)))
    cluster_id = lit(None)
    if initial_centres:
        centres = refine_centres(
            users, np.array(list(initial_centres.values())), max_iterations
        )
        users = with_nearest_centre(users, centres)
        cluster_id = lit(list(initial_centres))[col("cluster")]
    return users.select(
        "user_id", "prior_cluster", cluster_id.cast("bigint").alias("cluster")
    ).withColumn("moved", expr("int(cluster <> prior_cluster)"))
