"""Exact silhouette scores under squared Euclidean distance, computed in two passes.

A point's mean squared distance to a cluster's members is its squared distance to their mean plus
their variance, so no pairwise distances are needed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)

from shoptrail.functions.vectors import mean_vector, squared_distance, vector_literal
from shoptrail.operators.categories import collect_categories
from shoptrail.sources.tables import create_local_table

# Squared distances up to this value are rounding error from averaging identical vectors.
_ROUNDING_TOLERANCE = 1e-20

# A point counts as misplaced if its silhouette score is below this threshold.
_MISPLACED_THRESHOLD = -1e-9


def silhouette_by_cluster(points: DataFrame, feature_count: int) -> DataFrame:
    """Return the size, mean silhouette and misplaced count per cluster, plus an 'All' row.

    ``points`` is a materialized table of (cluster, features). A point scores 0 if it is in a
    singleton cluster, if there is only one cluster, or if its intra-cluster and nearest-cluster
    distances are both 0.
    """
    variance = array(*(var_pop(get("features", i)) for i in range(feature_count)))
    cluster_stats = points.groupBy("cluster").agg(
        count("*"), mean_vector("features", feature_count), variance
    )
    if not (rows := collect_categories(cluster_stats)):
        schema = "segment string, users bigint, mean_silhouette double, misplaced_users bigint"
        return create_local_table(points.sparkSession, [], schema)
    clusters, sizes, means, variances = map(list, zip(*rows, strict=True))

    distances = zip_with(
        vector_literal(np.array(means)),
        vector_literal(np.sum(variances, axis=1)),
        lambda mean, total_variance: squared_distance("features", mean)
        + total_variance,
    )
    cluster_index = array_position(lit(clusters), col("cluster")).cast("int") - 1
    cluster_size = get(vector_literal(np.array(sizes)), "own")
    # Exclude the point itself from its mean intra-cluster distance.
    intra_dist = try_divide(get("distances", "own") * cluster_size, cluster_size - 1)
    inter_dist = array_min(F.filter("distances", lambda _, i: i != col("own")))
    max_dist = greatest("a", "b")
    silhouette = zeroifnull(
        when(max_dist > _ROUNDING_TOLERANCE, (col("b") - col("a")) / max_dist)
    )
    segments = explode(array(col("cluster").cast("string"), lit("All")))
    return (
        points.withColumns({"distances": distances, "own": cluster_index})
        .withColumns({"a": intra_dist, "b": inter_dist})
        .select(segments.alias("segment"), silhouette.alias("silhouette"))
        .groupBy("segment")
        .agg(
            count("*").alias("users"),
            avg("silhouette").alias("mean_silhouette"),
            count_if(col("silhouette") < _MISPLACED_THRESHOLD).alias("misplaced_users"),
        )
    )
