"""Tests for k-means and the segmentation jobs against in-memory references and Spark ML."""

from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from shoptrail.incremental.deliveries import build_new_user_profiles
from shoptrail.ml.encoding import Encoder
from shoptrail.ml.kmeans import Clustering, KMeansSettings, find_elbow, fit_kmeans
from shoptrail.ml.lloyd import assign_all, iterate_until_converged, pack_blocks
from shoptrail.ml.seeding import sample_weighted_candidates
from shoptrail.plans import segmentation
from shoptrail.plans.features import write_user_features
from shoptrail.queries import behaviour, features, segments
from shoptrail.sources.csv_files import read_side_file
from shoptrail.sources.tables import load, create_local_table
from tests.support import (
    within_cluster_sum_of_squares,
    collect_sorted_rows,
    run_sql,
    squared_distances,
    reference_kmeans_cost,
    reference_lloyd_labels,
)


def make_features_df(spark, points):
    rows = [(f"u{i:05}", list(map(float, point))) for i, point in enumerate(points)]
    return create_local_table(spark, rows, "user_id string, features array<double>")


def load_user_vectors(data_dir) -> tuple[list[str], np.ndarray]:
    """Return sorted user IDs and their feature vectors, computed by the reference SQL."""
    rows = run_sql(
        data_dir, f"{features.USER_FEATURES_SQL} ORDER BY user_id"
    ).fetchall()
    return [row[0] for row in rows], np.array(
        [[*row[1:10], *row[10], *row[11]] for row in rows]
    )


def assert_valid_clustering(points, labels, distances, k, max_cost_ratio=1.05):
    assert set(labels) == set(range(k))
    wcss = within_cluster_sum_of_squares(points, np.array(labels))
    assert sum(distances) == pytest.approx(wcss, rel=1e-3)
    assert sum(distances) <= max_cost_ratio * reference_kmeans_cost(points, k)


def test_recovers_well_separated_clusters_and_finds_elbow(spark):
    true_centres = np.repeat(np.eye(4) * 50 + 1e9, [4000, 3000, 2000, 1500], axis=0)
    vectors = make_features_df(
        spark, true_centres + np.random.default_rng(1).normal(size=true_centres.shape)
    )
    models = fit_kmeans(vectors, range(2, 8))
    assert find_elbow({k: model.cost for k, model in models.items()}) == 4
    _, labels = zip(
        *collect_sorted_rows(models[4].assign(vectors), "user_id", "cluster")
    )
    assert list(labels) == [0] * 4000 + [1] * 3000 + [2] * 2000 + [3] * 1500


def test_fit_matches_spark_ml_cost_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 3)) + 3 * rng.integers(2, size=(6000, 3))
    vectors = make_features_df(spark, points)
    model = fit_kmeans(vectors, [8])[8]
    spark_model = KMeans(k=8, seed=1).fit(
        vectors.select(array_to_vector("features").alias("features"))
    )
    assert model.cost <= 1.001 * spark_model.summary.trainingCost
    assert sum(model.sizes) == 6000
    assert fit_kmeans(vectors.repartition(3), [8])[8].centres == pytest.approx(
        model.centres
    )


@pytest.mark.parametrize("seed", range(3))
def test_cost_is_close_to_best_of_100_reference_restarts(spark, small_dir, seed):
    _, points = load_user_vectors(small_dir)
    models = fit_kmeans(
        make_features_df(spark, points), [4, 10], KMeansSettings(seed=seed)
    )
    assert all(
        model.cost <= 1.01 * reference_kmeans_cost(points, k, 100)
        for k, model in models.items()
    )


def test_outliers_of_different_magnitudes_form_singleton_clusters(spark):
    inliers = np.random.default_rng(3).normal(size=(20_000, 2))
    vectors = make_features_df(
        spark, np.vstack([inliers, [[1e12, 0], [0, 1e7], [-1e4, 0]]])
    )
    model = fit_kmeans(vectors, [4])[4]
    assert model.sizes == [20_000, 1, 1, 1]
    assert model.cost == pytest.approx(
        within_cluster_sum_of_squares(inliers, np.zeros(20_000)), rel=1e-3
    )


def test_duplicates_are_counted_and_cost_is_zero_when_k_covers_distinct_points(spark):
    vectors = make_features_df(spark, [[0]] * 997 + [[1e-3], [5], [5]])
    models = fit_kmeans(vectors, [1, 3, 4], KMeansSettings(max_iterations=1))
    assert models[1].centres[0, 0] == pytest.approx(0.010001)
    assert (models[3].sizes, models[3].cost) == ([997, 2, 1], 0)
    assert (models[4].sizes, models[4].cost) == ([997, 2, 1, 0], 0)


def test_elbow_curve_caps_k_at_user_count(spark, empty_dir, out):
    curve = segmentation.kmeans_elbow(make_features_df(spark, [[0], [2], [10]]), out)
    assert collect_sorted_rows(curve) == [(2, 3, 2), (3, 3, 0)]
    assert segments.kmeans_elbow(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="no users"):
        segments.cluster_user_sheet(spark, empty_dir)


def test_segmentation_job_writes_valid_model_and_reports(spark, medium_dir, out):
    write_user_features(behaviour.user_profile(spark, medium_dir), out)
    ids, labels, distances = zip(
        *collect_sorted_rows(segmentation.segment_users(spark, out))
    )
    users, points = load_user_vectors(medium_dir)
    assert list(ids) == users
    assert_valid_clustering(points, labels, distances, k=4)

    model = Clustering.load(spark, out.model("user_segments"))
    assert list(squared_distances(points, model.centres).argmin(axis=1)) == list(labels)

    curve = collect_sorted_rows(read_side_file(spark, out.report("kmeans_elbow")))
    assert [row[:2] for row in curve] == [(k, len(users)) for k in range(2, 11)]
    assert all(current[2] <= previous[2] for previous, current in pairwise(curve))
    assert all(cost <= 1.05 * reference_kmeans_cost(points, k) for k, _, cost in curve)

    for cluster, *means, size in collect_sorted_rows(
        read_side_file(spark, out.report("cluster_stats"))
    ):
        members = points[np.array(labels) == cluster]
        assert size == len(members) and means == pytest.approx(members.mean(axis=0))

    profiles = build_new_user_profiles(
        *[load(spark, medium_dir, t) for t in ("click_feed", "click_log")]
    )
    _, vectors = zip(
        *collect_sorted_rows(
            Encoder.load(spark, out.model("user_encoder")).vectors(profiles)
        )
    )
    distance_matrix = squared_distances(np.array(vectors), model.centres)
    _, _, labels, distances = zip(
        *collect_sorted_rows(segmentation.assign_users(profiles, out))
    )
    assert list(labels) == list(distance_matrix.argmin(axis=1))
    assert distances == pytest.approx(distance_matrix.min(axis=1))


@pytest.mark.usefixtures("as_if_large")
def test_segment_users_handles_edge_case_data(spark, awkward_dir):
    _, labels, distances = zip(
        *collect_sorted_rows(segments.segment_users(spark, awkward_dir))
    )
    assert_valid_clustering(load_user_vectors(awkward_dir)[1], labels, distances, k=4)


def test_segmentation_uses_selected_cluster_count(spark, small_dir):
    _, labels, distances, k_values = zip(
        *collect_sorted_rows(segments.choose_cluster_count(spark, small_dir))
    )
    (k,) = set(k_values)
    assert 2 < k < 10
    assert_valid_clustering(load_user_vectors(small_dir)[1], labels, distances, k)


def test_only_new_users_are_assigned(spark, awkward_dir):
    assignments = collect_sorted_rows(segments.assign_new_users(spark, awkward_dir))
    assert assignments and all(
        user.startswith("new") and 0 <= cluster < 4
        for user, _, cluster, _ in assignments
    )


def test_every_sheet_row_is_clustered(spark, awkward_dir):
    numeric_rows = run_sql(awkward_dir, features.NUMERIC_SHEET_SQL).fetchall()
    ids, labels, distances = zip(
        *collect_sorted_rows(segments.cluster_user_sheet(spark, awkward_dir))
    )
    assert sorted(ids, key=str) == sorted((row[0] for row in numeric_rows), key=str)
    assert set(labels) == {0, 1, 2, 3}
    assert sum(distances) <= 1.05 * reference_kmeans_cost(
        np.array([r[1:] for r in numeric_rows]), 4
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_refinement_matches_reference_lloyd_from_prior_centres(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users, points = load_user_vectors(data_dir)
    prior_by_user = dict(run_sql(data_dir, "FROM prior_segments").fetchall())
    prior_labels = [prior_by_user.get(user) for user in users]
    clusters = sorted(set(prior_labels) - {None})
    initial_centres = np.array(
        [points[np.array(prior_labels) == cluster].mean(axis=0) for cluster in clusters]
    )
    new_labels = [
        clusters[label]
        for label in reference_lloyd_labels(points, initial_centres, max_iterations=20)
    ]
    assert collect_sorted_rows(segments.refine_prior_segments(spark, data_dir)) == [
        (user, old, new, None if old is None else int(old != new))
        for user, old, new in zip(users, prior_labels, new_labels, strict=True)
    ]


def test_refinement_breaks_ties_by_lowest_cluster_id_and_handles_empty_prior(spark):
    vectors = make_features_df(spark, [[0.1], [0.1], [0.1]])
    prior_df = create_local_table(
        spark, [("u00000", 9), ("u00001", 7)], "user_id string, cluster bigint"
    )
    tied_df = segmentation.refine_segments(vectors, 1, prior_df)
    assert collect_sorted_rows(tied_df.drop("user_id")) == [
        (None, 7, None),
        (7, 7, 0),
        (9, 7, 1),
    ]
    unassigned_df = segmentation.refine_segments(vectors, 1, prior_df.limit(0))
    assert (
        collect_sorted_rows(unassigned_df.drop("user_id")) == [(None, None, None)] * 3
    )


def test_sheet_columns_colliding_with_report_columns_are_renamed(spark, out):
    names = ["id", "users", "Cluster", "features", "split", "users_"]
    sheet = spark.range(20).selectExpr("id", *["id % 2"] * 5).toDF(*names)
    assert (
        segmentation.cluster_sheet(sheet, out, k=2).where("sq_distance = 0").count()
        == 20
    )
    stats = read_side_file(spark, out.report("cluster_stats"))
    assert (
        stats.columns == "cluster users_ Cluster_ features split users__ users".split()
    )


def test_initial_centres_are_updated_on_full_data_even_within_tolerance(spark):
    points = np.random.default_rng(4).normal(size=(5000, 2))
    blocks = pack_blocks(
        make_features_df(spark, points).selectExpr("features", "xxhash64(user_id) tag")
    )
    candidates = sample_weighted_candidates(blocks, per_pass=10, passes=2, seed=1)
    assert len(candidates) == 20 and candidates[:, 0].sum() == len(points)
    ((centres, _),) = iterate_until_converged(
        partial(assign_all, blocks), [points[:1]], 300, tolerance=1
    )
    assert centres[0] == pytest.approx(points.mean(axis=0))
