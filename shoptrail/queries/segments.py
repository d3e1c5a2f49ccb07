"""Queries that cluster users into segments and report on stored segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.concurrency import run_concurrently
from shoptrail.incremental.deliveries import build_new_user_profiles
from shoptrail.ml import contrasts
from shoptrail.ml.encoding import USER_FEATURES, Encoder
from shoptrail.ml.kmeans import Clustering
from shoptrail.ml.silhouette import silhouette_by_cluster
from shoptrail.operators import journeys, segments
from shoptrail.plans import features, reporting, segmentation
from shoptrail.queries.behaviour import (
    SESSION_STEPS_SQL,
    USER_PROFILE_SQL,
    overflow_safe_profiles,
)
from shoptrail.queries.features import FEATURE_DESCRIPTIONS_SQL, USER_FEATURES_SQL
from shoptrail.queries.traffic import SESSION_OUTCOMES_SQL
from shoptrail.sources.tables import load
from shoptrail.sources.workspace import RunFolder, materialize


def _build_user_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoder]:
    encoder, encoded = features.fit_and_encode(
        overflow_safe_profiles(spark, data_dir), USER_FEATURES
    )
    return encoder.assemble(encoded), encoder


def _load_log_and_segments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "click_log"), load(spark, data_dir, "prior_segments")


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep k, cluster users into four segments, and save the model, assignments and statistics."""
    out = RunFolder.fresh(spark, "segment_users")
    features.write_user_features(overflow_safe_profiles(spark, data_dir), out)
    return segmentation.segment_users(spark, out)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with k selected by the elbow method and add it as a ``chosen_k`` column."""
    out = RunFolder.fresh(spark, "choose_cluster_count")
    features.write_user_features(overflow_safe_profiles(spark, data_dir), out)
    assignments = segmentation.segment_users(spark, out, k=None)
    model = Clustering.load(spark, out.model("user_segments"))
    return assignments.withColumn("chosen_k", lit(len(model.centres)))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the k-means cost for each k from 2 to 10."""
    vectors, _ = _build_user_vectors(spark, data_dir)
    return segmentation.kmeans_elbow(vectors, RunFolder.fresh(spark, "kmeans_elbow"))


def cluster_user_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users in the analyst-provided sheet into four segments."""
    out = RunFolder.fresh(spark, "cluster_user_sheet")
    return segmentation.cluster_sheet(load(spark, data_dir, "user_sheet"), out)


def assign_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new users in the feed to segments using the saved models fitted on the log."""
    out = RunFolder.fresh(spark, "assign_new_users")
    feed = load(spark, data_dir, "click_feed")
    log = load(spark, data_dir, "click_log")
    new_user_profiles, _ = run_concurrently(
        spark,
        lambda: build_new_user_profiles(feed, log),
        lambda: segmentation.fit_segment_models(
            overflow_safe_profiles(spark, data_dir), out
        ),
    )
    return segmentation.assign_users(new_user_profiles, out)


def refine_prior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the prior period's segments on current behaviour and identify reassigned users."""
    vectors, encoder = _build_user_vectors(spark, data_dir)
    prior_segments = load(spark, data_dir, "prior_segments")
    return segmentation.refine_segments(
        vectors, len(encoder.feature_names), prior_segments
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores of stored segments on current features as a retraining signal."""
    vectors, encoder = _build_user_vectors(spark, data_dir)
    assigned_vectors = materialize(
        vectors.join(load(spark, data_dir, "prior_segments"), "user_id")
    )
    return silhouette_by_cluster(assigned_vectors, len(encoder.feature_names))


CLUSTER_PROFILE_SQL = f"""
WITH habits AS (
    SELECT user_id, unnest(['most_used_device=' || most_used_device,
        'most_common_referrer=' || most_common_referrer]) AS feature
    FROM ({USER_PROFILE_SQL})
), cells AS (
    UNPIVOT (SELECT * EXCLUDE (device_onehot, referrer_onehot) FROM ({USER_FEATURES_SQL}))
    ON COLUMNS(* EXCLUDE user_id) INTO NAME feature VALUE v
), entries AS (
    FROM cells UNION ALL SELECT *, 1 FROM habits
), sizes AS (
    SELECT cluster, count(*) AS users,
        unnest((SELECT list(DISTINCT feature) FROM entries)) AS feature
    FROM prior_segments SEMI JOIN habits USING (user_id) GROUP BY cluster
), sums AS (
    SELECT cluster, feature, sum(v) AS total
    FROM entries JOIN prior_segments USING (user_id) GROUP BY ALL
)
SELECT cluster, feature, coalesce(total, 0) / users AS mean_value, users
FROM sizes LEFT JOIN sums USING (cluster, feature)
"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each stored segment by its size and the mean of every encoded feature."""
    out = RunFolder.fresh(spark, "cluster_profile")
    vectors, encoder = _build_user_vectors(spark, data_dir)
    prior_segments = load(spark, data_dir, "prior_segments")
    return segmentation.cluster_profile(
        vectors, encoder.feature_names, prior_segments, out
    )


SEGMENT_TRAITS_SQL = f"""
WITH differences AS (
    SELECT cluster, feature, users,
        if(scale IS NULL, (mean_value - mean) / nullif(sqrt(mean - mean ^ 2), 0), mean_value)
            AS difference
    FROM ({CLUSTER_PROFILE_SQL}) JOIN ({FEATURE_DESCRIPTIONS_SQL}) USING (feature)
    WHERE feature_table = 'user_features'
)
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY round(abs(difference), 9) DESC, feature)::INT
        AS trait_rank,
    feature, difference, users
FROM differences WHERE difference IS NOT NULL QUALIFY trait_rank <= 3
"""


def segment_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most distinctive features of each stored segment to help name it."""
    out = RunFolder.fresh(spark, "segment_traits")
    vectors, encoder = _build_user_vectors(spark, data_dir)
    prior_segments = load(spark, data_dir, "prior_segments")
    profile = segmentation.cluster_profile(
        vectors, encoder.feature_names, prior_segments, out
    )
    return contrasts.segment_traits(profile, encoder.describe(spark))


_CLUSTER_NAME_SQL = """coalesce(
    (SELECT arg_max(n.cluster_name, row_no) FROM segment_names n WHERE cluster_id = cluster),
    'Cluster ' || cluster)"""

SEGMENT_PAGE_COUNTS_SQL = f"""
SELECT cluster, coalesce(lower(page_category), 'unknown') AS page_category,
    {_CLUSTER_NAME_SQL} AS cluster_name, count(*) AS event_count, max(timestamp) AS last_seen
FROM click_log e JOIN prior_segments s ON s.user_id = coalesce(e.user_id, 'unknown') GROUP BY 1, 2
"""

SEGMENT_PAGE_RANKING_SQL = f"""
SELECT cluster, page_category, event_count,
    row_number() OVER (PARTITION BY cluster ORDER BY event_count DESC, page_category)::INT
        AS page_rank,
    cluster_name
FROM ({SEGMENT_PAGE_COUNTS_SQL})
"""


def segment_page_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page categories ranked by event count within each named segment."""
    out = RunFolder.fresh(spark, "segment_page_ranking")
    names = load(spark, data_dir, "segment_names")
    return reporting.write_page_ranking(
        *_load_log_and_segments(spark, data_dir), names, out
    )


SEGMENT_TOP_PAGES_SQL = f"""
SELECT cluster, page_rank, page_category, event_count, cluster_name
FROM ({SEGMENT_PAGE_RANKING_SQL}) WHERE page_rank <= 5
"""


def segment_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five page categories by event count for each segment."""
    names = load(spark, data_dir, "segment_names")
    return segments.segment_top_pages(*_load_log_and_segments(spark, data_dir), names)


SEGMENT_SCORECARD_SQL = f"""
SELECT cluster, {_CLUSTER_NAME_SQL} AS cluster_name, count(DISTINCT user_id) AS members,
    count(DISTINCT user_id) FILTER (session_id IS NOT NULL) AS active_users,
    count(session_id) AS sessions, coalesce(sum(purchase_count), 0)::BIGINT AS purchases,
    avg(session_duration_minutes) AS avg_duration_minutes, 100 * avg(bounced) AS bounce_rate,
    100 * avg(converted) AS conversion_rate
FROM prior_segments LEFT JOIN ({SESSION_OUTCOMES_SQL}) USING (user_id) GROUP BY cluster
"""


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, average session duration, bounce rate and conversion rate per named segment."""
    names = load(spark, data_dir, "segment_names")
    return segments.segment_scorecard(*_load_log_and_segments(spark, data_dir), names)


_PAGE_VIEWS_SQL = f"""
SELECT session_id, step, timestamp, coalesce(user_id, 'unknown') AS user_id,
    coalesce(page_category, 'unknown') AS page
FROM ({SESSION_STEPS_SQL}) WHERE event_type = 'page_view'
"""

PAGE_TRANSITIONS_SQL = f"""
WITH moves AS (
    SELECT user_id, page AS from_page, lead(page) OVER in_order AS to_page,
        date_diff('microsecond', timestamp, lead(timestamp) OVER in_order) / 1e6 AS seconds
    FROM ({_PAGE_VIEWS_SQL}) WINDOW in_order AS (PARTITION BY session_id ORDER BY step)
)
SELECT cluster, from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster, from_page) AS share,
    avg(seconds) AS avg_seconds
FROM moves JOIN prior_segments USING (user_id) WHERE to_page IS NOT NULL GROUP BY 1, 2, 3
"""


def segment_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive page categories for each segment."""
    return journeys.segment_page_transitions(*_load_log_and_segments(spark, data_dir))


TOP_PATHS_SQL = f"""
WITH changes AS (
    FROM ({_PAGE_VIEWS_SQL})
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY session_id ORDER BY step)
), paths AS (
    SELECT DISTINCT session_id, page AS page1, lead(page) OVER in_order AS page2,
        lead(page, 2) OVER in_order AS page3
    FROM changes WINDOW in_order AS (PARTITION BY session_id ORDER BY step)
), totals AS (
    SELECT cluster, page1, page2, page3, count(*) AS sessions,
        sum(converted)::BIGINT AS converted_sessions
    FROM paths JOIN ({SESSION_OUTCOMES_SQL}) USING (session_id) JOIN prior_segments USING (user_id)
    WHERE page3 IS NOT NULL GROUP BY ALL
)
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY sessions DESC, page1, page2, page3)::INT
        AS path_rank,
    * EXCLUDE (cluster)
FROM totals QUALIFY path_rank <= 10
"""


def segment_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten most frequent three-page paths with converted session counts."""
    return journeys.segment_top_paths(*_load_log_and_segments(spark, data_dir))
