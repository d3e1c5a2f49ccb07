"""Queries that build feature tables from the log and prepare analyst sheets for modelling."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.incremental.deliveries import build_new_session_examples
from shoptrail.ml import contrasts
from shoptrail.ml.encoding import (
    CONVERSION_FEATURES,
    USER_FEATURES,
    Encoder,
    FeatureSpec,
)
from shoptrail.operators import sheets
from shoptrail.plans import features, preprocessing
from shoptrail.queries import behaviour
from shoptrail.queries.behaviour import SESSION_EXAMPLES_SQL, USER_PROFILE_SQL
from shoptrail.queries.deliveries import LATEST_VERSIONS_SQL
from shoptrail.sources.tables import load
from shoptrail.sources.workspace import RunFolder, materialize


def _scale_sql(column: str) -> str:
    return f"if(min({column}) < max({column}), stddev_pop({column}), 1)"


def _encoded_columns_sql(spec: FeatureSpec) -> str:
    """Build SQL expressions that encode features using statistics from a table named ``fitted``."""
    numeric_exprs = [
        f"({name} - (SELECT coalesce(avg({name}), 0) FROM fitted))"
        f" / (SELECT {_scale_sql(name)} FROM fitted) AS {name}"
        for name in spec.numbers
    ]
    onehot_exprs = [
        f"[if(known = {name}, 1, 0) FOR known IN"
        f" (SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) FROM fitted)] AS {alias}"
        for name, alias in spec.categories.items()
    ]
    return ",\n".join(numeric_exprs + onehot_exprs)


def _feature_descriptions_sql(
    table_name: str, source_sql: str, spec: FeatureSpec
) -> str:
    numeric_queries = [
        f"SELECT {index} AS part, '{name}' AS feature, coalesce(avg({name}), 0) AS mean,"
        f" {_scale_sql(name)} AS scale FROM fitted"
        for index, name in enumerate(spec.numbers)
    ]
    onehot_queries = [
        f"SELECT {index}, '{name}=' || {name}, count(*) / (SELECT count(*) FROM fitted), NULL"
        f" FROM fitted GROUP BY {name}"
        for index, name in enumerate(spec.categories, start=len(numeric_queries))
    ]
    return f"""
    WITH fitted AS ({source_sql})
    SELECT '{table_name}' AS feature_table, feature,
        row_number() OVER (ORDER BY part, feature)::INT - 1 AS position, mean, scale,
        (SELECT count(*) FROM fitted) AS row_count
    FROM ({" UNION ALL ".join(numeric_queries + onehot_queries)})
    """


USER_FEATURES_SQL = f"""
WITH fitted AS ({USER_PROFILE_SQL})
SELECT user_id, {_encoded_columns_sql(USER_FEATURES)} FROM fitted
"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled and one-hot encoded user profiles for clustering."""
    _, encoded = features.fit_and_encode(
        behaviour.overflow_safe_profiles(spark, data_dir), USER_FEATURES
    )
    return encoded


CONVERSION_FEATURES_SQL = f"""
WITH fitted AS ({SESSION_EXAMPLES_SQL})
SELECT session_id, {_encoded_columns_sql(CONVERSION_FEATURES)}, converted FROM fitted
"""


def conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled and one-hot encoded session examples with their labels for training."""
    examples = behaviour.session_examples(spark, data_dir).drop("user_id")
    _, encoded = features.fit_and_encode(examples, CONVERSION_FEATURES)
    return encoded


FEATURE_DESCRIPTIONS_SQL = f"""
({_feature_descriptions_sql("user_features", USER_PROFILE_SQL, USER_FEATURES)})
UNION ALL
({_feature_descriptions_sql("conversion_features", SESSION_EXAMPLES_SQL, CONVERSION_FEATURES)})
"""


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feature tables and encoders from enriched events and return feature statistics."""
    out = RunFolder.fresh(spark, "build_feature_tables")
    preprocessing.write_enriched_events(load(spark, data_dir, "click_log"), out)
    return features.build_feature_tables(spark, out)


NEW_SESSION_EXAMPLES_SQL = f"""
FROM (WITH click_log AS ({LATEST_VERSIONS_SQL} AND session_id IS NOT NULL)
    FROM ({SESSION_EXAMPLES_SQL}))
ANTI JOIN click_log USING (session_id)
"""


def load_new_session_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return examples for sessions that are in the feed but not in the log."""
    feed = load(spark, data_dir, "click_feed")
    log = load(spark, data_dir, "click_log")
    return build_new_session_examples(feed, log)


NEW_SESSION_FEATURES_SQL = f"""
WITH fitted AS ({SESSION_EXAMPLES_SQL})
SELECT session_id, {_encoded_columns_sql(CONVERSION_FEATURES)} FROM ({NEW_SESSION_EXAMPLES_SQL})
"""


def encode_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new feed sessions with the saved encoder fitted on the log, without refitting."""
    path = RunFolder.fresh(spark, "encode_new_sessions").model("conversion_encoder")
    examples = materialize(behaviour.session_examples(spark, data_dir))
    Encoder.fit(examples, CONVERSION_FEATURES).save(spark, path)
    encoded = Encoder.load(spark, path).encode(
        load_new_session_examples(spark, data_dir)
    )
    return encoded.drop("user_id", "converted")


FEATURE_DRIFT_SQL = f"""
SELECT feature, coalesce(old.mean, 0) AS fitted_mean,
    if(old.scale IS NULL, coalesce(new.mean, 0), if(new.row_count > 0, new.mean, NULL))
        AS recent_mean,
    (recent_mean - old.mean) / nullif(coalesce(old.scale, sqrt(old.mean - old.mean ^ 2)), 0)
        AS shift,
    if(old.mean IS NULL, 1, 0) AS unseen
FROM ({_feature_descriptions_sql("old", SESSION_EXAMPLES_SQL, CONVERSION_FEATURES)}) old
FULL JOIN ({_feature_descriptions_sql("new", NEW_SESSION_EXAMPLES_SQL, CONVERSION_FEATURES)}) new
USING (feature)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between log sessions and new feed sessions as a retraining signal."""

    def compute_feature_stats(examples: DataFrame) -> DataFrame:
        return Encoder.fit(materialize(examples), CONVERSION_FEATURES).describe(spark)

    baseline_stats, recent_stats = run_concurrently(
        spark,
        lambda: compute_feature_stats(behaviour.session_examples(spark, data_dir)),
        lambda: compute_feature_stats(load_new_session_examples(spark, data_dir)),
    )
    return contrasts.feature_drift(baseline_stats, recent_stats)


NUMERIC_SHEET_SQL = r"""
WITH texts AS (
    SELECT visitor_id, regexp_extract(COLUMNS(* EXCLUDE visitor_id)::TEXT,
        '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1)
    FROM user_sheet
), numbers AS (
    SELECT visitor_id, try_cast(COLUMNS(* EXCLUDE visitor_id) AS DOUBLE) FROM texts
)
SELECT visitor_id AS user_id,
    if(isfinite(COLUMNS(* EXCLUDE visitor_id)), COLUMNS(* EXCLUDE visitor_id), 0)
FROM numbers
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce every feature in the analyst-provided user sheet to a finite number."""
    sheet = sheets.resolve_id(load(spark, data_dir, "user_sheet"), "user")
    return sheets.coerce_numeric(sheet, keep=["user_id"])


RENAMED_SHEET_SQL = """
SELECT * RENAME (visit_id AS session_id, did_buy AS converted) FROM session_sheet
"""


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the session sheet's ID and label columns by name and give them canonical names."""
    return sheets.resolve_session_columns(load(spark, data_dir, "session_sheet"))
