"""Build the user and conversion feature tables and fit their encoders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.concurrency import run_concurrently
from shoptrail.ml.encoding import (
    CONVERSION_FEATURES,
    USER_FEATURES,
    Encoder,
    FeatureSpec,
)
from shoptrail.operators.sessions import session_examples_from_enriched
from shoptrail.operators.sheets import resolve_id
from shoptrail.operators.users import user_profile_from_enriched
from shoptrail.sources.tables import read_table, write_table
from shoptrail.sources.workspace import RunFolder, materialize


def fit_and_encode(df: DataFrame, spec: FeatureSpec) -> tuple[Encoder, DataFrame]:
    """Fit and apply an encoder, materializing the input so it is computed only once."""
    materialized_df = materialize(df)
    encoder = Encoder.fit(materialized_df, spec)
    return encoder, encoder.encode(materialized_df)


def write_user_features(profiles: DataFrame, out: RunFolder) -> Encoder:
    """Write the 'user_profiles' and 'user_features' tables and save the 'user_encoder' model."""
    saved_df = write_table(profiles, out.table("user_profiles"))
    encoder = Encoder.fit(saved_df, USER_FEATURES)
    write_table(encoder.encode(saved_df), out.table("user_features"))
    encoder.save(profiles.sparkSession, out.model("user_encoder"))
    return encoder


def write_conversion_features(examples: DataFrame, out: RunFolder) -> Encoder:
    """Store 'session_examples', 'conversion_features' and the model 'conversion_encoder'."""
    saved_df = write_table(examples, out.table("session_examples"))
    encoder = Encoder.fit(saved_df, CONVERSION_FEATURES)
    # user_id is not a feature. It goes last and is only passed through to the predictions.
    encoded = encoder.encode(
        saved_df.select(*saved_df.drop("user_id").columns, "user_id")
    )
    write_table(encoded, out.table("conversion_features"))
    encoder.save(examples.sparkSession, out.model("conversion_encoder"))
    return encoder


def build_user_features(spark: SparkSession, out: RunFolder) -> Encoder:
    """Build the user features from the run's 'enriched_events' table."""
    events = read_table(spark, out.table("enriched_events"))
    return write_user_features(user_profile_from_enriched(events), out)


def build_conversion_features(spark: SparkSession, out: RunFolder) -> Encoder:
    """Build the conversion features from the run's 'enriched_events' table."""
    events = read_table(spark, out.table("enriched_events"))
    return write_conversion_features(session_examples_from_enriched(events), out)


def build_feature_tables(spark: SparkSession, out: RunFolder) -> DataFrame:
    """Build both feature tables and return metadata for every feature."""
    user_encoder, conversion_encoder = run_concurrently(
        spark,
        lambda: build_user_features(spark, out),
        lambda: build_conversion_features(spark, out),
    )

    def describe(encoder: Encoder, table_name: str) -> DataFrame:
        return encoder.describe(spark).select(
            lit(table_name).alias("feature_table"), "*"
        )

    return describe(user_encoder, "user_features").union(
        describe(conversion_encoder, "conversion_features")
    )


def write_sheet_with_ids(sheet: DataFrame, entity: str, out: RunFolder) -> DataFrame:
    """Write an analyst's table to '<entity>_sheet', generating row IDs if it has no ID column."""
    return write_table(resolve_id(sheet, entity), out.table(f"{entity}_sheet"))
