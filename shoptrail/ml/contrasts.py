"""Compare a group of rows with the data an encoder was fitted on.

Differences are measured in fitted standard deviations, so numeric and categorical features are
comparable. ``fitted_stats`` is always the output of ``Encoder.describe``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    row_number,
    when,
)

# A one-hot feature with mean p has standard deviation sqrt(p (1 - p)).
_STDDEV_SQL = "coalesce(scale, sqrt(mean * (1 - mean)))"


def feature_drift(fitted_stats: DataFrame, recent_stats: DataFrame) -> DataFrame:
    """Return each feature's fitted mean, recent mean and the standardized shift between them.

    A category that was absent during fitting is flagged ``unseen``. Its shift is null, and the
    model cannot distinguish it from any other unseen category.
    """
    recent_means = recent_stats.where("row_count > 0").selectExpr(
        "feature", "mean AS recent_mean"
    )
    absent_category_mean = when(isnull("scale"), 0.0)
    return (
        fitted_stats.join(recent_means, "feature", "full")
        .withColumn("recent_mean", coalesce("recent_mean", absent_category_mean))
        .selectExpr(
            "feature",
            "coalesce(mean, 0) AS fitted_mean",
            "recent_mean",
            f"try_divide(recent_mean - mean, {_STDDEV_SQL}) AS shift",
            "int(mean IS NULL) AS unseen",
        )
    )


def segment_traits(
    profile: DataFrame, fitted_stats: DataFrame, top: int = 3
) -> DataFrame:
    """Return the features that most distinguish each ``cluster_profile`` cluster from all users."""
    # Numeric features in a profile are already standardized; one-hot features are raw proportions.
    difference = (
        f"if(scale IS NULL, try_divide(mean_value - mean, {_STDDEV_SQL}), mean_value)"
    )
    # Round so that features differing only by floating-point noise tie and are ordered by name.
    rank_window = Window.partitionBy("cluster").orderBy(
        F.round(F.abs("difference"), 9).desc(), "feature"
    )
    return (
        profile.join(fitted_stats, "feature")
        .withColumn("difference", expr(difference))
        .where(isnotnull("difference"))
        .withColumn("trait_rank", row_number().over(rank_window))
        .where(col("trait_rank") <= top)
        .select("cluster", "trait_rank", "feature", "difference", "users")
    )
