"""Five-row insights summary for business stakeholders."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from shoptrail.functions.numbers import percent
from shoptrail.operators.funnel import funnel_dropoff
from shoptrail.sources.tables import create_local_table

# Position, topic, title, description and recommendation of each row.
_INSIGHT_TEMPLATES = (
    (
        1,
        "segments",
        "Who visits the shop",
        "Users fall into segments that behave differently; the details name them.",
        "Plan and measure campaigns per segment instead of for the average visitor.",
    ),
    (
        2,
        "funnel",
        "Where the funnel narrows",
        "The figure is purchases per hundred page views; the details count events lost per step.",
        "Work on the steepest step first, and keep the way from cart to payment short.",
    ),
    (
        3,
        "peak_times",
        "When people buy",
        "The heatmap report gives the purchase rate for every hour of the week.",
        "Send promotions shortly before the hours with the highest rates.",
    ),
    (
        4,
        "factors",
        "What signals a purchase",
        "The details list the leading factors of the conversion model.",
        "Follow these factors over time, and test changes that encourage them.",
    ),
    (
        5,
        "journey",
        "How segments browse",
        "The page ranking report shows which kinds of page each segment visits most.",
        "Put each segment's favourite pages within easy reach of where it lands.",
    ),
)
_INSIGHT_TEMPLATE_SCHEMA = "position int, topic string, title string, description string, recommendation string"

_TOP_FACTOR_COUNT = 3


def _summarize_topic(
    df: DataFrame, topic: str, figure: Column, order: str, detail: Column
) -> DataFrame:
    """Aggregate a small table (segment names, funnel steps or top features) into one row."""
    sorted_details = sort_array(collect_list(struct(order, detail.alias("detail"))))
    return df.agg(
        lit(topic).alias("topic"),
        figure.cast("double").alias("figure"),
        sorted_details["detail"].alias("details"),
    )


def business_insights(
    funnel: DataFrame, segment_names: DataFrame, factors: DataFrame
) -> DataFrame:
    """Summarize a ``conversion_funnel``, the segment names and a model's ranked features."""
    topic_summaries = [
        _summarize_topic(
            segment_names.dropna(subset=["cluster_id", "cluster_name"]),
            topic="segments",
            figure=count("*"),
            order="row_no",
            detail=format_string("%s (Cluster %d)", "cluster_name", "cluster_id"),
        ),
        _summarize_topic(
            funnel_dropoff(funnel),
            topic="funnel",
            figure=percent(max_by("to_count", "step"), min_by("from_count", "step")),
            order="step",
            detail=format_string("%s to %s: %d", "from_stage", "to_stage", "dropoff"),
        ),
        _summarize_topic(
            factors.dropna(subset=["feature"])
            .orderBy("row_no")
            .limit(_TOP_FACTOR_COUNT),
            topic="factors",
            figure=lit(None),
            order="row_no",
            detail=col("feature"),
        ),
    ]
    templates = create_local_table(
        funnel.sparkSession, _INSIGHT_TEMPLATES, _INSIGHT_TEMPLATE_SCHEMA
    )
    return templates.join(
        reduce(DataFrame.unionByName, topic_summaries), "topic", "left"
    ).select(
        "position",
        "topic",
        "figure",
        coalesce("details", array()).alias("details"),
        "title",
        "description",
        "recommendation",
    )
