"""Page transitions and navigation paths per user segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, row_number

from shoptrail.functions.text import category, is_event, user_id_or_unknown
from shoptrail.functions.times import seconds_between
from shoptrail.operators.ordering import OrderedGroups, previous_row
from shoptrail.operators.segments import session_summary_with_user
from shoptrail.operators.sessions import is_converted
from shoptrail.operators.skew import HotKeys
from shoptrail.schema import PAGE_VIEW, TIME_ORDER_COLUMNS

_PATH_COLUMNS = ("page1", "page2", "page3")


def _select_page_views(log: DataFrame) -> DataFrame:
    return (
        log.dropna(subset=["session_id", "timestamp"])
        .where(is_event(PAGE_VIEW))
        .select(
            "session_id",
            *TIME_ORDER_COLUMNS,
            user_id_or_unknown(),
            category("page_category")
        )
    )


def _order_within_sessions(page_views: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        page_views, HotKeys.find(page_views, "session_id"), TIME_ORDER_COLUMNS
    )


def segment_page_transitions(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the count and mean duration of page category transitions per segment.

    A transition is two consecutive page views in a session, attributed to the first view's user.
    ``share`` is its fraction of all the segment's transitions from the same page category.
    """
    transitions = (
        _order_within_sessions(_select_page_views(log))
        .look_back("origin", previous_row("user_id", "page_category", "timestamp"))
        .rows()
        .where(isnotnull("origin"))
        .select(
            "origin.user_id",
            col("origin.page_category").alias("from_page"),
            col("page_category").alias("to_page"),
            seconds_between("origin.timestamp", "timestamp").alias("seconds"),
        )
    )
    totals = (
        transitions.groupBy("user_id", "from_page", "to_page")
        .agg(count("*").alias("moves"), F.sum("seconds").alias("seconds"))
        .join(segments, "user_id")
        .groupBy("cluster", "from_page", "to_page")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )
    outgoing_count = F.sum("moves").over(Window.partitionBy("cluster", "from_page"))
    return totals.withColumns(
        {
            "share": col("moves") / outgoing_count,
            "avg_seconds": col("seconds") / col("moves"),
        }
    ).drop("seconds")


def _session_paths(log: DataFrame) -> DataFrame:
    """Return each session's distinct three-category paths, collapsing consecutive duplicates."""
    category_changed = col("before.page_category") != col("page_category")
    return (
        _order_within_sessions(_select_page_views(log).drop("user_id"))
        .look_back("before", previous_row("page_category"))
        .where(category_changed)
        .look_back("earlier", previous_row("before.page_category"))
        .rows()
        .where(isnotnull("earlier"))
        .select(
            "session_id",
            "earlier.page_category",
            "before.page_category",
            "page_category",
        )
        .toDF("session_id", *_PATH_COLUMNS)
        .distinct()
    )


def segment_top_paths(log: DataFrame, segments: DataFrame, top: int = 10) -> DataFrame:
    """Return each segment's most frequent three-page paths, with converted session counts."""
    path_counts = (
        _session_paths(log)
        .join(session_summary_with_user(log), "session_id")
        .groupBy("user_id", *_PATH_COLUMNS)
        .agg(count("*").alias("sessions"), count_if(is_converted()).alias("converted"))
        .join(segments, "user_id")
        .groupBy("cluster", *_PATH_COLUMNS)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("converted").alias("converted_sessions"),
        )
    )
    rank_window = Window.partitionBy("cluster").orderBy(
        desc("sessions"), *_PATH_COLUMNS
    )
    return path_counts.select(
        "cluster",
        row_number().over(rank_window).alias("path_rank"),
        *path_counts.columns[1:]
    ).where(col("path_rank") <= top)
