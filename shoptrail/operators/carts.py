"""Cart abandonment analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, max_by, struct, when

from shoptrail.functions.numbers import flag
from shoptrail.functions.text import category, is_event
from shoptrail.operators.skew import salted_join
from shoptrail.schema import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, TIME_ORDER_COLUMNS


def abandoned_carts(log: DataFrame) -> DataFrame:
    """Return sessions with more cart adds than removes since the last purchase or session start."""
    events = log.dropna(subset=["session_id", "timestamp"])
    sort_key = struct(*TIME_ORDER_COLUMNS)
    is_add = is_event(ADD_TO_CART)
    is_remove = is_event(REMOVE_FROM_CART)
    session_stats = events.groupBy("session_id").agg(
        F.max(when(is_event(PURCHASE), sort_key)).alias("last_purchase"),
        max_by(category("page_category"), sort_key).alias("exit_page"),
    )
    cart_events = events.where(is_add | is_remove).select(
        "session_id", *TIME_ORDER_COLUMNS, "event_type", "user_id"
    )
    return (
        salted_join(cart_events, session_stats, "session_id")
        .where(isnull("last_purchase") | (sort_key > col("last_purchase")))
        .withColumn("bought_before", flag(isnotnull("last_purchase")))
        .groupBy("session_id", "exit_page", "bought_before")
        .agg(
            count_if(is_add).alias("adds"),
            count_if(is_remove).alias("removes"),
            F.max(when(is_add, struct(*TIME_ORDER_COLUMNS, "user_id"))).alias(
                "last_add"
            ),
        )
        .where("adds > removes")
        .select(
            "session_id",
            "last_add.user_id",
            "adds",
            "removes",
            col("last_add.timestamp").alias("last_add_at"),
            "exit_page",
            "bought_before",
        )
    )
