"""Streaming jobs for an append-only log, where each event arrives once and is immutable."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from shoptrail.functions.numbers import flag
from shoptrail.functions.text import user_id_or_unknown
from shoptrail.operators.funnel import hourly_funnel, period_funnel_schema
from shoptrail.operators.key_sets import KeySet
from shoptrail.operators.segments import (
    segment_page_counts,
    merge_segment_page_counts,
    with_segment_names,
)
from shoptrail.operators.sessions import (
    SESSION_SCHEMA,
    is_bounced,
    is_converted,
    session_summary,
)
from shoptrail.operators.visits import (
    INACTIVITY_TIMEOUT,
    VISIT_SCHEMA,
    activity_spans,
    merge_spans,
)
from shoptrail.schema import select_log_schema, build_schema
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.workspace import RunFolder, materialize, temporary_tables
from shoptrail.streaming.job import StatefulJob, UpsertJob

# Unbounded state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveSessions(StatefulJob):
    """Maintain counts and duration per session. Each batch upserts only the changed sessions."""

    name = "live_sessions"
    input_schema = select_log_schema(
        "session_id", "timestamp", "event_type", "time_spent"
    )
    schema = SESSION_SCHEMA
    keys = ("session_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return session_summary(stream_df)

    def state_settings(self) -> dict[str, str]:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each state store writes files every batch, and local parallelism is capped by cores.
            num_partitions = min(
                SHUFFLE_PARTITIONS.read(self.spark), sc.defaultParallelism
            )
            settings[SHUFFLE_PARTITIONS.key] = str(num_partitions)
        return settings

    def read(self) -> DataFrame:
        flags = {"is_bounce": flag(is_bounced()), "converted": flag(is_converted())}
        return super().read().withColumns(flags)


class LiveHourlyFunnel(StatefulJob):
    """Maintain the funnel for each hourly event-time window. State grows by one row per hour."""

    name = "live_hourly_funnel"
    input_schema = select_log_schema("timestamp", "event_type")
    schema = period_funnel_schema("window_start", TimestampNTZType())
    keys = ("window_start",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return hourly_funnel(stream_df)

    def state_settings(self) -> dict[str, str]:
        # Events are pre-aggregated before the shuffle, so a few state stores handle any volume.
        return {SHUFFLE_PARTITIONS.key: "4"}


class LiveSegmentPages(UpsertJob):
    """Maintain event counts per segment and page category.

    A stream-static join would shuffle all segments for every batch and send a hot user's events
    to one task. Instead, each batch is pre-aggregated per user, joined to only those users'
    segments, and then added to the stored counts.
    """

    name = "live_segment_pages"
    input_schema = select_log_schema("user_id", "timestamp", "page_category")
    schema = build_schema(
        cluster=LongType(),
        page_category=StringType(),
        event_count=LongType(),
        last_seen=TimestampNTZType(),
    )
    keys = ("cluster", "page_category")

    def __init__(
        self, spark: SparkSession, out: RunFolder, segments: DataFrame, names: DataFrame
    ):
        super().__init__(spark, out)
        self.segments = segments
        self.names = names

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        user_segments_df = KeySet(
            batch_df.select(user_id_or_unknown()).distinct()
        ).keep(self.segments)
        counts_df = segment_page_counts(batch_df, user_segments_df).unionByName(
            self.table.read()
        )
        self.table.overwrite(merge_segment_page_counts(counts_df), batch_id)

    def read(self) -> DataFrame:
        return with_segment_names(super().read(), self.names).select(
            *self.keys, "cluster_name", "event_count", "last_seen"
        )


class LiveVisits(UpsertJob):
    """Sessionize each user's events into visits by inactivity gap. Late events may merge visits.

    Spark's session windows would close visits at a watermark and sort all of a user's events
    in one task. Instead, each batch is reduced to short spans and merged with nearby stored visits.
    """

    name = "live_visits"
    input_schema = select_log_schema("user_id", "timestamp", "event_type")
    schema = VISIT_SCHEMA
    keys = ("user_id", "visit_start")

    def __init__(
        self,
        spark: SparkSession,
        out: RunFolder,
        max_gap: timedelta = INACTIVITY_TIMEOUT,
    ):
        super().__init__(spark, out)
        self.pause = max_gap

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            spans_df = materialize(activity_spans(batch_df, self.pause))
            nearby_visits_df = self._visits_near(spans_df)
            merged_df = merge_spans(nearby_visits_df.unionByName(spans_df), self.pause)
            self.table.upsert(merged_df, stale=nearby_visits_df, batch_id=batch_id)

    def _visits_near(self, spans_df: DataFrame) -> DataFrame:
        user_bounds_df = spans_df.groupBy(col("user_id").alias("active_user")).agg(
            (F.min("visit_start") - self.pause).alias("earliest"),
            (F.max("visit_end") + self.pause).alias("latest"),
        )
        join_condition = (
            "user_id = active_user AND visit_end >= earliest AND visit_start <= latest"
        )
        # Collect the bound as a string so Python's time zone cannot shift the TIMESTAMP_NTZ value.
        (lower_bound,) = spans_df.agg(
            (F.min("visit_start") - self.pause).cast("string")
        ).first()
        is_recent = col("visit_end") >= lit(lower_bound).cast("timestamp_ntz")
        candidates_df = KeySet(spans_df.select("user_id")).keep(
            self.table.read().where(is_recent)
        )
        return candidates_df.join(user_bounds_df, expr(join_condition), "left_semi")
