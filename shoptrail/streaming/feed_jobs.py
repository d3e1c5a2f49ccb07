"""Streaming jobs for a change feed that contains duplicate and corrected events.

Each job stores the latest version of every event in its own table, so a correction can retract
the previous version's contribution no matter how late it arrives.
"""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from shoptrail.incremental.deliveries import ChangeSet, apply_delivery, open_event_table
from shoptrail.operators.key_sets import KeySet
from shoptrail.operators.sessions import session_examples
from shoptrail.operators.timing import conversion_by_time, with_purchase_rate
from shoptrail.plans.conversion import SessionScorer
from shoptrail.schema import FEED_SCHEMA, build_schema
from shoptrail.sources.workspace import RunFolder, materialize
from shoptrail.streaming.job import UpsertJob


class FeedJob(UpsertJob):
    """Base class for jobs that update their table incrementally from each batch's change set."""

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, out: RunFolder):
        super().__init__(spark, out)
        self.events = open_event_table(spark, out.table(f"{self.name}_events"))

    @abstractmethod
    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        """Apply a change set from the event table to the job's output table."""

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        apply_delivery(self.events, batch_df, partial(self.follow, batch_id=batch_id))


class LiveConversionByTime(FeedJob):
    """Maintain the conversion rate by hour and weekday over the latest version of each event."""

    name = "live_conversion_by_time"
    schema = build_schema(
        hour_of_day=IntegerType(),
        day_of_week=StringType(),
        total_events=LongType(),
        conversions=LongType(),
        conversion_rate=DoubleType(),
    )
    keys = ("hour_of_day", "day_of_week")

    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        count_columns = ("total_events", "conversions")
        retractions_df = conversion_by_time(changes.removed).withColumns(
            {name: -col(name) for name in count_columns}
        )
        totals_df = (
            self.table.read()
            .unionByName(conversion_by_time(changes.added))
            .unionByName(retractions_df)
            .groupBy(*self.keys)
            .agg(*[F.sum(name).alias(name) for name in count_columns])
            .where("total_events > 0")
        )
        self.table.overwrite(with_purchase_rate(totals_df), batch_id)


class LiveSessionScores(FeedJob):
    """Maintain a conversion score for each new session, rescoring it when its events change.

    Sessions in ``training_log`` are excluded because the feed has only some of their events. The
    table stores each session's event_seq range, so a batch scans only those ranges of events.
    """

    name = "live_session_scores"
    schema = build_schema(
        session_id=StringType(),
        event_count=LongType(),
        converted=IntegerType(),
        probability=DoubleType(),
        prediction=IntegerType(),
        first_seq=LongType(),
        last_seq=LongType(),
    )
    keys = ("session_id",)

    def __init__(
        self,
        spark: SparkSession,
        out: RunFolder,
        scorer: SessionScorer,
        training_log: DataFrame,
    ):
        super().__init__(spark, out)
        self.scorer = scorer
        training_sessions_df = training_log.select("session_id").distinct()
        self.old_sessions = materialize(
            training_sessions_df.sortWithinPartitions("session_id")
        )

    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        if self.table.last_commit().covers(batch_id):
            return
        changed_keys = KeySet(changes.touched.select("session_id").dropna().distinct())
        bounds_df = changed_keys.keep(self.table.read()).select(
            "session_id", "first_seq", "last_seq"
        )
        new_sessions_df = changed_keys.absent_from(self.old_sessions)
        affected_df = materialize(new_sessions_df.join(bounds_df, "session_id", "left"))
        examples_df = session_examples(
            changes.events_after(affected_df),
            "session_event_count",
            "first_seq",
            "last_seq",
        )
        scores_df = self.scorer.score(examples_df).withColumnRenamed(
            "session_event_count", "event_count"
        )
        self.table.upsert(scores_df, affected_df, batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("first_seq", "last_seq")
