"""Base classes for streaming jobs, covering the file source, checkpoint and output table."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.incremental.keyed_table import KeyedTable
from shoptrail.schema import LOG_SCHEMA
from shoptrail.settings import session_settings
from shoptrail.sources.workspace import RunFolder


class StreamJob(ABC):
    """A job that reads a stream and writes its outputs and checkpoints to a run folder."""

    input_schema: ClassVar[StructType] = LOG_SCHEMA

    def __init__(self, spark: SparkSession, out: RunFolder):
        self.spark = spark
        self.out = out

    @abstractmethod
    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job on any stream matching the input schema, with a Spark trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def inbox(self, path: str, **options: Any) -> DataFrame:
        """Read the Parquet files arriving in a directory as a stream to pass to ``start``."""
        return (
            self.spark.readStream.schema(self.input_schema)
            .options(**options)
            .parquet(path)
        )

    def catch_up(self, path: str, **options: Any) -> None:
        """Process the files that have arrived in a directory since the last run, then stop."""
        queries = self.start(self.inbox(path, **options), availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a single keyed table."""

    name: ClassVar[str]
    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, out: RunFolder):
        super().__init__(spark, out)
        self.table = KeyedTable(spark, out.table(self.name), self.schema, self.keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation whose updated rows form each micro-batch."""
        return stream_df

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as Spark retries a batch after a failure."""
        self.table.upsert(batch_df, batch_id=batch_id)

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        checkpoint_path = self.out.progress(self.name)
        return [
            writer.foreachBatch(self.update).start(checkpointLocation=checkpoint_path)
        ]

    def read(self) -> DataFrame:
        return self.table.read()


class StatefulJob(UpsertJob):
    """A job whose ``transform`` is a streaming aggregation backed by Spark's state store."""

    @abstractmethod
    def state_settings(self) -> dict[str, str]:
        """Return the state store settings, which the checkpoint pins on the job's first run."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        with session_settings(stream_df.sparkSession, self.state_settings()):
            return super().start(stream_df, **trigger)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.last_commit().covers(batch_id):
            # The batch is already written, but Spark commits state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            super().update(batch_df, batch_id)
