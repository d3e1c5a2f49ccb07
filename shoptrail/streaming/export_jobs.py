"""Streaming job that cleans raw export lines."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import EVENT_FIELDS, clean_events, fill_missing
from shoptrail.schema import EXPORT_LINES_SCHEMA
from shoptrail.sources.raw_export import (
    select_accepted_log,
    validate_records,
    rejected_lines,
)
from shoptrail.sources.tables import create_local_table
from shoptrail.streaming.job import StreamJob


def _parse_and_clean(lines: DataFrame) -> DataFrame:
    return fill_missing(clean_events(validate_records(lines)))


class CleanExport(StreamJob):
    """Parses each line once and appends it to the accepted or rejected partition of 'clean_export'.

    Spark's file sink commits each micro-batch exactly once, atomically across both partitions.
    """

    name = "clean_export"
    input_schema = EXPORT_LINES_SCHEMA

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        writer = (
            _parse_and_clean(stream)
            .writeStream.partitionBy("accepted")
            .trigger(**trigger)
        )
        checkpoint = self.out.progress(self.name)
        return [
            writer.start(
                self.out.table(self.name), "parquet", checkpointLocation=checkpoint
            )
        ]

    def _stored(self) -> DataFrame:
        schema = _parse_and_clean(
            create_local_table(self.spark, [], self.input_schema)
        ).schema
        return self.spark.read.schema(schema).parquet(self.out.table(self.name))

    def read(self) -> DataFrame:
        return select_accepted_log(self._stored(), *EVENT_FIELDS)

    def rejected(self) -> DataFrame:
        """Return the lines rejected so far, with their rejection reasons."""
        return rejected_lines(self._stored())
