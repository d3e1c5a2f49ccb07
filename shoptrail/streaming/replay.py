"""Backfill a streaming job's tables by replaying historical data in order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx

from shoptrail.streaming.job import StreamJob


def split_into_ordered_batches(
    df: DataFrame, order_by: str, batches: int
) -> list[DataFrame]:
    """Split the rows into ordered, roughly equal-sized batches by ranges of a non-null column."""
    percentiles = [index / batches for index in range(1, batches)]
    if not percentiles:
        return [df]
    # Collect bounds as strings so Python's local time zone cannot shift TIMESTAMP_NTZ values.
    approx_quantiles = percentile_approx(order_by, percentiles, 100).cast(
        "array<string>"
    )
    bounds = df.agg(array_distinct(approx_quantiles)).first()[0] or []
    data_type = df.schema[order_by].dataType
    bound_filters = [col(order_by) <= lit(bound).cast(data_type) for bound in bounds]
    cumulative_filters = [lit(False), *bound_filters, lit(True)]
    return [
        df.where(~previous & current)
        for previous, current in pairwise(cumulative_filters)
    ]


def replay_in_batches(
    job: StreamJob, df: DataFrame, order_by: str, batches: int = 3
) -> DataFrame:
    """Write the rows to the job's input directory batch by batch and return its final result.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    input_path = job.out.table("inbox")
    for batch_df in split_into_ordered_batches(df, order_by, batches):
        batch_df.select(*job.input_schema.names).write.mode("append").parquet(
            input_path
        )
        job.catch_up(input_path)
    return job.read()
