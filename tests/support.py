"""Test helpers for building small event logs and comparing DataFrames."""

import math
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schema import LOG_SCHEMA
from shoptrail.settings import BROADCAST_KEY_BYTES, HOT_KEY_ROW_THRESHOLD
from shoptrail.sources.tables import create_local_table

# Simulate large data: small tables get hot keys, multiple partitions and no broadcast joins.
LARGE_DATA_CONF = {
    HOT_KEY_ROW_THRESHOLD.key: "12",
    BROADCAST_KEY_BYTES.key: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}

NOON = datetime(2024, 1, 5, 12)


def minutes_after_noon(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after NOON, which falls on a Friday."""
    return NOON + timedelta(minutes=minutes)


def make_log(
    spark: SparkSession,
    events: Iterable[Mapping[str, Any]],
    schema: StructType = LOG_SCHEMA,
) -> DataFrame:
    """Build an event log. event_seq defaults to input order; other columns default to null."""
    rows = [
        [{"event_seq": event_seq, **event}.get(name) for name in schema.names]
        for event_seq, event in enumerate(events, start=1)
    ]
    return create_local_table(spark, rows, schema)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB over a directory's Parquet tables and return the connection to fetch from."""
    connection = duckdb.connect(config={"threads": 1})
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.execute(sql)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (2, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=_sort_key
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    df: DataFrame, expected: DataFrame | Iterable[Sequence[Any]]
) -> None:
    """Assert that a DataFrame has exactly the expected rows, ignoring order and float rounding."""
    actual_rows = collect_sorted_rows(df)
    is_dataframe = isinstance(expected, DataFrame)
    expected_rows = (
        collect_sorted_rows(expected)
        if is_dataframe
        else sorted(expected, key=_sort_key)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[:5]} against {expected_rows[:5]}"
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _track_jobs(spark: SparkSession) -> Iterator[str]:
    """Run the block in a unique job group, then wait for Spark's listener bus to drain."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, group_id)
    try:
        yield group_id
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with every physical plan the block ran, including writes."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    start_ms = math.floor(1000 * time.time())
    with _track_jobs(spark) as group_id:
        yield plans
    executions = store.executionsList()
    newest_first = map(executions.apply, reversed(range(executions.size())))
    recent_runs = takewhile(lambda run: run.submissionTime() >= start_ms, newest_first)
    plans += [
        run.physicalPlanDescription()
        for run in recent_runs
        if run.description() == group_id
    ]
    assert plans


@contextmanager
def _capture_stage_metric(spark: SparkSession, name: str) -> Iterator[list[int]]:
    store = spark.sparkContext._jsc.sc().statusStore()
    metric_values = []
    with _track_jobs(spark) as group_id:
        yield metric_values
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # Spark quickly evicts skipped stages from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    metric_values += [
        getattr(store.lastStageAttempt(stage_id), name)() for stage_id in stage_ids
    ]


def capture_records_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture the number of records each stage reads from files, in a list filled on exit."""
    return _capture_stage_metric(spark, "inputRecords")


def capture_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture the shuffle write bytes of each stage, in a list filled on exit."""
    return _capture_stage_metric(spark, "shuffleWriteBytes")


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_report_lines(report_dir: str) -> list[str]:
    """Read the lines of a report, which must be small enough to be a single CSV file."""
    (csv_path,) = Path(report_dir).glob("*.csv")
    return csv_path.read_text().splitlines()


def balanced_accuracy(label_prediction_pairs: Iterable[tuple[int, int]]) -> float:
    """Return the mean per-class recall of binary (label, prediction) pairs."""
    labels, predictions = np.array(list(label_prediction_pairs)).T
    return float(
        np.mean([(predictions[labels == label] == label).mean() for label in (0, 1)])
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point (row) to each centroid (column)."""
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest cost of several in-memory k-means++ fits, each run to convergence."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        labels = reference_lloyd_labels(points, centroids, max_iterations=300)
        costs.append(within_cluster_sum_of_squares(points, labels))
    return min(costs)


def reference_lloyd_labels(
    points: np.ndarray, initial_centroids: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Return the final labels from Lloyd's algorithm, stopping early once they no longer change."""
    centroids, labels = initial_centroids.copy(), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster's mean."""
    clusters = [points[labels == label] for label in np.unique(labels)]
    return float(
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    )
