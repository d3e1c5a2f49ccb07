"""Directories for run outputs and for intermediate tables that truncate lineage."""

import io
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files
from shoptrail.sources.tables import write_table

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


@cache
def _local_fallback_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shoptrail-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory, which must be accessible to all executors.

    If none is configured, only local sessions fall back to a temporary directory, which is
    deleted when the process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file:{_local_fallback_dir().name}"


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/shoptrail-{spark.sparkContext.applicationId}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory currently used for intermediate results."""
    return _scratch_dir.get() or f"{_get_application_dir(spark)}/scratch"


def _write_temp_table(folder: str, table: DataFrame) -> DataFrame:
    return write_table(table, f"{folder}/{uuid.uuid4().hex}")


def materialize(table: DataFrame) -> DataFrame:
    """Write the table to the shared directory and read it back, truncating its lineage.

    Unlike a cache, this survives executor loss. Downstream plans also get accurate size
    statistics, so Spark broadcasts the table only if it is actually small.
    """
    return _write_temp_table(get_scratch_dir(table.sparkSession), table)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope materialized tables to this context and delete them on exit.

    Yields a function that saves a result so that it outlives the context. Tables materialized
    outside any such context are retained, because a returned DataFrame may still read them.
    """
    save_result = partial(_write_temp_table, get_scratch_dir(spark))
    with files.temporary_folder(spark, _get_application_dir(spark)) as folder:
        token = _scratch_dir.set(folder)
        try:
            yield save_result
        finally:
            _scratch_dir.reset(token)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a table for reuse and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that tasks can import it."""
    path = f"{_get_application_dir(spark)}/shoptrail.zip"
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # A package that is not a directory was submitted as an archive, which Spark distributes.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualified_uri(spark, path))
        _shipped_app_ids.add(app_id)


@dataclass(frozen=True)
class RunFolder:
    """The layout of one run's outputs under a root directory."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "RunFolder":
        """Return a new run folder with a unique path under the shared directory."""
        folder = cls(f"{_get_application_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")
        logger.info("Outputs of %s go to %s", label, folder.root)
        return folder

    def table(self, name: str) -> str:
        """Return the path of a Parquet table."""
        return f"{self.root}/tables/{name}"

    def report(self, name: str) -> str:
        """Return the path of a CSV report."""
        return f"{self.root}/reports/{name}"

    def model(self, name: str) -> str:
        """Return the path of a fitted encoder or model."""
        return f"{self.root}/models/{name}"

    def progress(self, name: str) -> str:
        """Return the path of a progress record or streaming checkpoint used to resume work."""
        return f"{self.root}/progress/{name}"
