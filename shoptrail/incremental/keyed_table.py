"""Upserts and deletes on plain Parquet tables, for incremental batch and streaming writes."""

from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from shoptrail.operators.key_sets import KeySet
from shoptrail.sources import files
from shoptrail.sources.tables import create_local_table

_VERSION = "version"
_DELETED = "_deleted"


def _relative_path(uri: str) -> str:
    """Return a data file's path relative to the table root."""
    return "/".join(uri.rsplit("/", 2)[1:])


def _filter_by_keys(df: DataFrame, key_filter: KeySet | None) -> DataFrame:
    return df if key_filter is None else key_filter.keep(df).select(df.columns)


class Commit(NamedTuple):
    """Commit record that makes a table version visible to readers."""

    version: int = 0
    last_full_version: int = 0
    batch_id: int | None = None
    taken_over: Sequence[str] = ()

    def covers(self, batch_id: int) -> bool:
        """Check whether the micro-batch is already committed. Only the last one can be replayed."""
        if self.batch_id is not None and batch_id < self.batch_id:
            raise ValueError(
                f"The table is at batch {self.batch_id}, but its stream is back at {batch_id}; "
                "a stream that lost its checkpoint needs a new table"
            )
        return batch_id == self.batch_id


@dataclass(frozen=True)
class KeyedTable:
    """Single-writer, merge-on-read table with one row per non-null key.

    Each write goes to a new ``version=N`` directory and becomes visible only once its commit
    record exists, so the last committed version stays readable after a failure. An upsert writes
    only the changed rows as a delta, which readers merge with the last full snapshot. After
    ``compact_after`` upserts, the deltas are compacted into a new snapshot, which reuses files
    with no changed keys instead of copying them. Files are sorted by key so that key filters can
    skip most of them, and old files are retained for readers that still use them.

    Streaming writers pass an increasing ``batch_id`` with each write; replayed batches are skipped.

    ``initial`` is the base data until the first snapshot is written, which allows changes to be
    applied on top of an existing table without copying it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    initial: DataFrame | None = None
    compact_after: int = 24
    rows_per_file: int = 4_000_000

    def last_commit(self) -> Commit:
        """Return the latest commit, or version 0 if nothing has been written yet."""
        # Versions are consecutive, so exponential search avoids listing a long commit history.
        upper_bound = 1
        while self._commit(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda version: not self._commit(version),
        )
        return self._commit(first_missing - 1) or Commit()

    def read(
        self, key_filter: KeySet | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the latest committed version. Later writes do not affect the returned DataFrame.

        ``key_filter`` selects rows by a subset of the key columns. It is applied before merging the
        deltas, which requires a shuffle when they are large. ``where`` is a row predicate, which
        is also applied to the last full snapshot before any key lookup.
        """
        commit = self.last_commit()
        snapshot_df = self._read_full(commit.last_full_version)
        snapshot_df = None if snapshot_df is None else snapshot_df.where(where)
        if commit.version == commit.last_full_version:
            return (
                create_local_table(self.spark, [], self.schema)
                if snapshot_df is None
                else _filter_by_keys(snapshot_df, key_filter)
            )
        return self._apply(self._changes(commit), snapshot_df, key_filter).where(where)

    def _changes(self, commit: Commit) -> DataFrame:
        """Read the upserted rows and tombstones written since the last full snapshot."""
        versions = range(commit.last_full_version + 1, commit.version + 1)
        schema = (
            StructType([*self.schema])
            .add(_DELETED, BooleanType())
            .add(_VERSION, LongType())
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))

    def _apply(
        self,
        changes_df: DataFrame,
        full: DataFrame | None,
        key_filter: KeySet | None = None,
    ) -> DataFrame:
        key_cols = list(self.keys)
        value_cols = [name for name in self.schema.names if name not in key_cols]
        latest_df = (
            _filter_by_keys(changes_df, key_filter)
            .groupBy(key_cols)
            .agg(max_by(struct(*value_cols, _DELETED), _VERSION).alias("latest"))
            .select(*key_cols, "latest.*")
            .where(~col(_DELETED))
            .select(*self.schema.names)
        )
        if full is None:
            return latest_df
        return latest_df.unionByName(
            KeySet(changes_df.select(key_cols)).drop(_filter_by_keys(full, key_filter))
        )

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df.select(*self.schema.names), batch_id, full=True)

    def upsert(
        self, df: DataFrame, stale: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        """Upsert the rows of ``df`` and delete any ``stale`` keys that are not in it."""
        key_cols = list(self.keys)
        changes_df = df.select(*self.schema.names, lit(False).alias(_DELETED))
        if stale is not None:
            changes_df = changes_df.join(
                stale.select(key_cols), key_cols, "full"
            ).fillna(True, [_DELETED])
        self.merge(changes_df, col(_DELETED), batch_id)

    def merge(
        self, df: DataFrame, delete_condition: Column, batch_id: int | None = None
    ) -> None:
        """Delete the keys of rows that match ``delete_condition`` and upsert the other rows."""
        changes_df = df.select(*self.schema.names, delete_condition.alias(_DELETED))
        commit = self._write(changes_df, batch_id, full=False)
        if commit.version - commit.last_full_version >= self.compact_after:
            self._compact(commit)

    def _compact(self, commit: Commit) -> None:
        if not commit.last_full_version:
            self.overwrite(self.read())
            return
        changes_df = self._changes(commit)
        snapshot_files = self._files(commit.last_full_version)
        key_locations_df = self._read_files(snapshot_files).select(
            *self.keys, "_metadata.file_path"
        )
        matched_files_df = (
            KeySet(changes_df.select(*self.keys))
            .keep(key_locations_df)
            .select("file_path")
            .distinct()
        )
        files_to_rewrite = {
            _relative_path(row.file_path) for row in matched_files_df.collect()
        }
        merged_df = self._apply(changes_df, self._read_files(files_to_rewrite))
        self._write(
            merged_df, None, full=True, taken_over=snapshot_files - files_to_rewrite
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _commit(self, version: int) -> Commit | None:
        record = files.read_json_record(self.spark, self._commit_path(version))
        return None if record is None else Commit(**record)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.keys)

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        full: bool,
        taken_over: Collection[str] = (),
    ) -> Commit:
        previous_commit = self.last_commit()
        if batch_id is not None and previous_commit.covers(batch_id):
            return previous_commit
        version = previous_commit.version + 1
        writer = self._as_stored(df).write.mode("overwrite")
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(
            self._folder(version)
        )
        commit = Commit(
            version,
            last_full_version=version if full else previous_commit.last_full_version,
            batch_id=previous_commit.batch_id if batch_id is None else batch_id,
            taken_over=sorted(taken_over),
        )
        files.write_json_record(
            self.spark, self._commit_path(version), commit._asdict()
        )
        return commit

    def _read_files(self, relative_paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(f"{self.path}/{relative_path}" for relative_path in relative_paths)
        )

    def _files(self, version: int) -> set[str]:
        return set(map(_relative_path, self._read_full(version).inputFiles()))

    def _read_full(self, version: int) -> DataFrame | None:
        if version:
            return self._read_files(
                [f"{_VERSION}={version}", *self._commit(version).taken_over]
            )
        return None if self.initial is None else self.initial.select(*self.schema.names)
