"""Utilities for directories and small JSON records on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

# Opening files is I/O-bound, especially on object stores.
_MAX_CONCURRENT_READS = 16


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint to detect added, removed, renamed or modified files under the path."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    metadata_hash = xxhash64("path", "length", "modificationTime")
    count, digest = listing.agg(F.count("*"), F.hex(bit_xor(metadata_hash))).first()
    return f"{path}: {count} files, digest {digest}"


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_first_lines(spark: SparkSession, uris: Iterable[str]) -> list[str | None]:
    """Read each text file only up to its first line feed, returning None for empty files.

    As in Spark's readers, compressed files are decompressed and any byte order mark is stripped.
    """
    jvm = spark._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop = jvm.org.apache.hadoop
    uri_cls = jvm.java.net.URI
    path_cls = hadoop.fs.Path
    line_reader_cls = hadoop.util.LineReader
    text_cls = hadoop.io.Text
    create_input_stream = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(uri: str) -> str | None:
        text = text_cls()
        with closing(create_input_stream(conf, path_cls(uri_cls(uri)))) as stream:
            has_newline = (
                line_reader_cls(stream, b"\n").readLine(text) > text.getLength()
            )
        line = text.toString().removeprefix("\ufeff")
        return line if line or has_newline else None

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return list(pool.map(read_first_line, uris))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON record."""
    write_bytes(spark, path, json.dumps(record).encode())


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON record, returning None if it is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)
