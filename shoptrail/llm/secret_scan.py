"""Detect credentials and use ownership counts to distinguish live secrets from examples.

A value shared by many owners is treated as a copied example. A high-entropy value with few
owners is probably live, and is then also reported where it appears without a keyword or prefix.
Candidates are aggregated by the SHA-256 of their value, so the counts contain no plaintext secrets.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.llm.batches import Columns, map_text_chunks, with_text_batch_columns
from shoptrail.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    join_by_key,
    row_key,
    unused_column_name,
    store,
)
from shoptrail.sources.workspace import temporary_tables

# A value with at least this many distinct owners is classified as an example.
MIN_EXAMPLE_OWNERS = 3

PLACEHOLDER = "<SECRET>"

_RANDOM_LENGTH, _RANDOM_BITS = 12, 2.5

# Substrings that identify a dummy value.
_DUMMY_VALUE_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|your|xxxx", re.IGNORECASE
)


class Detector(NamedTuple):
    """A detection rule. The pattern captures the value, and ``shortest`` is its minimum length.

    Matches of a ``certain`` detector are always reported; others only if classified as live.
    Values matched by the last detector must also be matched by another, anywhere in the corpus.
    """

    kind: str
    pattern: str
    shortest: int
    certain: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
        certain=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", shortest=20, certain=True),
    Detector("hex", r"([0-9a-f]{24,})", shortest=24, certain=True),
    Detector(
        "prefixed",
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|sk[-_]|AIza)[\w-]+)",
        shortest=20,
    ),
    Detector("web_token", r"\b(eyJ[\w-]{8,1000}\.[\w-]{8,}\.[\w-]{8,})", shortest=30),
    Detector("bearer", r"(?i:bearer) +([\w+/.=-]+)", shortest=16),
    Detector("url_password", r"://[\w.%-]+:([^\s:@/]+)@", shortest=12),
    Detector("random", r"([A-Za-z0-9+/]{32,}=?=?)", shortest=32),
    Detector(
        "reused", r"\b((?:[A-Za-z]+[0-9]|[0-9]+[A-Za-z])[A-Za-z0-9]*)", shortest=12
    ),
)


def _is_likely_live(kind: str, value: str) -> bool:
    """Return whether a value looks randomly generated rather than hand-typed or a dummy."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    # A "random" match has no keyword or prefix as evidence, so it gets stricter checks.
    char_classes = (
        ("[0-9]", "[a-z]", "[A-Z]") if kind == "random" else ("[0-9]|^AKIA", "[A-Za-z]")
    )
    return (
        len(value) >= _RANDOM_LENGTH
        and entropy >= _RANDOM_BITS + 1.5 * (kind == "random")
        and all(re.search(char_class, value) for char_class in char_classes)
        and not _DUMMY_VALUE_PATTERN.search(value)
    )


def _scan_text(
    text: str, detector_ids: Iterable[int]
) -> Iterator[tuple[int, re.Match]]:
    """Yield (detector index, match), skipping uncertain matches that overlap an earlier one."""
    covered = bytearray(len(text))
    for detector_id in detector_ids:
        detector = DETECTORS[detector_id]
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start >= detector.shortest and (
                detector.certain or 1 not in covered[start:end]
            ):
                covered[start:end] = b"\1" * (end - start)
                yield detector_id, match


def _extract_candidates(chunk: pa.RecordBatch) -> Columns:
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)
    matched = chunk.filter(pc.match_substring_regex(chunk["text"], combined_pattern))
    # Prefilter with Arrow, which tests for a match far faster than Python can locate it.
    has_match = np.array(
        [pc.match_substring_regex(matched["text"], d.pattern) for d in DETECTORS]
    )
    row_indices, candidates = [], []
    for row, text in enumerate(matched["text"].to_pylist()):
        for detector_id, match in _scan_text(
            text, np.flatnonzero(has_match[:, row]).tolist()
        ):
            value, (start, end) = match[1], match.span(1)
            digest = hashlib.sha256(value.encode()).hexdigest()
            looks_live = _is_likely_live(DETECTORS[detector_id].kind, value)
            row_indices.append(row)
            candidates.append(
                (start, detector_id, end, match.start(), digest, looks_live)
            )
    row_indices = pa.array(row_indices, pa.int32())
    metadata = {
        name: matched[name].take(row_indices) for name in ("key", "owner", "repository")
    }
    return {**metadata, "found": candidates}


def _compute_findings(
    docs: DataFrame, owner: str, repository: str, example_owners: int
) -> DataFrame:
    """Return a materialised (key, secrets) table of the documents that contain secrets."""
    keyed_docs = docs.select(
        row_key(),
        col(owner).cast("string").alias("owner"),
        col(repository).cast("string").alias("repository"),
        "text",
    )
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(col("looks_live"), "live")
        .otherwise("weak")
    )
    kind = get(lit([d.kind for d in DETECTORS]), "detector")
    is_certain = get(lit([d.certain for d in DETECTORS]), "detector")
    sort_cols = "start", "detector", "end", "match_start"
    secret = struct(
        *sort_cols, "kind", "value_sha256", "owners", "repositories", "verdict"
    )
    min_detector = F.min("surest").alias("surest")
    is_live = (col("verdict") == "live") & (col("surest") < len(DETECTORS) - 1)
    sorted_secrets = sort_array(collect_set(secret))
    with temporary_tables(docs.sparkSession) as keep:
        candidates = store(
            map_text_chunks(
                keyed_docs,
                _extract_candidates,
                "key struct<doc_id: bigint, digest: bigint>, owner string, repository string, "
                "found struct<start: int, detector: int, end: int, match_start: int, "
                "value_sha256: string, looks_live: boolean>",
            ).select("key", "owner", "repository", "found.*")
        )
        # Each step partially aggregates before its shuffle, so common values do not cause skew.
        ownership_counts = store(
            candidates.groupBy("value_sha256", "owner", "repository")
            .agg(F.min("detector").alias("surest"))
            .groupBy("value_sha256", "owner")
            .agg(F.count("*").alias("held"), min_detector)
            .groupBy("value_sha256")
            .agg(
                F.count("*").alias("owners"),
                F.sum("held").alias("repositories"),
                min_detector,
            )
        )
        return keep(
            candidates.join(ownership_counts, "value_sha256")
            .withColumns({"verdict": verdict, "kind": kind})
            .where(is_certain | is_live)
            .groupBy("key")
            .agg(
                transform(sorted_secrets, lambda x: x.dropFields("detector")).alias(
                    "secrets"
                )
            )
        )


def _join_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    hinted_findings = broadcast_if_small(
        findings, ROW_BYTES * (1 + 2 * size("secrets"))
    )
    return join_by_key(docs, hinted_findings.withColumnRenamed("secrets", name), "left")


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = MIN_EXAMPLE_OWNERS,
) -> DataFrame:
    """Add a ``secrets`` array to each document, sorted by start offset and then detector order.

    Each entry has the ``start`` and ``end`` of its value in code points, its ``kind`` and
    ``value_sha256``, the number of ``owners`` and ``repositories`` with that value across the
    corpus, and a ``verdict``: example, live, or weak (rare, but does not look generated).
    ``owner`` and ``repository`` are column names; null counts as a distinct value in either.
    ``match_start`` is the offset of the full match, including any prefix such as ``token=``.
    Null or empty text has no secrets, and duplicate rows do not inflate the counts.
    """
    joined = _join_findings(
        docs, _compute_findings(docs, owner, repository, example_owners), "secrets"
    )
    return joined.withColumn("secrets", coalesce("secrets", array()))


def _redact_texts(name: str, texts: pa.Array, secrets: pa.Array) -> Columns:
    redacted = [None] * len(texts)
    for row in np.flatnonzero(secrets.value_lengths().fill_null(0)):
        text, parts, cursor = texts[row].as_py(), [], 0
        for secret in secrets[row].as_py():
            if secret["start"] >= cursor:
                parts += text[cursor : secret["start"]], PLACEHOLDER
            cursor = max(cursor, secret["end"])
        redacted[row] = "".join([*parts, text[cursor:]])
    return {name: redacted}


def redact_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = MIN_EXAMPLE_OWNERS,
    keep_examples: bool = False,
) -> DataFrame:
    """Return all documents, replacing each value reported by ``find_secrets`` with a placeholder.

    Overlapping values share a placeholder. Null texts and texts without secrets are unchanged.
    """
    name = unused_column_name(docs)
    joined = _join_findings(
        docs, _compute_findings(docs, owner, repository, example_owners), name
    )
    to_redact = col(name)
    if keep_examples:
        to_redact = F.filter(to_redact, lambda secret: secret["verdict"] != "example")
    redacted = with_text_batch_columns(
        joined, partial(_redact_texts, name), f"{name} string", to_redact
    )
    return redacted.withColumn("text", coalesce(name, "text")).drop(name)
