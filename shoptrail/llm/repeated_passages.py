"""Exact passage deduplication across a corpus using super-k-mer partitioning.

The method comes from k-mer counting; see Deorowicz et al., "KMC 2" (2015). A window's minimiser
is its word n-gram with the lowest hash. Identical windows have the same minimiser, and adjacent
windows usually do too, so each run of such windows is shuffled to its bucket as a single string.
This shuffles about 3x the text size instead of 20x. Within a bucket, windows are sorted and
compared by their bytes, so window hash collisions cannot cause false matches.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, desc, struct, when

from shoptrail.llm import arrays
from shoptrail.llm.batches import (
    Columns,
    map_partitions,
    map_text_chunks,
    rebatch_by_key,
    with_text_batch_columns,
)
from shoptrail.llm.tables import join_by_key, row_key, store
from shoptrail.llm.words import WHITESPACE, Words
from shoptrail.settings import HOT_KEY_ROW_THRESHOLD, SHUFFLE_PARTITIONS
from shoptrail.sources.workspace import temporary_tables

# Size limit for the broadcast list of hot minimisers. Any minimiser past the limit accounts for
# less than one in four million runs and takes the regular path, so results remain exact.
MAX_HOT_MINIMISERS = 2**22

_WORD_AND_WHITESPACE_PATTERN = re.compile(f"[^{WHITESPACE}]+[{WHITESPACE}]*")
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowSettings:
    """Sliding window settings for passage deduplication.

    ``words`` is the minimum length of a duplicate passage. The other fields only affect
    performance. Buckets are processed in ``passes`` passes. Each pass scans the corpus and frees
    its shuffle files, so peak disk usage is about 3 / passes times the text size.
    """

    words: int = 20
    minimiser_words: int = 4
    passes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_words <= self.words or self.passes < 1:
            raise ValueError(
                "A minimiser must fit into a window, and there must be a pass"
            )

    def minimisers(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each window's minimiser, taking the leftmost on ties."""
        ngram_hashes = arrays.window_hashes(hashes, self.minimiser_words)
        min_keys = (ngram_hashes & ~_POSITION_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        ngrams_per_window = self.words - self.minimiser_words + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        positions = (min_keys[starts] & _POSITION_MASK).view(np.int64)
        return positions, ngram_hashes[positions].view(np.int64)


def _count_minimisers(windows: WindowSettings, chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    starts, _ = arrays.window_starts(words.counts, windows.words)
    positions, minimisers = windows.minimisers(words.hashes(), starts)
    values, counts = np.unique(
        minimisers[arrays.run_start_mask(positions)], return_counts=True
    )
    return {"minimiser": values, "runs": counts}


def _find_hot_minimisers(docs: DataFrame, windows: WindowSettings) -> pd.Index:
    """Find the minimisers that would cause partition skew, using exact corpus-wide run counts."""
    spark = docs.sparkSession
    partial_counts = map_text_chunks(
        docs.select("text"),
        partial(_count_minimisers, windows),
        "minimiser bigint, runs bigint",
    )
    # Minimisers that occur once only contribute to the total, so collapse them into one row.
    counts = store(
        partial_counts.groupBy("minimiser")
        .agg(F.sum("runs").alias("runs"))
        .groupBy(when(col("runs") > 1, col("minimiser")).alias("minimiser"))
        .agg(F.sum("runs").alias("runs"))
    )
    (total_runs,) = counts.agg(F.sum("runs")).first()
    threshold = min(
        HOT_KEY_ROW_THRESHOLD.read(spark),
        (total_runs or 0) // (2 * SHUFFLE_PARTITIONS.read(spark)),
    )
    hot_keys = counts.where(f"minimiser IS NOT NULL AND runs >= {threshold}")
    top_keys = hot_keys.orderBy(desc("runs"), "minimiser").limit(
        min(hot_keys.count(), MAX_HOT_MINIMISERS)
    )
    return pd.Index(top_keys.toArrow()["minimiser"].to_numpy())


def _extract_passages(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join the words in each half-open range with single spaces."""
    padded_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    data, offsets = arrays.get_binary_buffers(padded_words)
    text = data.tobytes()
    bounds = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True)
    return pa.array([text[start:end] for start, end in bounds], pa.large_binary())


def _pack_window_runs(
    windows: WindowSettings, hot: Broadcast, part: int, chunk: pa.RecordBatch
) -> Columns:
    """Pack the window runs for one pass and assign each to a bucket.

    To avoid skew, a window with a hot minimiser is emitted individually and bucketed by the hash of
    the full window. A run already seen in the chunk is a known duplicate, so its text is omitted.
    """
    chunk = chunk.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    chunk = chunk.filter(arrays.run_start_mask(chunk["digest"].to_numpy()))
    words = Words.of(chunk["text"])
    hashes = words.hashes()
    starts, windows_per_doc = arrays.window_starts(words.counts, windows.words)
    positions, buckets = windows.minimisers(hashes, starts)
    run_starts, run_lengths = arrays.find_runs(positions)
    is_hot = np.repeat(hot.value.get_indexer(buckets[run_starts]) >= 0, run_lengths)
    if is_hot.any():
        buckets[is_hot] = arrays.window_hashes(hashes, windows.words)[
            starts[is_hot]
        ].view(np.int64)
        run_starts, run_lengths = arrays.find_runs(
            np.where(is_hot, -1 - starts, positions)
        )
    in_pass = buckets[run_starts] % windows.passes == part
    run_starts = run_starts[in_pass]
    run_lengths = run_lengths[in_pass]
    doc_indices = arrays.parent_indices(windows_per_doc)[run_starts]
    buckets = buckets[run_starts]
    starts = starts[run_starts]
    ends = starts + run_lengths + windows.words - 1

    encoded = _extract_passages(words.strings, starts, ends).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_duplicate = ~arrays.run_start_mask(np.maximum.accumulate(codes))
    digests = chunk["digest"].to_numpy()[doc_indices]
    doc_offsets = arrays.lengths_to_offsets(words.counts)[doc_indices]
    return {
        "bucket": np.where(is_duplicate, digests + (starts - doc_offsets), buckets),
        "doc_id": chunk["doc_id"].take(doc_indices),
        "digest": digests,
        "start": starts - doc_offsets,
        "end": ends - doc_offsets,
        "packed": encoded.dictionary.take(pa.array(codes, mask=is_duplicate)),
    }


def _find_duplicate_windows(width: int, runs: pa.RecordBatch) -> Columns:
    """Return the spans of windows that duplicate an earlier window.

    Within each bucket, ``runs`` must be sorted in order of occurrence.
    """
    words = Words.of(runs["packed"].cast(pa.string()))
    starts, windows_per_run = arrays.window_starts(words.counts, width)
    run_indices = arrays.parent_indices(windows_per_run)
    digests = runs["digest"].to_numpy()[run_indices]
    positions = arrays.concat_ranges(runs["start"].to_numpy(), windows_per_run)

    passages = _extract_passages(words.strings, starts, starts + width)
    order = pc.sort_indices(passages).to_numpy().astype(np.int64)
    sorted_passages = passages.take(order)
    is_boundary = pc.not_equal(sorted_passages[1:], sorted_passages[:-1]).to_numpy(
        zero_copy_only=False
    )
    group_starts, group_sizes = arrays.find_runs(arrays.lengths_to_offsets(is_boundary))
    earliest = np.repeat(order[group_starts], group_sizes)
    # The same window in a duplicate row does not count as a later occurrence.
    is_duplicate = (digests[order] != digests[earliest]) | (
        positions[order] != positions[earliest]
    )

    duplicates = np.sort(order[is_duplicate])
    span_starts, span_lengths = arrays.find_runs(
        duplicates - np.arange(len(duplicates)), run_indices[duplicates]
    )
    first_windows = duplicates[span_starts]
    return {
        "doc_id": runs["doc_id"].take(run_indices[first_windows]),
        "digest": digests[first_windows],
        "start": positions[first_windows],
        "end": positions[first_windows] + span_lengths + width - 1,
    }


def _search_buckets(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "bucket"):
        known_duplicates = batch.filter(batch["packed"].is_null())
        yield dict(
            zip(known_duplicates.column_names, known_duplicates.columns, strict=True)
        )
        runs = batch.filter(batch["packed"].is_valid())
        # Windows within a run are distinct, so a bucket with a single run has no duplicates.
        _, bucket_sizes = arrays.find_runs(runs["bucket"].to_numpy())
        if (bucket_sizes > 1).any():
            yield _find_duplicate_windows(
                width, runs.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
            )


def _find_repeats_in_pass(
    docs: DataFrame, windows: WindowSettings, hot: Broadcast, part: int
) -> DataFrame:
    span_schema = "doc_id bigint, digest bigint, start int, end int"
    runs = map_text_chunks(
        docs.select(row_key(), "text").select("key.*", "text"),
        partial(_pack_window_runs, windows, hot, part),
        f"bucket bigint, {span_schema}, packed binary",
    )
    partitioned_runs = runs.repartition("bucket").sortWithinPartitions(
        "bucket", asc_nulls_last("doc_id"), "digest", "start"
    )
    return store(
        map_partitions(
            partitioned_runs, partial(_search_buckets, windows.words), span_schema
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    word_counts = Words.of(texts).counts
    offsets = arrays.lengths_to_offsets(word_counts)
    doc_indices = arrays.parent_indices(word_counts)
    doc_offsets = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        bound.to_numpy() + doc_offsets for bound in spans.flatten().flatten()
    )
    is_removed = arrays.coverage_mask(starts, ends, offsets[-1])
    n_removed = arrays.list_sums(is_removed, word_counts)

    run_starts, run_lengths = arrays.find_runs(is_removed, doc_indices)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    starts = run_starts - offsets[doc_indices[run_starts]]
    merged_spans = arrays.to_list_array(
        pa.StructArray.from_arrays([starts, starts + run_lengths], ["start", "end"]),
        np.bincount(doc_indices[run_starts], minlength=len(texts)),
    )

    cleaned_texts = texts.to_pylist()
    for row in np.flatnonzero(n_removed):
        keep_mask = (~is_removed[offsets[row] : offsets[row + 1]]).tolist()
        cleaned_texts[row] = "".join(
            compress(
                _WORD_AND_WHITESPACE_PATTERN.findall(cleaned_texts[row]), keep_mask
            )
        )
    return {
        "n_words": word_counts,
        "n_removed": n_removed,
        "spans": merged_spans,
        "kept_text": cleaned_texts,
    }


def remove_repeated_passages(
    docs: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Deduplicate passages by removing the words of every window that occurred earlier.

    Occurrences are ordered by doc_id, then by start position. Words are split on whitespace and
    compared without normalisation, against the original texts. Adds the columns ``n_words``,
    ``n_removed``, ``spans`` (half-open ranges of removed word positions) and ``kept_text`` (the
    remaining words with their original trailing whitespace).

    Null ids sort last, and a hash of the text breaks ties between documents with the same id.
    Duplicate rows count as one document, so they are not deduplicated against each other.
    """
    spark = docs.sparkSession
    with temporary_tables(spark) as persist:
        hot = spark.sparkContext.broadcast(_find_hot_minimisers(docs, windows))
        pass_results = [
            _find_repeats_in_pass(docs, windows, hot, part)
            for part in range(windows.passes)
        ]
        duplicate_spans = persist(
            reduce(DataFrame.union, pass_results)
            .groupBy("doc_id", "digest")
            .agg(collect_set(struct("start", "end")).alias("spans"))
            .select(struct("doc_id", "digest").alias("key"), "spans")
        )
    return with_text_batch_columns(
        join_by_key(docs, duplicate_spans, "left"),
        _remove_spans,
        "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, "
        "kept_text string",
        col("spans"),
    )
