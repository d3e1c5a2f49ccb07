"""Detect and remove benchmark passages in training documents using only built-in Spark functions.

The benchmark's word windows (n-grams) are hashed and broadcast. Every document window is joined
against the hashes, and candidates are verified by comparing words. Only matches are shuffled.
"""

import math
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    join_by_key,
    row_key,
    unused_column_name,
    store,
)
from shoptrail.settings import IntSetting

WINDOW_WORDS = 13

# A document is contaminated if at least this percentage of its words is in benchmark windows.
CONTAMINATED_PERCENT = 5

# Benchmark windows exceeding this total size are split into parts that are broadcast separately.
BENCHMARK_PART_BYTES = IntSetting("spark.shoptrail.benchmarkPartBytes", 256 * 2**20)

# Every non-alphanumeric ASCII character is a word separator. Java's regex engine matches an
# enumerated character class several times faster than one built from ranges.
_SEPARATOR_CHARS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_ESCAPED_SEPARATORS = "".join(
    rf"\x{ord(character):02X}" for character in _SEPARATOR_CHARS
)
_WORD_PATTERN = f"[^{_ESCAPED_SEPARATORS}]+"


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _normalised_words() -> Column:
    normalised = translate(
        _text_or_empty(),
        string.ascii_uppercase + _SEPARATOR_CHARS,
        string.ascii_lowercase + " " * len(_SEPARATOR_CHARS),
    )
    return array_remove(split(normalised, " "), "").alias("words")


def _starts(length: Column | int) -> Column:
    """Explode into one row per zero-based position where a window of this length fits."""
    last_start = size("words") - length
    return explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("start")


def _prefix_hash(words_col: str, start: Column, length: int) -> Column:
    """Hash the first ``length`` words of the window at ``start``."""
    return xxhash64(*(get(words_col, start + i) for i in range(length))).alias(
        "opening"
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct (item_id, window) rows. A non-empty item that is too short is one window."""
    length = least(size("words"), lit(window_words))
    return (
        benchmark.select("item_id", _normalised_words())
        .select("item_id", "words", _starts(greatest(length, lit(1))))
        .select("item_id", F.slice("words", col("start") + 1, length).alias("window"))
        .distinct()
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, min_length: int
) -> DataFrame:
    """Return (key, n_words, item_id, start, length) per match of a broadcastable set of windows.

    Each position is probed once, using the hash of its first ``min_length`` words. Full windows
    are compared only on a prefix match, and only at the lengths that occur with that prefix.
    """
    lengths_by_prefix = windows.select(
        _prefix_hash("window", lit(0), min_length), size("window").alias("length")
    ).distinct()
    candidate_window = F.slice("words", col("start") + 1, col("length"))
    return (
        docs.select(row_key(), _normalised_words())
        .select("key", "words", _starts(min_length))
        .select("*", _prefix_hash("words", col("start"), min_length))
        .join(broadcast(lengths_by_prefix), "opening")
        .withColumns(
            {"window": candidate_window, "n_words": size("words").cast("bigint")}
        )
        .join(broadcast(windows), "window")
        .select("key", "n_words", "item_id", "start", "length")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent (start, end) spans and sort the result."""

    def to_positions(span: Column) -> Column:
        return sequence(span["start"], span["end"] - 1)

    def shift(values: Column, offset: int) -> Column:
        return transform(values, lambda value: value + offset)

    def to_spans(positions: Column) -> Column:
        starts = sort_array(array_except(positions, shift(positions, 1)))
        ends = sort_array(array_except(shift(positions, 1), positions))
        return zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    return _evaluate_once(
        array_distinct(flatten(transform(spans, to_positions))), to_spans
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _compute_document_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, threshold_percent: int
) -> DataFrame:
    """Materialize (key, spans, n_hit, item_ids, contaminated) for each document with a match."""
    windows = store(build_benchmark_windows(benchmark, window_words))
    window_bytes = (
        ROW_BYTES + 16 * size("window") + octet_length(array_join("window", ""))
    )
    total_bytes, min_length = windows.agg(
        F.sum(window_bytes), F.min(size("window"))
    ).first()
    num_parts = math.ceil(
        (total_bytes or 1) / BENCHMARK_PART_BYTES.read(docs.sparkSession)
    )
    part_matches = [
        _find_window_matches(
            docs,
            windows.where(pmod(F.hash("window"), num_parts) == part),
            min_length or 1,
        )
        for part in range(num_parts)
    ]
    # Materialize each part's matches sequentially so only one part is in memory at a time.
    matches = reduce(
        DataFrame.union, part_matches if num_parts == 1 else map(store, part_matches)
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return store(
        matches.groupBy("key", "n_words")
        .agg(
            _merge_spans(collect_set(span)).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated", 100 * col("n_hit") >= threshold_percent * col("n_words")
        )
        .drop("n_words")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
    ``spans`` holds the half-open ranges of word positions covered by benchmark windows, ``n_hit``
    counts the covered words out of ``n_words``, and ``item_ids`` lists the matching items. A
    document is ``contaminated`` if it has a match and at least ``threshold_percent`` is covered.

    Items without words never match. Items with a null ID count towards coverage but are omitted
    from ``item_ids``, and duplicate IDs are listed once.
    """
    hits = _compute_document_hits(docs, benchmark, window_words, threshold_percent)
    docs_with_counts = docs.withColumn(
        "n_words", regexp_count(_text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    )
    row_bytes = 2 * ROW_BYTES + 32 * (size("spans") + size("item_ids"))
    return join_by_key(
        docs_with_counts, broadcast_if_small(hits, row_bytes), "left"
    ).withColumns(
        {
            "spans": coalesce("spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "n_hit": coalesce("n_hit", lit(0)),
            "contaminated": coalesce("contaminated", lit(False)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, leaving the rest unchanged."""
    contaminated_keys = (
        _compute_document_hits(docs, benchmark, window_words, threshold_percent)
        .where("contaminated")
        .select("key")
    )
    return join_by_key(docs, broadcast_if_small(contaminated_keys), "left_anti")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping every document."""
    spans_col = unused_column_name(docs)
    hits = _compute_document_hits(docs, benchmark, window_words, 0).select(
        "key", col("spans").alias(spans_col)
    )
    spans = col(spans_col)

    def concat_unmatched(tokens: Column) -> Column:
        gap_starts = array_prepend(spans["end"], 0)
        gap_ends = array_append(spans["start"], size(tokens))
        gaps = zip_with(
            gap_starts, gap_ends, lambda a, b: F.slice(tokens, a + 1, b - a)
        )
        return array_join(flatten(gaps), "")

    leading_separators = regexp_extract("text", f"^[{_ESCAPED_SEPARATORS}]*", 0)
    tokens = regexp_extract_all(
        "text", lit(f"{_WORD_PATTERN}[{_ESCAPED_SEPARATORS}]*"), 0
    )
    cleaned_text = when(spans.isNull(), col("text")).otherwise(
        concat(leading_separators, _evaluate_once(tokens, concat_unmatched))
    )
    hinted_hits = broadcast_if_small(hits, ROW_BYTES + 32 * size(spans))
    return (
        join_by_key(docs, hinted_hits, "left")
        .withColumn("text", cleaned_text)
        .drop(spans_col)
    )
