"""Predefined corpus reports over a directory with documents, benchmark and labels tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from shoptrail.llm import segmentation
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.language_id import LanguageIdentifier
from shoptrail.llm.language_model import NgramModel
from shoptrail.llm.near_duplicates import find_near_duplicates
from shoptrail.llm.quality import MIN_BAND_HALF_WIDTH, evaluate_quality
from shoptrail.llm.repeated_passages import remove_repeated_passages
from shoptrail.llm.secret_scan import DETECTORS, find_secrets
from shoptrail.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.llm.words import WHITESPACE
from shoptrail.sources.tables import load

# Documents are hashed into this many folds. Fold 0 is held out from training for evaluation.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _select_training_rows(df: DataFrame, num_folds: int) -> DataFrame:
    """Return the training split. Rows with a null doc_id are neither trained on nor held out."""
    return df.where(_assign_fold(num_folds) != 0)


def _is_held_out(num_folds: int) -> Column:
    return _assign_fold(num_folds).eqNullSafe(0).alias("held_out")


_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^{WHITESPACE}]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(w) - 4, 1))]) AS shingle
    FROM split WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT origin, other FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = origin) AS n_shingles,
    min(reached.doc_id) AS component_id, origin = component_id AS kept
FROM reached GROUP BY origin
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    groups = find_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH split AS (
    SELECT doc_id, {_NORMALISED_WORDS_SQL} AS w FROM documents
), windows AS (
    SELECT item_id, least(len(w), 13) AS n, unnest([array_to_string(w[i:i + 12], ' ')
        FOR i IN generate_series(1, greatest(len(w) - 12, 1))]) AS passage
    FROM (SELECT item_id, {_NORMALISED_WORDS_SQL} AS w FROM benchmark) WHERE len(w) > 0
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(w) - n + 1)) AS start, unnest([
        array_to_string(w[i:i + n - 1], ' ') FOR i IN generate_series(1, len(w) - n + 1)
    ]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM split)
), hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(start, start + n)) AS position
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids, next-best segmentations and round-trip check result."""
    encoded = segmentation.encode(load(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", "n_pieces", "score", "round_trip", "piece_ids", "alternatives"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier fitted on the training split only."""
    docs = load(spark, data_dir, "documents")
    classified = LanguageIdentifier.fit(
        _select_training_rows(docs, CLASSIFIER_FOLDS)
    ).classify(docs)
    return classified.select(
        "doc_id", _is_held_out(CLASSIFIER_FOLDS), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts of likely live and common example secrets.

    For high-confidence (``certain``) detectors the span covers the full match, so an assignment's
    span starts at the variable name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if detector.certain
    ]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(kind.isin(high_confidence_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        formatted = concat_ws(":", kind, start, secret["end"])
        return struct(start, array_position(kinds, kind), formatted.alias("written"))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            sort_array(transform(secrets, to_sortable_span))["written"], ","
        )

    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in high_confidence_kinds),
        sha2(format_spans(filter_secrets("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "example")),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokeniser fertility and quality filter results."""
    return evaluate_quality(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        *MIN_BAND_HALF_WIDTH,
        array_join("outside", ",").alias("outside"),
    )


def training_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labelled documents, excluding the held-out fold."""
    labels = _select_training_rows(load(spark, data_dir, "labels"), CLASSIFIER_FOLDS)
    return learn_lexicon(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1 and its predicted label."""
    scored = score_toxicity(
        load(spark, data_dir, "documents"), training_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(CLASSIFIER_FOLDS), "score", predicted, "n_matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a trigram model."""
    docs = load(spark, data_dir, "documents")
    vocabulary = Vocabulary.of(_select_training_rows(docs, LANGUAGE_MODEL_FOLDS))
    encoded = vocabulary.encode(docs)
    model = NgramModel.fit(
        vocabulary, _select_training_rows(encoded, LANGUAGE_MODEL_FOLDS)
    )
    return model.score(encoded).select(
        "doc_id",
        _is_held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        lit(vocabulary.unigrams.total).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS position, unnest([
        array_to_string(w[i:i + 19], ' ') FOR i IN generate_series(1, len(w) - 19)
    ]) AS passage
    FROM (SELECT doc_id, regexp_extract_all(text, '[^{WHITESPACE}]+') AS w FROM documents)
), starts AS (
    SELECT *, passage IS NOT NULL
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS repeats
    FROM words
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS cut
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate passages and hash the remaining text."""
    whitespace_pattern = rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]"
    normalised_text = trim(regexp_replace("kept_text", whitespace_pattern, " "))
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
