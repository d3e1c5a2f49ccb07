"""Document quality filtering based on metrics from public tokenisers.

Natural prose has a typical number of characters per token, little byte fallback and high token
entropy. Typical values vary by language, so each language gets its own tolerance bands around
its medians over the whole corpus. Texts with a missing or rare language use their script's bands.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    percentile,
    rint,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from shoptrail.llm.batches import Columns, map_text_chunks
from shoptrail.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    join_by_key,
    row_key,
    store,
)
from shoptrail.llm.text_measures import Tokenisers
from shoptrail.llm.vocabulary_files import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_vocabulary,
)

# Metrics checked against tolerance bands, each with its minimum half-width around the median.
MIN_BAND_HALF_WIDTH = {
    "chars_per_token": 0.2,
    "chars_per_byte_token": 0.2,
    "byte_fallback_share": 0.1,
    "token_entropy": 0.04,
}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the tolerance bands.

    A band extends ``deviations`` robust standard deviations from the median. It is widened for
    texts with fewer than ``steady_words`` words, whose metrics have higher variance. A language or
    script only gets bands if at least ``min_documents`` of its documents pass the base rules.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    deviations: float = 4.5
    steady_words: int = 200
    min_documents: int = 20


def compute_text_metrics(
    docs: DataFrame, piece_model: str | None = None, byte_ranks: str | None = None
) -> DataFrame:
    """Compute and materialise each document's key, language, counts and tokeniser fertility."""
    tokenisers = docs.sparkSession.sparkContext.broadcast(
        Tokenisers(
            read_vocabulary(piece_model, SENTENCEPIECE_FILE),
            read_vocabulary(byte_ranks, BYTE_BPE_FILE),
        )
    )

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> Columns:
        metrics = tokenisers.value.measure(chunk["text"])
        return {"key": chunk["key"], "lang": chunk["lang"], **metrics}

    lang = col("lang") if "lang" in docs.columns else lit(None)
    return store(
        map_text_chunks(
            docs.select(row_key(), lang.cast("string").alias("lang"), "text"),
            compute_chunk_metrics,
            "key struct<doc_id: bigint, digest: bigint>, lang string, script string, "
            "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, n_tokens bigint, "
            + ", ".join(f"{metric} double" for metric in MIN_BAND_HALF_WIDTH),
            _CHUNK_BYTES,
        )
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < rules.min_words) | is_repetitive


def fit_bands(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit and materialise ``bands`` per (script, lang). Null-lang rows cover the whole script.

    Exact quartiles are computed on metrics rounded to three decimals, to bound memory per group.
    """

    def build_band(metric: str) -> Column:
        quartiles = percentile(rint(col(metric) * 1000) / 1000, [0.25, 0.5, 0.75])
        half_width = rules.deviations * (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        half_width = greatest(half_width, lit(MIN_BAND_HALF_WIDTH[metric]))
        return struct(quartiles[1].alias("median"), half_width.alias("reach")).alias(
            metric
        )

    lang_with_rollup = explode(array_distinct(array("lang", lit(None))))
    return store(
        metrics.where(~_fails_base_rules(rules) & col("script").isNotNull())
        .withColumn("lang", lang_with_rollup)
        .groupBy("script", "lang")
        .agg(
            count("*").alias("documents"),
            struct(*map(build_band, MIN_BAND_HALF_WIDTH)).alias("bands"),
        )
        .where(col("documents") >= rules.min_documents)
    )


def _apply_quality_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    key_bytes = octet_length(concat_ws("", "script", "lang"))
    bands = broadcast_if_small(fit_bands(metrics, rules), 3 * ROW_BYTES + key_bytes)
    language_bands = bands.selectExpr("script", "lang", "bands AS of_language")
    script_bands = bands.where("lang IS NULL").selectExpr(
        "script", "bands AS of_script"
    )
    width_scale = sqrt(greatest(try_divide(lit(rules.steady_words), "n_words"), lit(1)))

    def flag_outlier(metric: str) -> Column:
        band = coalesce("of_language", "of_script")[metric]
        return when(
            F.abs(col(metric) - band["median"]) > width_scale * band["reach"], metric
        )

    no_letters = when(isnull("script"), "no_letters")
    return (
        metrics.join(language_bands, ["script", "lang"], "left")
        .join(script_bands, "script", "left")
        .withColumn("base_failed", _fails_base_rules(rules))
        .withColumn(
            "outside",
            array_compact(array(no_letters, *map(flag_outlier, MIN_BAND_HALF_WIDTH))),
        )
        .withColumn("kept", ~col("base_failed") & (size("outside") == 0))
        .drop("of_language", "of_script")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    piece_model: str | None = None,
    byte_ranks: str | None = None,
) -> DataFrame:
    """Return each document's doc_id, quality metrics and filter results.

    ``base_failed`` is true if the document is too short or too many of its words are in repeated
    8-grams. ``outside`` lists the metrics outside their bands, and no_letters if the text has no
    letters. ``kept`` is true if both checks pass. Band limits are inclusive.

    Null or empty texts have zero words and null ratios. The ``lang`` column is optional. Texts
    whose script is too rare to have bands are checked against the base rules only.
    """
    evaluated = _apply_quality_rules(
        compute_text_metrics(docs, piece_model, byte_ranks), rules
    )
    return evaluated.select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    piece_model: str | None = None,
    byte_ranks: str | None = None,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, unchanged.

    Duplicate rows are kept or dropped together.
    """
    evaluated = _apply_quality_rules(
        compute_text_metrics(docs, piece_model, byte_ranks), rules
    )
    rejected_keys = store(evaluated.where("NOT kept").select("key").distinct())
    return join_by_key(docs, broadcast_if_small(rejected_keys), "left_anti")
