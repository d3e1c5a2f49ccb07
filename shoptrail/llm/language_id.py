"""Language identification using string kernels and kernel ridge regression.

The kernel of two texts is the number of character n-grams, up to a maximum length, present in
both, normalised so that self-similarity is 1; see Ionescu, Popescu and Cahill, "Can characters
reveal your native language?" (2014). The Nystrom approximation compares each text with only a
small set of landmark texts. A one-vs-rest ridge regression is fitted on those kernel values.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    pmod,
    row_number,
    xxhash64,
)

from shoptrail.llm import arrays
from shoptrail.llm.batches import (
    Columns,
    map_partitions,
    map_text_chunks,
    iter_text_chunks,
    sanitized_text,
    with_text_batch_columns,
)
from shoptrail.llm.tables import store
from shoptrail.llm.words import pad_with_spaces, to_code_points
from shoptrail.sources.tables import create_local_table
from shoptrail.sources.workspace import temporary_tables

UNDETERMINED = "und"

# Hashing n-grams to a fixed number of bits bounds the model size for any alphabet or input.
_FEATURE_BITS = 20

# Limits the size of the presence matrix (one row per text, one column per distinct n-gram).
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters. ``max_training_texts`` and ``landmarks`` are split evenly by language."""

    longest_ngram: int = 4
    landmarks: int = 256
    ridge: float = 0.01
    max_training_texts: int = 20_000


@cache
def _get_letter_table() -> np.ndarray:
    """Return a code point lookup table: letters and marks to lowercase, the rest to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for code_point, character in enumerate(map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[code_point] = ord(character.lower()[0])
    return table


class Spectra(NamedTuple):
    """Hashed n-gram features of a batch of texts, with a binary text-by-feature matrix."""

    features: np.ndarray
    presence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, longest: int) -> "Spectra":
        """Extract character n-grams from lowercased letters, with one space around each word."""
        code_points, lengths = to_code_points(pad_with_spaces(texts))
        code_points = _get_letter_table()[code_points]
        keep_mask = (code_points != ord(" ")) | arrays.run_start_mask(code_points)
        keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
        code_points = code_points[keep_mask]
        lengths = arrays.list_sums(keep_mask, lengths)

        ends = np.cumsum(lengths)
        ngrams = np.empty((longest, len(code_points)), np.int64)
        hashes = np.uint64(0)
        for offset in range(longest):
            hashes = (hashes + np.roll(code_points, -offset)) * arrays.GOLDEN_GAMMA
            ngrams[offset] = hashes >> (64 - _FEATURE_BITS)
            # Replace n-grams that cross a text boundary with the unigram at the same position.
            tail_lengths = np.minimum(lengths, offset)
            tail_indices = arrays.concat_ranges(ends - tail_lengths, tail_lengths)
            ngrams[offset, tail_indices] = ngrams[0, tail_indices]

        is_present = np.zeros(2**_FEATURE_BITS, bool)
        is_present[ngrams] = True
        features = np.flatnonzero(is_present)
        columns = np.empty(len(is_present), np.int32)
        columns[features] = np.arange(len(features))
        presence = np.zeros(len(texts) * len(features), np.uint8)
        presence[columns[ngrams] + arrays.parent_indices(lengths) * len(features)] = 1
        return cls(features, presence.reshape(len(texts), -1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the L2-normalised presence vectors by ``weights`` (one row per feature)."""
        augmented = np.column_stack([weights, np.ones(len(weights), weights.dtype)])
        products = (self.presence.astype(weights.dtype) @ augmented).astype(np.float64)
        return products[:, :-1] / np.sqrt(products[:, -1:])


class Landmarks(NamedTuple):
    """A bit-packed feature-by-landmark matrix, and the feature count of each landmark."""

    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, features: list[np.ndarray]) -> "Landmarks":
        """Build the matrix from one array of feature ids per landmark."""
        bits = np.zeros((2**_FEATURE_BITS, (len(features) + 7) // 8), np.uint8)
        for landmark, feature_ids in enumerate(features):
            bits[feature_ids, landmark // 8] |= 128 >> landmark % 8
        return cls(bits, np.array([len(feature_ids) for feature_ids in features]))

    def holding(self, features: np.ndarray) -> np.ndarray:
        """Return one binary row per feature, indicating which landmarks contain it."""
        return np.unpackbits(self.bits[features], axis=1, count=len(self.sizes))

    def kernels(self, spectra: Spectra) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            spectra.times(self.holding(spectra.features).astype(np.float32))
            / self.sizes**0.5
        )


def _sample_training_texts(
    labelled_df: DataFrame, settings: KernelSettings
) -> tuple[list[str], DataFrame]:
    """Return the languages and a materialised, deduplicated (label, rank, text) sample of each."""
    text_hash = xxhash64("text")
    valid_df = labelled_df.select(col("lang").cast("string"), sanitized_text()).where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = valid_df.groupBy("lang").agg(approx_count_distinct(text_hash))
    counts = counts.orderBy("lang").head(settings.landmarks + 1)
    if len(counts) > min(settings.landmarks, settings.max_training_texts):
        raise ValueError("There are more languages than landmarks or training texts")
    quota = settings.max_training_texts // max(len(counts), 1)
    # Downsample by hash first so that only about ``quota`` texts per language are shuffled.
    fractions_df = create_local_table(
        labelled_df.sparkSession,
        [
            (lang, label, (1.1 * quota + 50) / count)
            for label, (lang, count) in enumerate(counts)
        ],
        "lang string, label int, share double",
    )
    sample_df = (
        valid_df.join(broadcast(fractions_df), "lang")
        .where(pmod(text_hash, 2**53) < col("share") * 2**53)
        .select("label", "text")
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy(text_hash))
        )
        .where(col("rank") <= quota)
    )
    return [lang for lang, _ in counts], store(sample_df.repartition("rank"))


def _extract_features(longest: int, chunk: pa.RecordBatch) -> Columns:
    spectra = Spectra.of(chunk["text"], longest)
    text_features = [spectra.features[row.view(bool)] for row in spectra.presence]
    return {"label": chunk["label"], "rank": chunk["rank"], "features": text_features}


def _accumulate_normal_equations(
    landmarks: Broadcast,
    longest: int,
    languages: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield one partition's partial sums of [K'K | K'Y], where Y is the one-hot label matrix."""
    num_landmarks = len(landmarks.value.sizes)
    sums = np.zeros((num_landmarks, num_landmarks + languages))
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        kernels = landmarks.value.kernels(Spectra.of(chunk["text"], longest))
        sums += kernels.T @ np.hstack(
            [kernels, np.eye(languages)[chunk["label"].to_numpy()]]
        )
    cells = np.flatnonzero(sums)
    yield {"cell": cells, "value": sums.ravel()[cells]}


def _classify(model: Broadcast, texts: pa.Array) -> Columns:
    identifier = model.value
    spectra = Spectra.of(texts, identifier.longest_ngram)
    scores = spectra.times(identifier.weights[identifier.rows[spectra.features]])
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
    predictions = np.array(identifier.languages, object)[scores.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": np.where(has_letter, scores.max(axis=1).clip(0, 1).round(6), 0),
    }


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    Because the kernel is an inner product, the landmarks and their coefficients are precomputed
    into ``weights``, which has one row per feature (indexed through ``rows``) and one column per
    language. Scoring a batch of texts then takes a single matrix multiplication.
    """

    languages: list[str]
    longest_ngram: int
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: KernelSettings = KernelSettings()
    ) -> "LanguageIdentifier":
        """Train on a bounded sample of (text, lang) rows, selected by text hash.

        Rows with a null language or no letters are dropped, and duplicates count once. If no rows
        remain, the classifier predicts 'und' for every text.
        """
        spark = labelled_df.sparkSession
        longest = settings.longest_ngram
        with temporary_tables(spark):
            languages, sample_df = _sample_training_texts(labelled_df, settings)
            if not languages:
                zero_rows = np.zeros(2**_FEATURE_BITS, np.int32)
                return cls([UNDETERMINED], longest, zero_rows, np.zeros((1, 1)))
            selected = map_text_chunks(
                sample_df.where(col("rank") <= settings.landmarks // len(languages)),
                partial(_extract_features, longest),
                "label int, rank int, features array<int>",
                _CHUNK_BYTES,
            )
            selected = selected.toArrow().sort_by(
                [("label", "ascending"), ("rank", "ascending")]
            )
            features = [
                feature_ids.values.to_numpy() for feature_ids in selected["features"]
            ]
            landmarks = Landmarks.of(features)
            broadcast_landmarks = spark.sparkContext.broadcast(landmarks)
            partial_sums_df = map_partitions(
                sample_df,
                partial(
                    _accumulate_normal_equations,
                    broadcast_landmarks,
                    longest,
                    len(languages),
                ),
                "cell int, value double",
            )
            cells, values = (
                partial_sums_df.groupBy("cell").sum("value").toArrow().columns
            )
            broadcast_landmarks.destroy()

        count = len(features)
        norms = np.sqrt(landmarks.sizes)
        sums = np.bincount(cells, values, count * (count + len(languages))).reshape(
            count, -1
        )
        overlaps = np.array([landmarks.holding(ids).sum(axis=0) for ids in features])
        system = sums[:, :count] + settings.ridge * overlaps / np.outer(norms, norms)
        coefficients = np.linalg.lstsq(system, sums[:, count:])[0]

        is_known = landmarks.bits.any(axis=1)
        rows = (np.cumsum(is_known) * is_known).astype(np.int32)
        weights = np.zeros((rows.max() + 1, len(languages)))
        for feature_ids, coefficient in zip(
            features, coefficients / norms[:, None], strict=True
        ):
            weights[rows[feature_ids]] += coefficient
        return cls(languages, longest, rows, weights)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's output clipped to [0, 1].

        Only the text column is read. A text that is null or has no letters gets 'und' with a
        score of 0. Ties resolve to the language that sorts first.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_batch_columns(
            docs,
            partial(_classify, model),
            "lang_pred string, score double",
            chunk_bytes=_CHUNK_BYTES,
        )
