"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A text's density is its total match weight per word. The lexicon can be supplied directly, or
learned from labelled documents along with its exception phrases and threshold.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, lit, log, when, xxhash64

from shoptrail.llm import arrays
from shoptrail.llm.batches import Columns, map_text_chunks, with_text_batch_columns
from shoptrail.llm.folding import fold_texts
from shoptrail.llm.tables import unused_column_name, store
from shoptrail.llm.words import Words
from shoptrail.sources.workspace import temporary_tables

# Added to every text's word count to limit the impact of a single match in a short text.
_PADDING_WORDS = 25

# Sentinel weight for exceptions, which sorts them before entries at the same start position.
_EXCEPTION_WEIGHT = math.inf

_COUNTS = "term string, toxic bigint, clean bigint"


class Match(NamedTuple):
    """A lexicon match in normalized text, spanning its leading space through its last letter."""

    start: int
    end: int
    entry: str
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus exception phrases that suppress matches inside them.

    An entry ending in * is a prefix match. ``threshold`` is the density that maps to a score
    of 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.01

    def __post_init__(self) -> None:
        if not min(self.threshold, *self.weights.values(), 1) > 0:
            raise ValueError("Weights and the threshold must be positive")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = [
            *self.weights.items(),
            *((phrase, _EXCEPTION_WEIGHT) for phrase in self.exceptions),
        ]
        patterns = fold_texts(pa.array([entry for entry, _ in entries], pa.string()))
        automaton = ahocorasick.Automaton()
        for (entry, weight), pattern in zip(entries, patterns, strict=True):
            if stripped := pattern.rstrip():
                pattern = stripped if entry.endswith("*") else pattern
                automaton.add_word(
                    pattern, (len(pattern), len(stripped), entry, weight)
                )
        automaton.make_automaton()
        return automaton

    def occurrences(self, folded_text: str) -> Iterator[Match]:
        """Yield every entry and exception found in a normalized text, including overlaps."""
        if len(self._automaton):
            for last_index, (
                length,
                stripped_length,
                entry,
                weight,
            ) in self._automaton.iter(folded_text):
                start = last_index + 1 - length
                yield Match(start, start + stripped_length, entry, weight)

    def matches(self, folded_text: str) -> Iterator[Match]:
        """Yield the highest-weight match starting at each word, unless an exception covers it."""
        exception_end = last_start = -1
        for match in sorted(
            self.occurrences(folded_text), key=lambda m: (m.start, -m.weight)
        ):
            if match.weight == _EXCEPTION_WEIGHT:
                exception_end = max(exception_end, match.end)
            elif match.start > last_start and match.end > exception_end:
                last_start = match.start
                yield match


@dataclass(frozen=True)
class LexiconSettings:
    """Hyperparameters for learning a lexicon.

    Training uses at most ``max_documents`` documents per class. A word, or a stem with a length
    in ``stem_lengths``, is selected if it is at least ``min_ratio`` times as frequent in toxic
    documents and has a log-likelihood ratio of at least ``min_evidence``. The lexicon is
    broadcast, so it is capped at the ``max_entries`` terms with the highest log-likelihood ratio.

    Near-duplicates of one toxic document make all of its rare words look toxic. An entry is
    therefore kept only if it reaches ``min_share`` of the top entry weight in some toxic document.
    """

    max_documents: int = 20_000
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    min_ratio: float = 8
    min_evidence: float = 10
    min_share: float = 0.7
    min_exception_documents: int = 3
    max_entries: int = 50_000


def _score_texts(lexicon: Broadcast, texts: pa.Array) -> Columns:
    folded_texts = fold_texts(texts)
    match_weights = [
        [match.weight for match in lexicon.value.matches(text)] for text in folded_texts
    ]
    word_counts = np.array([text.count(" ") - 1 for text in folded_texts])
    density = np.array([sum(weights) for weights in match_weights]) / (
        word_counts + _PADDING_WORDS
    )
    return {
        "n_matches": [len(weights) for weights in match_weights],
        "density": density,
        "score": density / (density + lexicon.value.threshold),
    }


def _broadcast_lexicon(docs: DataFrame, lexicon: Lexicon) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(replace(lexicon))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_matches``, ``density`` and a ``score`` from 0 to 1, where 0.5 or more is toxic.

    Only the text column is read. Texts with no matches, including null and empty ones, score 0.
    """
    score_fn = partial(_score_texts, _broadcast_lexicon(docs, lexicon))
    return with_text_batch_columns(
        docs, score_fn, "n_matches bigint, density double, score double"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the documents that score below 0.5, with their columns unchanged."""
    score_col = unused_column_name(docs)
    lexicon_bc = _broadcast_lexicon(docs, lexicon)
    scored = with_text_batch_columns(
        docs,
        lambda texts: {score_col: _score_texts(lexicon_bc, texts)["score"]},
        f"{score_col} double",
    )
    return scored.where(col(score_col) < 0.5).drop(score_col)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Hash-sample up to ``max_per_class`` ids per class and materialize distinct (toxic, text)."""
    doc_labels = store(
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    toxic, clean = (
        doc_labels.where(condition).orderBy(xxhash64("doc_id")).limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    return store(labelled.select("toxic", "text").distinct())


def _count_terms(stem_lengths: Sequence[int], chunk: pa.RecordBatch) -> Columns:
    """Compute the document frequency of each word and stem in toxic and clean texts."""
    words = Words.of(pa.array(fold_texts(chunk["text"])))
    unique_words, word_codes = words.distinct()
    text_indices = arrays.parent_indices(words.counts)
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(unique_words), length),
            pc.utf8_replace_slice(unique_words, length, 2**31 - 1, "*"),
            "",
        )
        for length in stem_lengths
    ]
    terms = pa.concat_arrays([unique_words, *stems]).dictionary_encode()
    term_codes = terms.indices.to_numpy().reshape(len(stems) + 1, len(unique_words))
    pairs = np.sort((text_indices << 32 | term_codes[:, word_codes]).ravel())
    pairs = pairs[arrays.run_start_mask(pairs)]
    bins = 2 * (pairs & 0xFFFFFFFF) + is_toxic[pairs >> 32]
    clean, toxic = (
        np.bincount(bins, minlength=2 * len(terms.dictionary)).reshape(-1, 2).T
    )
    return {"term": terms.dictionary, "toxic": toxic, "clean": clean}


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    return counts.where("term <> ''").groupBy("term").agg(*sums)


def _learn_weights(examples: DataFrame, settings: LexiconSettings) -> dict[str, float]:
    """Select terms that indicate toxicity, weighted by their log toxic-to-clean frequency ratio."""
    count_fn = partial(_count_terms, settings.stem_lengths)
    counts = store(_sum_term_counts(map_text_chunks(examples, count_fn, _COUNTS)))
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return {}
    toxic, clean = col("toxic"), col("clean")
    ratio = (toxic + 0.5) / (clean + 0.5) * total_clean / total_toxic
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (pooled_rate * total))).otherwise(
            0
        )
        for observed, total in ((toxic, total_toxic), (clean, total_clean))
    )
    selected_terms = (
        counts.where(
            (ratio >= settings.min_ratio)
            & (log_likelihood_ratio >= settings.min_evidence)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(settings.max_entries)
    )
    return dict(selected_terms.select("term", log(ratio)).collect())


def _find_dominant_entries(
    lexicon: Broadcast, min_share: float, chunk: pa.RecordBatch
) -> Columns:
    dominant_entries = set()
    for text in fold_texts(chunk["text"]):
        weights = {
            match.entry: match.weight for match in lexicon.value.occurrences(text)
        }
        min_weight = min_share * max(weights.values(), default=0)
        dominant_entries.update(
            entry for entry, weight in weights.items() if weight >= min_weight
        )
    return {"entry": list(dominant_entries)}


def _prune_dominated_entries(
    examples: DataFrame, lexicon: Lexicon, settings: LexiconSettings
) -> Lexicon:
    """Drop entries that only appear in toxic texts alongside much higher-weight entries."""
    find_fn = partial(
        _find_dominant_entries,
        _broadcast_lexicon(examples, lexicon),
        settings.min_share,
    )
    dominant_entries = map_text_chunks(
        examples.where("toxic"), find_fn, "entry string"
    ).distinct()
    return Lexicon(
        {
            entry: lexicon.weights[entry]
            for (entry,) in sorted(dominant_entries.collect())
        }
    )


def _count_contexts(lexicon: Broadcast, chunk: pa.RecordBatch) -> Columns:
    """Compute per-class document frequencies of each matched word and the bigrams containing it."""
    counts = {True: Counter(), False: Counter()}
    for text, is_toxic in zip(
        fold_texts(chunk["text"]), chunk["toxic"].to_pylist(), strict=True
    ):
        contexts = set()
        for start, *_ in lexicon.value.matches(text):
            end = text.index(" ", start + 1)
            prev_start = max(text.rfind(" ", 0, start), 0)
            next_end = max(text.find(" ", end + 1), end)
            contexts |= {
                text[start + 1 : end],
                text[prev_start + 1 : end],
                text[start + 1 : next_end],
            }
        counts[is_toxic].update(contexts)
    terms = list(counts[True] | counts[False])
    toxic, clean = ([counts[label][term] for term in terms] for label in (True, False))
    return {"term": terms, "toxic": toxic, "clean": clean}


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, settings: LexiconSettings
) -> list[str]:
    """Return the match contexts that occur in enough clean texts and never in a toxic one."""
    count_fn = partial(_count_contexts, _broadcast_lexicon(examples, lexicon))
    clean_contexts = (
        _sum_term_counts(map_text_chunks(examples, count_fn, _COUNTS))
        .where(f"toxic = 0 AND clean >= {settings.min_exception_documents}")
        .orderBy(desc("clean"), "term")
        .limit(settings.max_entries)
    )
    return [row.term for row in clean_contexts.collect()]


def _learn_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between adjacent observed densities that minimizes misclassifications."""
    histogram = (
        score_toxicity(examples, lexicon)
        .where("density > 0")
        .groupBy(ceil("density", lit(4)).cast("double").alias("density"))
        .agg(F.sum(when(col("toxic"), 1).otherwise(-1)).alias("loss"))
        .toArrow()
        .sort_by("density")
    )
    densities = np.insert(histogram["density"].to_numpy(), 0, 0)
    # Raising the threshold past a density turns its toxic examples into false negatives and its
    # clean examples into true negatives.
    errors = arrays.lengths_to_offsets(histogram["loss"].to_numpy())[:-1]
    if not errors.size:
        return lexicon.threshold
    best_index = np.lexsort([-np.diff(densities), errors])[0]
    return float(densities[best_index : best_index + 2].mean())


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> Lexicon:
    """Learn entries, exceptions and the threshold from labels (doc_id, toxic).

    Null labels are ignored, a document with conflicting labels counts as toxic, and duplicate
    texts count once. If either class has no examples, the lexicon is empty and flags nothing.
    """
    with temporary_tables(docs.sparkSession):
        examples = _sample_examples(docs, labels, settings.max_documents)
        lexicon = Lexicon(_learn_weights(examples, settings))
        if not lexicon.weights:
            return lexicon
        lexicon = _prune_dominated_entries(examples, lexicon, settings)
        lexicon = replace(
            lexicon, exceptions=_learn_exceptions(examples, lexicon, settings)
        )
        return replace(lexicon, threshold=_learn_threshold(examples, lexicon))
