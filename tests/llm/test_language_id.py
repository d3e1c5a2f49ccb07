"""Tests for the n-gram kernel and for language classification of unseen texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.language_id import (
    KernelSettings,
    Landmarks,
    LanguageIdentifier,
    Spectra,
)
from shoptrail.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka to mi re",
    "bb": "ko ti me ra",
    "cc": "жа ду ни по",
    "dd": "ka su lu wa",
}


def generate_text(rng, lang, num_words):
    return " ".join(generate_words(rng, num_words, SYLLABLES_BY_LANGUAGE[lang].split()))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    class_sizes = {"aa": 400, "bb": 40, "cc": 10, "dd": 40}
    rows = [
        (generate_text(rng, lang, 30), lang)
        for lang, size in class_sizes.items()
        for _ in range(size)
    ]
    rows += [rows[-1]] * 300 + [(None, "aa"), ("123", "ee"), ("unlabelled", None)]
    return create_local_table(spark, rows, "text string, lang string").coalesce(2)


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(
        labelled, KernelSettings(landmarks=32, max_training_texts=120)
    )


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["Banana band!", "a bandana", "été, ÉTÉ", "b", "12"]
    padded = [re.sub(r"[\W\d]+", " ", f" {text.lower()} ") for text in texts]
    ngram_sets = [
        {text[i : i + n] for i in range(len(text)) for n in (1, 2, 3)}
        for text in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    spectra = Spectra.of(pa.array(texts), 3)
    landmarks = Landmarks.of([spectra.features[row > 0] for row in spectra.presence])
    assert landmarks.kernels(spectra) == pytest.approx(np.array(expected))


def test_classifies_unseen_texts_without_truncation(spark, identifier):
    rng = random.Random(2)
    languages = [*SYLLABLES_BY_LANGUAGE] * 25
    texts = [
        generate_text(rng, lang, rng.randint(4, 200)).upper() for lang in languages
    ]
    texts.append("ka " * 100_000 + generate_text(rng, "cc", 200))
    classified_df = identifier.classify(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    )
    _, predicted, scores = zip(
        *collect_sorted_rows(classified_df, "doc_id", "lang_pred", "score")
    )
    assert (
        list(predicted) == [*languages, "cc"] and 0.3 < min(scores) <= max(scores) <= 1
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    classified_df = identifier.classify(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = collect_sorted_rows(classified_df, "text", "lang_pred", "score")
    assert rows[::2] == rows[1::2] and identifier.languages == list(
        SYLLABLES_BY_LANGUAGE
    )
    for text, lang, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES_BY_LANGUAGE if has_letter else (lang, score) == ("und", 0)
        )
    assert identifier.classify(make_documents_df(spark, [])).isEmpty()


def test_fit_is_independent_of_partitioning(labelled, identifier):
    settings = KernelSettings(landmarks=32, max_training_texts=120)
    refitted = LanguageIdentifier.fit(labelled.repartition(3), settings)
    assert refitted.weights == pytest.approx(identifier.weights, abs=1e-6)


def test_fit_handles_empty_input_and_rejects_too_many_languages(spark, labelled):
    empty_model = LanguageIdentifier.fit(labelled.limit(0))
    assert collect_sorted_rows(
        empty_model.classify(make_documents_df(spark, {1: "text"})), "lang_pred"
    ) == [("und",)]
    with pytest.raises(ValueError, match="more languages"):
        LanguageIdentifier.fit(labelled, KernelSettings(landmarks=3))
