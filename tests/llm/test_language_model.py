"""Test compressed sequences against NumPy arrays and the n-gram model against a reference model."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.elias_fano import EliasFano, PackedIntegers
from shoptrail.llm.language_model import NgramModel
from shoptrail.llm.ngram_shards import Smoothing
from shoptrail.llm.ngram_trie import Trie
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.settings import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows

INTEGER_LISTS = st.lists(
    st.integers(0, 30) | st.integers(0, 2**45), min_size=1, max_size=200
)


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_indexing_and_search_match_sorted_array(numbers, extra_targets):
    values = np.sort(numbers)
    targets = np.array(numbers + extra_targets)
    sequence = EliasFano.of(values)
    assert list(sequence[np.arange(len(values))]) == list(values)
    for start, end in ((0, len(values)), (len(values) // 3, len(values) // 2)):
        expected = np.searchsorted(values, targets).clip(start, end)
        assert list(sequence.successor(targets, start, end)) == list(expected)


@pytest.mark.parametrize("width", [0, 1, 7, 22, 57])
def test_packed_integers_round_trip(width):
    values = np.random.default_rng(width).integers(2**width, size=500)
    assert list(PackedIntegers.of(values, width)[np.arange(500)]) == list(values)


def test_elias_fano_overhead_is_about_two_bits_per_value():
    sequence = EliasFano.of(
        np.cumsum(np.random.default_rng(1).integers(2048, size=50_000))
    )
    assert 8 * (sequence.low.words.nbytes + sequence.high.nbytes) / 50_000 < 12.1


@pytest.mark.parametrize(
    ("order", "shard_tokens", "broadcast_words", "session"),
    [
        (3, 2**19, 2**20, {}),
        (
            4,
            150,
            5,
            {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "25"},
        ),
        (1, 2**19, 2**20, {}),
    ],
)
def test_scores_match_brute_force(spark, order, shard_tokens, broadcast_words, session):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS * 3, *[""] * 200]
    for _ in range(100):
        words = generate_words(rng, rng.randint(0, 40), "abc")
        texts.append(" ".join(words[:20] + ["of", "THE", "same"] * 2 + words[20:]))
    rows = [
        *enumerate(texts),
        (1, "an id again"),
        (1, "an id again"),
        (None, "of the unknown"),
    ]
    train_filter = "doc_id % 3 <> 0"
    reference_model = brute_force.AbsoluteDiscountingModel(
        (text for doc_id, text in rows if doc_id and doc_id % 3), order
    )

    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    with session_settings(spark, session):
        vocabulary = Vocabulary.of(docs_df.where(train_filter))
        encoded_df = vocabulary.encode(docs_df, broadcast_words)
        smoothing = Smoothing(order, bits=20)
        model = NgramModel.fit(
            vocabulary, encoded_df.where(train_filter), smoothing, shard_tokens, 2
        )
        actual_rows = collect_sorted_rows(model.score(encoded_df, passes=2))

    expected_rows = [(doc_id, *reference_model.score(text)) for doc_id, text in rows]
    expected_rows.sort(key=lambda row: (row[0] is not None, row))
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=1e-12
        )
        assert actual[4] == pytest.approx(expected[4], abs=1e-5 * order * expected[1])
    mmap_array = Trie.open(model.shards.value.uri(0)).levels[0].words.high
    assert not mmap_array.flags.owndata and not mmap_array.flags.writeable


def test_fit_handles_empty_corpus_and_rejects_vocabulary_mismatch(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, {1: "a b", 2: None})
    vocabulary = Vocabulary.of(empty_df)
    encoded_empty_df = vocabulary.encode(empty_df)
    encoded_docs_df = vocabulary.encode(docs_df)
    model = NgramModel.fit(vocabulary, encoded_empty_df, passes=1)
    assert model.score(encoded_empty_df, passes=1).isEmpty()
    assert collect_sorted_rows(model.score(encoded_docs_df, passes=1)) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="documents of its vocabulary"):
        NgramModel.fit(vocabulary, encoded_docs_df)
