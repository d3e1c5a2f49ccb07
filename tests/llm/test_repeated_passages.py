"""Tests for passage deduplication against a sequential scan that tracks every window seen."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.batches import rebatch_by_key
from shoptrail.llm.repeated_passages import WindowSettings, remove_repeated_passages
from shoptrail.settings import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_rows_equal, collect_sorted_rows

SMALL_ARROW_BATCH_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
}


@pytest.mark.parametrize(
    ("windows", "settings"),
    [
        (WindowSettings(), {}),
        (WindowSettings(), SMALL_ARROW_BATCH_CONF),
        (WindowSettings(6, 2, passes=3), SMALL_ARROW_BATCH_CONF),
    ],
)
def test_removed_words_match_brute_force(spark, windows, settings):
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    short_phrase = generate_words(rng, 9)
    long_words = generate_words(rng, 5000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        " ".join(long_words + long_words[100:130]),
        " ".join(rng.choices("01", k=3000)),
    ]
    for length in range(15, 60):
        filler = [generate_words(rng, rng.randint(0, 25)) for _ in range(3)]
        words = [*filler[0], *passage[-length:], *filler[1], *short_phrase, *filler[2]]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts.append(" ".join(passage).upper())
    corpus = dict(zip(rng.sample(range(-50, 50), len(texts)), texts, strict=True))
    with session_settings(spark, settings):
        result_df = remove_repeated_passages(make_documents_df(spark, corpus), windows)
        rows = collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_removed", "kept_text"
        )
    actual = [(*row[:3], " ".join(brute_force.words(row[3]))) for row in rows]
    assert actual == brute_force.without_repeats(corpus, windows.words)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (7, "a b c"),
        (None, "x\ta b c y\n\nz"),
        (7, "other words here"),
        (7, "a b c"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeated_passages(docs_df, WindowSettings(3, 1, passes=1))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "kept_text", "spans.start", "spans.end", "key"),
        [
            (None, "x\ty\n\nz", [1], [4], "mine"),
            *[(7, "a b c", [], [], "mine")] * 2,
            (7, "other words here", [], [], "mine"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_minimisers_cover_about_nine_windows_on_average():
    hashes = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    positions, _ = WindowSettings().minimisers(hashes, np.arange(len(hashes) - 19))
    assert len(positions) / len(set(positions)) == pytest.approx(9, rel=0.05)


def test_rebatch_does_not_split_keys_across_batches():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 2], [2, 2], [2], [3], [3, 4], [5])
    ]
    rebatched_keys = [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")]
    assert rebatched_keys == [[1], [2, 2, 2, 2], [3, 3], [4], [5]]
