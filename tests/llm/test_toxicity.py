"""Tests for text folding, lexicon matching and lexicon learning. Insults and obfuscations are synthetic."""

import random

import pyarrow as pa
import pytest

from shoptrail.llm.folding import fold_texts
from shoptrail.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from shoptrail.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

LEXICON = Lexicon(
    {"dolt": 2, "toad*": 1, "toady": 3, "get lost": 1.5},
    exceptions=["toadstool*", "horned toad"],
    threshold=0.05,
)


def get_match_weights(text):
    (folded,) = fold_texts(pa.array([text]))
    return [match.weight for match in LEXICON.matches(folded)]


@pytest.mark.parametrize(
    "disguise",
    [
        "DOLT!!",
        "d0l7",
        "do1t",
        "dоlт",
        "ｄｏｌｔ",
        "𝐝𝐨𝐥𝐭",
        "dö\u200blt",
        "do!t",
        "@dolt$$",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert get_match_weights(f"you {disguise}, you") == [2]


def test_folding_preserves_numbers_and_text_boundaries():
    texts = ["", "?", "\u200b", "455 a55", "$ure\nb@d", "x"]
    assert fold_texts(pa.array(texts)) == [
        " ",
        " ",
        " ",
        " 455 ass ",
        " sure bad ",
        " x ",
    ]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("dolt dolt", [2, 2]),
        ("doltish adolt", []),
        ("toads and a toady", [1, 3]),
        ("get\n lost", [1.5]),
        ("toadstools, a horned toad, toad", [1]),
        ("horned toads", [1]),
    ],
)
def test_matching_handles_words_stems_phrases_and_exceptions(text, weights):
    assert get_match_weights(text) == weights


def test_score_decreases_with_length_and_threshold_is_inclusive(spark):
    rows = [(1, "dolt"), (2, "dolt" + " word" * 14), (3, "dolt" + " word" * 15)]
    rows += [
        (4, "word " * 100_000 + "dolt"),
        *[(None, text) for text in EDGE_CASE_TEXTS * 2],
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    densities = [2 / 26, 2 / 40, 2 / 41, 2 / 100_026] + [0] * 2 * len(EDGE_CASE_TEXTS)
    expected = [
        (doc_id, density / (density + 0.05))
        for (doc_id, _), density in zip(rows, densities, strict=True)
    ]
    assert_rows_equal(
        score_toxicity(docs_df, LEXICON).select("doc_id", "score"), expected
    )
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[2:])


def test_learned_lexicon_classifies_unseen_documents(spark):
    rng = random.Random(1)

    def make_text(doc_id):
        words = generate_words(rng, 100)
        if doc_id % 5 == 0:
            words += [rng.choice(["xqrb", f"yjx{rng.choice(words)}"]) for _ in range(4)]
            words += ["bystander", "yjxba"] * (doc_id < 35)
        elif doc_id % 80 == 1:
            words += ["xqrb pie"] * 4
        rng.shuffle(words)
        return " ".join(words)

    docs_df = make_documents_df(
        spark, {doc_id: make_text(doc_id) for doc_id in range(800)}
    )
    rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels_df = create_local_table(
        spark, [*rows, (0, 0), (None, 1), (401, None)], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(docs_df, labels_df)
    assert {
        "xqrb",
        "yjx*",
    } <= lexicon.weights.keys() and "xqrb pie" in lexicon.exceptions
    assert "bystander" not in lexicon.weights
    flagged_df = score_toxicity(docs_df.where("doc_id >= 400"), lexicon).where(
        "score >= 0.5"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in range(400, 800, 5)
    ]


def test_lexicon_learned_without_toxic_examples_drops_nothing(spark):
    docs_df = make_documents_df(spark, {1: "a text", 2: None})
    empty_df = make_documents_df(spark, [])
    labels_df = create_local_table(spark, [(1, 0), (2, 0)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs_df, labels_df)
    assert lexicon == learn_lexicon(empty_df, labels_df) == Lexicon({})
    assert (
        drop_toxic(docs_df, lexicon).count() == 2
        and drop_toxic(empty_df, lexicon).isEmpty()
    )
