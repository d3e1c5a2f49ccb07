"""Tests for n-best segmentation against exhaustive search, and decoding against SentencePiece."""

import random
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import segmentation
from shoptrail.llm.piece_lattice import COST_PER_NAT, Pieces
from shoptrail.llm.vocabulary_files import SENTENCEPIECE_FILE, read_vocabulary
from shoptrail.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(None, SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def pieces(model):
    return Pieces.of(model)


def enumerate_segmentation_costs(text, costs, byte_cost):
    """Return the cost of every possible segmentation of the text."""
    if not text:
        return [0]
    prefix_costs = {
        prefix: costs[prefix] for prefix in accumulate(text) if prefix in costs
    }
    prefix_costs.setdefault(text[0], byte_cost * len(text[0].encode()))
    return [
        prefix_cost + suffix_cost
        for prefix, prefix_cost in prefix_costs.items()
        for suffix_cost in enumerate_segmentation_costs(
            text.removeprefix(prefix), costs, byte_cost
        )
    ]


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_returns_lowest_cost_segmentations(spark, model, pieces, n_best):
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        "a",
        "7",
        "the the the",
        "a     b  ",
        "é😀\n𒀀x",
        "thereafter",
        "a b c d e f g",
    ]
    texts += [" ".join(generate_words(rng, 3))[:13] for _ in range(25)]
    costs = {
        processor.id_to_piece(piece_id).replace("▁", " "): int(cost)
        for piece_id, cost in enumerate(pieces.costs)
    }
    encoded_df = segmentation.encode(make_documents_df(spark, enumerate(texts)), n_best)
    for text, candidates in encoded_df.select(
        "text", segmentation.expand_segmentations()
    ).collect():
        expected_costs = sorted(
            enumerate_segmentation_costs(f" {text}", costs, costs["<0x00>"])
        )[:n_best]
        assert [-score * COST_PER_NAT for score, _ in candidates] == expected_costs
        assert [pieces.costs[ids].sum() for _, ids in candidates] == expected_costs
        assert len({tuple(ids) for _, ids in candidates}) == len(candidates)
        assert {processor.decode(ids) for _, ids in candidates} == {text}


def test_encode_decode_round_trip(spark):
    rng = random.Random(2)
    symbols = [*" \n\t▁<s>aeé中😀", "<0x41>", "\U0010ffff"]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 400_000))]
    texts += ["".join(rng.choices(symbols, k=rng.randint(1, 12))) for _ in range(500)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = segmentation.encode(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    decoded_df = segmentation.decode(encoded_df.drop("text"))
    assert_rows_equal(
        decoded_df.selectExpr(
            "doc_id", "text", "round_trip AND n_pieces = size(piece_ids)"
        ),
        [(doc_id, text or "", True) for doc_id, text in rows],
    )


def test_encoding_matches_sentencepiece_for_common_words(spark, model):
    text = "The quick brown dog walks over the river, and it is happy."
    expected = SentencePieceProcessor(model_proto=model).encode(text)
    assert (
        segmentation.encode(make_documents_df(spark, {1: text})).first().piece_ids
        == expected
    )


def test_handles_empty_input_control_ids_and_invalid_utf8(spark, pieces):
    assert segmentation.encode(make_documents_df(spark, [])).isEmpty()
    encoded_df = segmentation.encode(make_documents_df(spark, {1: None, 2: ""}))
    assert (
        collect_sorted_rows(encoded_df, "piece_ids", "score", "alternatives")
        == [([], 0, [])] * 2
    )
    piece_id_rows = [(None,), ([],), ([1, 2],), ([int(pieces.byte_ids[0xFF])],)]
    decoded_df = segmentation.decode(
        create_local_table(spark, piece_id_rows, "piece_ids array<int>")
    )
    assert collect_sorted_rows(decoded_df, "text") == [
        (None,),
        ("",),
        ("",),
        ("\ufffd",),
    ]
