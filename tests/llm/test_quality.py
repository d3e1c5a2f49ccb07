"""Tests for quality counts (against pure Python), fertility (against SentencePiece) and thresholds."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.quality import drop_low_quality, evaluate_quality
from shoptrail.llm.text_measures import Tokenisers
from shoptrail.llm.vocabulary_files import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_vocabulary,
)
from shoptrail.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def tokenisers():
    file_names = SENTENCEPIECE_FILE, BYTE_BPE_FILE
    return Tokenisers(*(read_vocabulary(None, name) for name in file_names))


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repeated = generate_words(rng, 9)
    filler = generate_words(rng, 42)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(repeated + filler + repeated),
        " ".join(repeated + filler[1:] + repeated),
    ]
    texts += [
        " ".join(filler[:19]),
        " ".join(filler[:20]),
        "a\n \n \na\r\na\n\n<a|b>\n<a|b>",
    ]
    texts += ["".join(rng.choices(["a ", "# ", "a\n"], k=n)) for n in range(0, 300, 7)]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    quality_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        [(n, *brute_force.compute_quality_metrics(text)) for n, text in rows],
    )
    assert quality_df.where("kept AND (base_failed OR script IS NULL)").isEmpty()


def test_fertility_matches_full_text_tokenisation(tokenisers):
    processor = SentencePieceProcessor(model_proto=tokenisers.piece_model)
    texts = ["The cat saw the other cat.", "Привет, мир 𒀀𒀁 и всё", "ha ha ha ha"]
    metrics = pa.table(tokenisers.measure(pa.array([*texts, ""]))).to_pylist()
    for text, row in zip(texts, metrics, strict=False):
        ids = processor.encode(text)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        assert row["chars_per_token"] == len(text.replace(" ", "")) / len(ids)
        assert row["byte_fallback_share"] == sum(map(processor.is_byte, ids)) / len(ids)
        assert row["token_entropy"] == pytest.approx(entropy / math.log2(len(ids)))
    assert [row["script"] for row in metrics] == ["LATIN", "CYRILLIC", "LATIN", None]
    assert [row["chars_per_byte_token"] for row in metrics[2:]] == [2, None]
    assert pa.table(tokenisers.measure(pa.array([" "])))["n_tokens"].to_pylist() == [0]


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_are_per_language_with_script_fallback(spark):
    rng = random.Random(2)

    def make_latin_text():
        return " ".join(generate_words(rng, 300))

    def make_amharic_text():
        return " ".join(generate_words(rng, 300, map(chr, range(0x1200, 0x1240))))

    clean_docs = [
        (lang, make_text())
        for lang, make_text in [("la", make_latin_text), ("am", make_amharic_text)]
        for _ in range(30)
    ]
    clean_docs += [
        (None, make_latin_text()),
        ("rare", make_amharic_text()),
        ("el", " ".join(generate_words(rng, 99, "αβγδεζη"))),
    ]
    # Synthetic low-quality texts: a table, all caps, mixed scripts, a tiny vocabulary and digits only.
    low_quality_docs = [
        ("la", make_latin_text().replace(" ", " | ")),
        (None, make_latin_text().upper().replace(" ", "!! ")),
        ("rare", f"{make_latin_text()} {make_amharic_text()[:500]}"),
        ("la", " ".join(rng.choices(generate_words(rng, 7), k=300))),
        ("la", " ".join(map(str, range(300)))),
        ("la", None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean_docs + low_quality_docs)]
    docs_df = create_local_table(
        spark, rows, "doc_id bigint, lang string, text string"
    ).coalesce(2)
    assert collect_sorted_rows(drop_low_quality(docs_df)) == rows[: len(clean_docs)]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
