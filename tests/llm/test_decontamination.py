"""Tests for benchmark decontamination, checked against a brute-force n-gram scan."""

import random

import pytest

from shoptrail.llm import decontamination
from shoptrail.settings import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    executed_plans,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "settings",
    [{}, {**LARGE_DATA_CONF, decontamination.BENCHMARK_PART_BYTES.key: "6000"}],
)
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(1)
    question = generate_words(rng, 30)
    filler = generate_words(rng, 20_000)
    items = dict(
        enumerate([" ".join(question), "-".join(question[5:25]), "Two three", "same"])
    )
    items |= {10: None, 11: "?!", 12: "é İ", 13: "one two three four five"}
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(question).upper(),
        " ".join(question[:12]),
        " ".join(question[:13] + filler[:247]),
        " ".join(question[:13] + filler[:248]),
        " ".join(question[:20] + ["gap"] + question[3:] + filler + question[:14]),
    ]
    corpus = dict(enumerate(texts))
    docs_df = with_conflicting_columns(make_documents_df(spark, corpus))
    with session_settings(spark, settings), executed_plans(spark) as plans:
        result_df = decontamination.find_contamination(
            docs_df, make_benchmark_df(spark, items)
        )
        assert_rows_equal(
            result_df.select(*RESULT_COLUMNS),
            brute_force.compute_contamination(corpus, items),
        )
    assert not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow", "InPandas")
    )


def test_drops_contaminated_documents_or_removes_passages(spark):
    benchmark_df = make_benchmark_df(
        spark, [(None, "what is two plus two"), (1, "four"), (1, "vier")]
    )
    clean = " ".join(["word"] * 30)
    rows = [
        (1, "So: What is two, plus TWO? Nobody knows."),
        (1, clean),
        (None, f"{clean} four"),
    ]
    rows += [(2, None), (3, "- vier; four"), (3, "- vier; four")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))

    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    redacted_df = decontamination.remove_benchmark_passages(docs_df, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[1:4])
    expected = ["So: Nobody knows.", clean, f"{clean} ", None, "- ", "- "]
    assert_rows_equal(redacted_df.select("text"), [(text,) for text in expected])
    contaminated_df = decontamination.find_contamination(docs_df, benchmark_df).where(
        "contaminated"
    )
    assert collect_sorted_rows(contaminated_df, "doc_id", "item_ids") == [
        (1, []),
        (3, [1]),
        (3, [1]),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    texts, empty = {1: "a b"}, {}
    result_df = decontamination.find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, empty)
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]
    filtered_df = decontamination.drop_contaminated(
        make_documents_df(spark, empty), make_benchmark_df(spark, texts)
    )
    assert filtered_df.isEmpty()
