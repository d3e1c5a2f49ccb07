"""Tests for the built-in queries and the pipeline, using the sample corpus and synthetic cases."""

import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm import queries, segmentation
from shoptrail.sources.tables import load, create_local_table
from shoptrail.sources.workspace import materialize
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    balanced_accuracy,
    collect_sorted_rows,
    run_sql,
)


def column(data_dir, table_name, column_name):
    """Read a column of a sample table into a dict keyed by the table's ID (first) column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


@pytest.fixture(scope="module")
def texts(small_dir):
    return column(small_dir, "documents", "text")


def assert_matches_sql_and_expected(result_df, data_dir, sql, expected):
    """Assert that a query result matches both its reference SQL and the brute-force rows."""
    sql_result = run_sql(data_dir, sql)
    assert result_df.columns == [name for name, *_ in sql_result.description]
    assert_rows_equal(result_df, sql_result.fetchall())
    assert_rows_equal(result_df, expected)


def test_near_duplicate_groups(spark, small_dir, texts):
    expected = [(*row, row[0] == row[2]) for row in brute_force.near_duplicates(texts)]
    result_df = queries.near_duplicate_groups(spark, small_dir)
    assert_matches_sql_and_expected(
        result_df, small_dir, queries.NEAR_DUPLICATE_GROUPS_SQL, expected
    )


def test_benchmark_overlap(spark, small_dir, texts):
    contamination_rows = brute_force.compute_contamination(
        texts, column(small_dir, "benchmark", "text")
    )
    expected = [
        (*counts, len(items), sha256(",".join(sorted(map(str, items)))), contaminated)
        for *counts, items, contaminated in contamination_rows
    ]
    result_df = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql_and_expected(
        result_df, small_dir, queries.BENCHMARK_OVERLAP_SQL, expected
    )


def test_piece_segmentations(spark, small_dir, texts):
    encoded_df = queries.piece_segmentations(spark, small_dir)
    summary_df = encoded_df.selectExpr("doc_id", "round_trip", "size(alternatives)")
    assert_rows_equal(summary_df, [(doc_id, True, 3) for doc_id in texts])


def test_secret_spans(spark, medium_dir):
    expected = []
    for doc_id, text in column(medium_dir, "documents", "text").items():
        spans = brute_force.find_high_confidence_secrets(text, whole_match=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(formatted_spans), formatted_spans))
    assert_rows_equal(
        queries.secret_spans(spark, medium_dir).drop("n_live", "n_example"), expected
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake. In the second text, the hex match ends inside the key name.
    texts = [
        f"😀 Token = 'AKIA{'Z' * 16}' secret=short",
        f"{'1' * 23}api_key:hunter2",
        None,
    ]
    rows = [(doc_id, "a", text) for doc_id, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 1, 1, 0, "assign:2:31,access:11:31"),
        (1, 1, 0, 1, "hex:0:24,assign:23:38"),
        (2, 0, 0, 0, ""),
    ]
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)).drop("n_live", "n_example"),
        [(*counts, sha256(spans), spans) for *counts, spans in expected],
    )


def test_quality_verdicts(spark, medium_dir):
    texts = column(medium_dir, "documents", "text")
    labels = column(medium_dir, "labels", "quality")
    rows = collect_sorted_rows(queries.quality_verdicts(spark, medium_dir))
    assert [row[:7] for row in rows] == [
        (n, *brute_force.compute_quality_metrics(texts[n])) for n in texts
    ]
    label_prediction_pairs = [
        (labels[row[0]], row[7]) for row in rows if row[0] in labels and not row[6]
    ]
    assert balanced_accuracy(label_prediction_pairs) > 0.95


def test_predicted_languages(spark, medium_dir):
    languages = column(medium_dir, "documents", "lang")
    rows = collect_sorted_rows(queries.predicted_languages(spark, medium_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id, 5)) for doc_id in sorted(languages)
    ]
    is_correct = [
        predicted == languages[doc_id]
        for doc_id, held_out, predicted, _ in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_toxicity_scores(spark, large_dir):
    labels = column(large_dir, "labels", "toxic")
    rows = collect_sorted_rows(
        queries.toxicity_scores(spark, large_dir).where("held_out")
    )
    assert (
        balanced_accuracy((labels[row[0]], row[3]) for row in rows if row[0] in labels)
        > 0.93
    )


def test_language_model_scores(spark, small_dir, texts):
    model = brute_force.AbsoluteDiscountingModel(
        texts[doc_id] for doc_id in texts if not is_held_out(doc_id, 10)
    )
    expected = {doc_id: model.score(text) for doc_id, text in texts.items()}
    scores_df = queries.language_model_scores(spark, small_dir)
    assert_rows_equal(
        scores_df.drop("score"),
        [
            (doc_id, is_held_out(doc_id, 10), *s[:2], model.totals[()], s[2])
            for doc_id, s in expected.items()
        ],
    )
    for doc_id, n_tokens, score in collect_sorted_rows(
        scores_df, "doc_id", "n_tokens", "score"
    ):
        assert score == pytest.approx(expected[doc_id][3], abs=0.005 * n_tokens)


def test_deduplicated_passages(spark, small_dir, texts):
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in brute_force.without_repeats(texts)
    ]
    result_df = queries.deduplicated_passages(spark, small_dir)
    assert_matches_sql_and_expected(
        result_df, small_dir, queries.DEDUPLICATED_PASSAGES_SQL, expected
    )


def test_each_stage_affects_only_its_target_document(spark, medium_dir):
    rng = random.Random(1)
    first, second, third = (" ".join(generate_words(rng, 100)) for _ in range(3))
    # The insults and the password are synthetic test data.
    texts = [
        f"{third} you 1d10t, you m0ron, you cl0wn, you scum",
        f"{first} again",
        f"{second} {column(medium_dir, 'benchmark', 'text')[0]}",
        "log in with password=hunter2hunter2 today",
    ]
    rows = [
        *enumerate(texts),
        (-1, first),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "no id"),
    ]
    input_rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in [*rows, rows[-1]]
    ]
    schema = load(spark, medium_dir, "documents").schema
    docs_df = with_conflicting_columns(
        create_local_table(spark, input_rows, schema).coalesce(2)
    )
    columns, expected = docs_df.columns, dict(rows)
    for doc_id, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        del expected[doc_id]
        assert (
            docs_df.columns == columns
            and dict(collect_sorted_rows(docs_df, "doc_id", "text")) == expected
        )

    docs_df = materialize(corpus_pipeline.redact_secrets(spark, docs_df, medium_dir))
    expected[3] = "log in with password=<SECRET> today"
    assert (
        docs_df.columns == columns
        and docs_df.where("n_chars <> length(text)").isEmpty()
    )
    decoded_df = segmentation.decode(
        corpus_pipeline.encode_pieces(spark, docs_df, medium_dir)
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "text"),
        [(n, text or "") for n, text in expected.items()],
    )


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "piece_ids"} <= set(result_df.columns)
