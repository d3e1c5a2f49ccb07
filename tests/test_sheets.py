"""Tests for column name resolution, row ID generation and numeric feature coercion."""

from decimal import Decimal

import pytest

from shoptrail.operators import evaluation, segments, sheets
from shoptrail.plans.features import write_sheet_with_ids
from shoptrail.sources.tables import load, read_table, create_local_table
from tests.support import assert_rows_equal, collect_sorted_rows


def make_df_with_columns(spark, *names):
    return create_local_table(
        spark, [[1] * len(names)], ", ".join(f"`{name}` int" for name in names)
    )


@pytest.mark.parametrize(
    ("names", "resolved"),
    [
        (
            ["x", "Visit.ID", "video", "DID_BUY", "label"],
            "x session_id video converted label",
        ),
        (
            ["video", "label", "session_id", "converted"],
            "video label session_id converted",
        ),
        (["buyer_id", "target"], "session_id converted"),
        (["x", "purchased"], "session_id x converted"),
    ],
)
def test_resolves_id_and_label_columns_by_name(spark, names, resolved):
    assert (
        sheets.resolve_session_columns(make_df_with_columns(spark, *names)).columns
        == resolved.split()
    )


def test_explicit_columns_override_inferred_columns(spark):
    df = sheets.resolve_session_columns(
        make_df_with_columns(spark, "id", "buy", "k", "y"), "k", "y"
    )
    assert df.columns == ["id", "buy", "session_id", "converted"]


def test_missing_required_columns_raise(spark):
    with pytest.raises(ValueError, match="no 'converted' column"):
        sheets.resolve_session_columns(make_df_with_columns(spark, "id", "x"))
    with pytest.raises(ValueError, match="no column 'key'"):
        sheets.resolve_id(make_df_with_columns(spark, "id"), "user", "key")
    with pytest.raises(ValueError, match="no feature column"):
        sheets.coerce_numeric(make_df_with_columns(spark, "user_id"), keep=["user_id"])


def test_coerces_all_types_to_finite_numbers(spark):
    row = ("a", True, Decimal("1.50"), float("-inf"), [1], " 1")
    schema = "id string, a boolean, `b.c` decimal(3,2), d float, e array<int>, f string"
    numeric_df = sheets.coerce_numeric(
        create_local_table(spark, [row], schema), keep=["id"]
    )
    assert collect_sorted_rows(numeric_df) == [("a", 1, 1.5, 0, 0, 0)]


def test_generated_row_ids_are_consecutive_and_stable(spark, awkward_dir, out):
    sheet = load(spark, awkward_dir, "user_sheet").drop("visitor_id")
    sheet_with_ids = write_sheet_with_ids(
        sheet.repartition(20, "feature3"), "user", out
    )
    ids = [user_id for (user_id,) in collect_sorted_rows(sheet_with_ids, "user_id")]
    assert ids == sorted(f"user_{i}" for i in range(sheet.count()))
    assert_rows_equal(sheet_with_ids.drop("user_id"), sheet)
    assert_rows_equal(sheet_with_ids, read_table(spark, out.table("user_sheet")))
    assert write_sheet_with_ids(sheet.limit(0), "user", out).isEmpty()


def test_confusion_matrix_resolves_alternative_column_names(spark):
    schema = "predicted_to_convert double, Has_Converted boolean"
    df = create_local_table(
        spark, [(0.0, False), (1.0, False), (1.0, True), (0.5, True)], schema
    )
    matrix = evaluation.confusion_matrix(df)
    assert collect_sorted_rows(matrix) == [
        ("0", 1, 1, 2),
        ("1", 0, 1, 1),
        ("All", 1, 2, 3),
    ]
    with pytest.raises(ValueError, match="no 'prediction' column"):
        evaluation.confusion_matrix(df.drop("predicted_to_convert"))


def test_standardize_segments_resolves_alternative_column_names(spark):
    segments_df = segments.standardize_segments(
        make_df_with_columns(spark, "prediction", "member_id")
    )
    assert segments_df.dtypes == [("user_id", "string"), ("cluster", "bigint")]
    with pytest.raises(ValueError, match="cluster or prediction"):
        segments.standardize_segments(make_df_with_columns(spark, "user_id", "group"))
