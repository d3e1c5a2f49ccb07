"""Check that splits are exact, stratified and independent of partitioning."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql.functions import col, count, expr, lit, row_number, when, xxhash64

from shoptrail.ml.splits import ClassBalance, stratified_folds, stratified_split
from shoptrail.queries import conversion
from tests.support import assert_rows_equal, collect_sorted_rows


def make_labelled_df(spark, zeros: int, ones: int):
    return spark.range(zeros + ones).selectExpr(
        "concat('s', id) AS session_id", f"int(id >= {zeros}) AS converted"
    )


@pytest.mark.parametrize(
    ("rows", "held_out"),
    [((2402, 1604), (481, 321)), ((2, 2), (1, 0)), ((2, 3), (0, 1)), ((12, 3), (2, 1))],
)
def test_holdout_is_allocated_by_largest_remainder_with_ties_to_class_zero(
    rows, held_out
):
    assert ClassBalance.holding_out(dict(enumerate(rows))).test_rows == dict(
        enumerate(held_out)
    )


def test_class_weights_balance_training_set():
    assert ClassBalance({0: 10, 1: 3}, {0: 2, 1: 1}).weights == {0: 0.625, 1: 2.5}
    assert ClassBalance.holding_out({1: 1}).weights == {}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("zeros", "ones"), [(2, 2), (30_001, 9_003)])
def test_split_matches_full_sort_by_hash_within_each_class(spark, zeros, ones):
    df = make_labelled_df(spark, zeros, ones)
    split_df, balance = stratified_split(df.repartition(5))
    hash_window = Window.partitionBy("converted").orderBy(
        xxhash64(lit(42), "session_id")
    )
    test_size = when(col("converted") == 1, balance.test_rows[1]).otherwise(
        balance.test_rows[0]
    )
    expected_df = df.withColumn(
        "test", row_number().over(hash_window) <= test_size
    ).where("test")
    assert sum(balance.test_rows.values()) == -(-(zeros + ones) // 5)
    assert_rows_equal(
        split_df.where("split = 'test'").drop("split"), expected_df.drop("test")
    )


def test_different_seeds_produce_different_splits(spark):
    splits = [
        collect_sorted_rows(
            stratified_split(make_labelled_df(spark, 40, 20), seed=seed)[0]
        )
        for seed in (1, 2)
    ]
    assert splits[0] != splits[1]


def test_folds_are_balanced_with_remainder_in_first_folds(spark):
    folds_df, balances = stratified_folds(make_labelled_df(spark, 103, 2), folds=5)
    expected = [(1, 21, 1), (2, 21, 1), (3, 21, 0), (4, 20, 0), (5, 20, 0)]
    assert_rows_equal(
        folds_df.groupBy("fold").pivot("converted", [0, 1]).count().fillna(0), expected
    )
    assert [
        (fold, *balance.test_rows.values()) for fold, balance in balances.items()
    ] == expected


@pytest.mark.parametrize(("zeros", "ones"), [(9, 1), (0, 9), (0, 0)])
def test_class_with_fewer_than_two_rows_raises(spark, zeros, ones):
    with pytest.raises(ValueError, match="at least two rows"):
        stratified_split(make_labelled_df(spark, zeros, ones))


def test_non_binary_labels_raise(spark):
    with pytest.raises(PySparkException, match="label 0 or 1"):
        stratified_split(
            make_labelled_df(spark, 5, 5).withColumn("converted", col("converted") * 2)
        )


def test_session_split_counts_match_class_weights_query(spark, awkward_dir):
    split_df = conversion.stratified_split(spark, awkward_dir)
    assert_rows_equal(
        split_df.groupBy("converted").agg(
            count("*"), expr("count_if(split = 'train')")
        ),
        conversion.class_weights(spark, awkward_dir).select(
            "converted", "sessions", "train_rows"
        ),
    )
