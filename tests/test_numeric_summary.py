"""Tests for numeric_summary, which derives all statistics from one value-count aggregation."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, nanvl, stddev_samp

from shoptrail.operators.profiling import numeric_summary
from shoptrail.settings import session_settings
from shoptrail.sources.tables import load, create_local_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    executed_plans,
    collect_sorted_rows,
)


def test_scans_table_once(spark, small_dir):
    log = load(spark, small_dir, "click_log")
    with executed_plans(spark) as plans:
        numeric_summary({"log": log}).collect()
    assert "".join(plans).count("click_log.parquet") == 1


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_edge_case_columns_match_spark_aggregates(spark, settings):
    columns = {
        "missing": 15 * [None, math.nan],
        "single": [2.5, *29 * [None]],
        "constant": [0.1, 0.1, 0.1, *27 * [None]],
        "repeated": 10 * [1.0, 1.0, -4.0],
        "far_from_zero": [1e6 + n / 8 for n in range(30)],
        "endless": 15 * [1.0, math.inf],
        "only_endless": 30 * [math.inf],
        "both_ways": 15 * [-math.inf, math.inf],
    }
    df = create_local_table(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    value = nanvl("value", lit(None))
    aggregates = [agg_fn(value) for agg_fn in (count, avg, stddev_samp, F.min, F.max)]
    with session_settings(spark, settings):
        summary = numeric_summary({"odd": df})
        assert_rows_equal(
            summary.select(
                "column_name", "n", "mean", "stddev", "min_value", "max_value"
            ),
            df.unpivot([], None, "name", "value").groupBy("name").agg(*aggregates),
        )
        assert ("constant", 0) in collect_sorted_rows(summary, "column_name", "stddev")


def test_includes_empty_table_columns_and_skips_non_numeric_table(spark):
    tables = {
        "empty": spark.range(0),
        "words": create_local_table(spark, [("a",)], "word string"),
    }
    assert collect_sorted_rows(numeric_summary(tables)) == [
        ("empty", "id", 0, *7 * [None])
    ]
