"""Tests that splitting hot keys reduces skew without changing results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
    to_json,
)

from shoptrail.operators.components import connected_components
from shoptrail.operators.key_sets import KeySet
from shoptrail.operators.ordering import (
    OrderedGroups,
    preceding_max,
    previous_row,
    preceding_sum,
)
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.skew import HotKeys
from shoptrail.settings import (
    BROADCAST_KEY_BYTES,
    HOT_KEY_ROW_THRESHOLD,
    session_settings,
)
from shoptrail.sources.tables import create_local_table
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows


@pytest.fixture
def events(spark):
    """Return skewed events: a third share one key and time, and another third have a null key."""
    return spark.range(1200).selectExpr(
        "id AS event_seq",
        "CASE id % 3 WHEN 0 THEN 'kiosk' WHEN 1 THEN string(id % 200) END AS key",
        "if(id % 3 = 0, 0, hash(id) % 3) AS time",
        "if(id % 7 > 0, hash(id, 1) % 100, NULL) AS value",
    )


def test_detects_only_keys_above_row_threshold(spark, events):
    assert not HotKeys.find(events, "key")
    with session_settings(spark, {HOT_KEY_ROW_THRESHOLD.key: "250"}):
        _, hot_df = HotKeys.find(events, "key").separate(events)
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [
        (None, 400),
        ("kiosk", 400),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup = create_local_table(
        spark, [("kiosk", 1), ("7", 2), (None, 3)], "key string, found int"
    )
    joined_df = HotKeys.find(events, "key").join(events, lookup, how)
    assert_rows_equal(joined_df, events.join(lookup, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_keys_across_all_partitions(events):
    joined_df = HotKeys.find(events, "key").join(
        events, events.groupBy("key").count(), "left"
    )
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    for key in ("kiosk", None):
        row_counts = [
            count
            for row_key, _, count in collect_sorted_rows(partition_counts)
            if row_key == key
        ]
        assert len(row_counts) == 4 and max(row_counts) < 200


@pytest.mark.usefixtures("as_if_large")
def test_large_key_set_is_exact_and_prefilters_most_rows_before_shuffle(spark):
    df = spark.range(50_000)
    predicate = "id % 5 = 0 AND id NOT BETWEEN 500 AND 49000"
    keys = KeySet(spark.range(-100, 50_000).where(predicate))
    assert_rows_equal(keys.keep(df), df.where(predicate))
    assert_rows_equal(keys.drop(df), df.where(f"NOT ({predicate})"))
    assert 1000 < df.where(keys._in_range).count() < 2500


def test_integer_keys_broadcast_as_lists_match_exactly(spark):
    ids = [-(2**63), *range(-150, 150), 2**63 - 1, None]
    lookup_ids = [key for key in ids if key is None or key % 3]
    df = create_local_table(
        spark, [(key, n) for key in ids for n in (1, 2)], "id bigint, copy int"
    )
    broadcast_conf = {
        BROADCAST_KEY_BYTES.key: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf):
        keys = KeySet(create_local_table(spark, zip(2 * lookup_ids), "id bigint"))
        matched_df = keys.keep(df)
        unmatched_df = keys.drop(df)
        assert all(
            "BroadcastHashJoin" in get_physical_plan(result)
            for result in (matched_df, unmatched_df)
        )
        assert_rows_equal(matched_df, df.where("id % 3 <> 0"))
        assert_rows_equal(unmatched_df, df.where("id % 3 = 0 OR id IS NULL"))


@pytest.mark.usefixtures("as_if_large")
def test_sliced_windows_match_native_window_functions(events):
    events = events.dropna(subset=["key"])
    order_by = ["time", "event_seq"]
    value = col("value")
    groups = OrderedGroups.of(events, HotKeys.find(events, "key"), order_by)
    slice_sizes = collect_sorted_rows(
        groups.table.groupBy("key", "_slice").count(), "count"
    )
    assert max(slice_sizes) < (50,)

    # This filter empties entire slices, so lookbacks from later slices must skip over them.
    predicate = ~col("event_seq").between(200, 700)
    result = (
        groups.look_back("top", preceding_max(value))
        .where(predicate)
        .look_back("before", previous_row("value"))
        .look_back("total", preceding_sum(value))
    )
    window = Window.partitionBy("key").orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = (
        events.withColumn("top", F.max(value).over(preceding_window))
        .where(predicate)
        .withColumn("before", lag(struct(value)).over(window))
        .withColumn("total", coalesce(F.sum(value).over(preceding_window), lit(0)))
    )
    json_columns = {"before": to_json("before")}
    assert_rows_equal(
        result.rows().withColumns(json_columns), expected.withColumns(json_columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(1001)],
        "mostly_zero": [0.0] * 400 + [rng.expovariate(1) for _ in range(300)],
        "two": [-1.0, 3.0],
        "one": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_table(spark, [*rows, ("none", None)], "key string, value double")
    probabilities = {
        "least": 0.0,
        "quarter": 0.25,
        "half": 0.5,
        "tail": 0.99,
        "most": 1.0,
    }
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", probabilities),
        [
            (key, *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2300, leaf) for leaf in range(2000, 2300)],
        *[(3000 + n, 3000 + (n + 1) % 5) for n in range(5)] * 2,
        (4000, 4000),
    ]
    nodes = {node for edge in edges[:-1] for node in edge}
    components = connected_components(create_local_table(spark, edges, "a int, b int"))
    assert_rows_equal(components, [(node, node // 1000 * 1000) for node in nodes])
