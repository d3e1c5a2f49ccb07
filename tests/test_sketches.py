"""Check that sketch estimates are within their documented error bounds of the exact values."""

import math

import pytest

from shoptrail.operators import sketches
from shoptrail.queries import traffic
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_time_quantiles(spark, data_dir):
    events_sql = """
        SELECT unnest([coalesce(lower(event_type), 'unknown'), 'All']) AS kind, time_spent
        FROM click_log WHERE NOT isnan(time_spent)"""
    grouped_sql = f"SELECT kind, list(time_spent ORDER BY time_spent) FROM ({events_sql}) GROUP BY kind"
    values_by_type = dict(run_sql(data_dir, grouped_sql).fetchall())
    rows = collect_sorted_rows(traffic.approx_time_quantiles(spark, data_dir))
    assert [row[0] for row in rows] == sorted(values_by_type)
    for event_type, n, min_value, *estimates, max_value in rows:
        values = values_by_type[event_type]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip([0.25, 0.5, 0.75, 0.99], estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.001) * n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_daily_reach(spark, data_dir):
    exact_sql = """
        WITH events AS (
            SELECT timestamp::DATE AS day, coalesce(lower(page_category), 'unknown') AS page,
                user_id, session_id
            FROM click_log WHERE timestamp IS NOT NULL)
        SELECT day, page, count(*), count(DISTINCT user_id), count(DISTINCT session_id), (
            SELECT count(DISTINCT w.user_id) FROM events w
            WHERE w.page = e.page AND w.day BETWEEN e.day - 6 AND e.day)
        FROM events e GROUP BY day, page ORDER BY day, page"""
    rows = collect_sorted_rows(traffic.approx_daily_reach(spark, data_dir))
    for row, expected in zip(
        rows, run_sql(data_dir, exact_sql).fetchall(), strict=True
    ):
        assert row[:3] == expected[:3]
        for estimate, count in zip(row[3:], expected[3:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def assert_heavy_key_estimates(log):
    total = log.count()
    unpivoted_df = log.unpivot(
        [], list(sketches.HEAVY_KEY_COLUMNS), "name", "value"
    ).dropna()
    exact_counts = {
        (name, value): n
        for name, value, n in collect_sorted_rows(
            unpivoted_df.groupBy(unpivoted_df.columns).count()
        )
    }
    heavy_keys = collect_sorted_rows(sketches.approx_heavy_keys(log))
    assert {row[:2] for row in heavy_keys} >= {
        key for key, n in exact_counts.items() if n >= 0.005 * total
    }
    for name, value, estimate, total_rows in heavy_keys:
        assert total_rows == total and exact_counts[name, value] >= 0.004 * total
        assert abs(estimate - exact_counts[name, value]) <= 0.001 * total


def test_heavy_keys(spark, data_dir):
    assert_heavy_key_estimates(spark.read.parquet(f"{data_dir}/click_log.parquet"))


def test_heavy_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    assert_heavy_key_estimates(
        spark.range(0, 60_000, 1, 3).selectExpr(
            "if(id % 200 = 0, 'just enough', string(id)) AS session_id",
            "if(id < 239, 'too few', string(id % 20000)) AS user_id",
            "if(id % 3 = 0, '', NULL) AS ip_address",
            "string(id % 200) AS page_url",
        )
    )
