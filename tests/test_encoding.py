"""Tests for feature scaling, one-hot encoding and encoder persistence."""

import math

import pytest

from shoptrail.ml.encoding import Encoder, FeatureSpec
from shoptrail.settings import session_settings
from shoptrail.sources.tables import create_local_table
from tests.support import collect_sorted_rows

SCHEMA = "id int, x double, same double, kind string"
FEATURE_SPEC = FeatureSpec(["x", "same"], {"kind": "kind_onehot"})


@pytest.fixture(scope="module")
def table(spark):
    return create_local_table(
        spark, [(1, 1.0, 0.1, "b"), (2, 2.0, 0.1, "a"), (3, 3.0, 0.1, "b")], SCHEMA
    )


@pytest.fixture(scope="module")
def encoder(table):
    return Encoder.fit(table, FEATURE_SPEC)


def test_scaling_uses_population_stddev_and_maps_constants_to_zero(encoder, table):
    z_score = math.sqrt(1.5)
    assert encoder.feature_names == ["x", "same", "kind=a", "kind=b"]
    assert dict(collect_sorted_rows(encoder.vectors(table))) == {
        1: pytest.approx([-z_score, 0, 0, 1]),
        2: pytest.approx([0, 0, 1, 0]),
        3: pytest.approx([z_score, 0, 0, 1]),
    }


def test_new_rows_are_encoded_with_fitted_parameters(spark, encoder):
    new_df = create_local_table(
        spark, [(1, float("nan"), 5.1, "z"), (2, None, None, None)], SCHEMA
    )
    assert dict(collect_sorted_rows(encoder.vectors(new_df))) == {
        1: pytest.approx([-math.sqrt(6), 5, 0, 0]),
        2: pytest.approx([-math.sqrt(6), -0.1, 0, 0]),
    }


def test_encoder_save_load_round_trip(spark, encoder, out):
    with pytest.raises(FileNotFoundError, match="no saved encoder"):
        Encoder.load(spark, out.model("encoder"))
    encoder.save(spark, out.model("encoder"))
    assert Encoder.load(spark, out.model("encoder")) == encoder


def test_fit_raises_on_too_many_categories(spark, table):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        with pytest.raises(ValueError, match="more than 1 distinct categories"):
            Encoder.fit(table, FEATURE_SPEC)


def test_category_limit_applies_per_column(spark):
    table = spark.range(3).selectExpr("string(id) AS a", "string(id) AS b")
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        encoder = Encoder.fit(
            table, FeatureSpec([], {"a": "a_onehot", "b": "b_onehot"})
        )
    assert len(encoder.feature_names) == 6
