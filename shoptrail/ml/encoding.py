"""Standardize numeric features and one-hot encode categorical features.

Spark ML's StandardScaler uses the sample standard deviation, and its indexers each need a pass over
the data. This encoder uses the population standard deviation, keeps features as named columns, and
is applied as a plain projection, so it works on both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    avg,
    concat,
    lit,
    stddev_pop,
    struct,
    when,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.text import column_named, string_array_literal
from shoptrail.operators.categories import collect_categories
from shoptrail.operators.sessions import EXAMPLE_NUMERIC_COLUMNS
from shoptrail.operators.users import PROFILE_NUMERIC_COLUMNS
from shoptrail.schema import UNKNOWN
from shoptrail.sources import files
from shoptrail.sources.tables import create_local_table

# A standard deviation this small relative to the mean is rounding noise, so the column is treated
# as constant.
_ROUNDING_TOLERANCE = 1e-14


class FeatureSpec(NamedTuple):
    """The numeric columns to scale and the one-hot output name for each categorical column."""

    numbers: Sequence[str]
    categories: Mapping[str, str]


USER_FEATURES = FeatureSpec(
    PROFILE_NUMERIC_COLUMNS,
    {"most_used_device": "device_onehot", "most_common_referrer": "referrer_onehot"},
)
CONVERSION_FEATURES = FeatureSpec(
    EXAMPLE_NUMERIC_COLUMNS,
    {
        "device_type": "device_onehot",
        "referrer": "referrer_onehot",
        "page_category": "page_onehot",
    },
)


class Scaling(NamedTuple):
    """Standardization parameters for one numeric column."""

    column: str
    mean: float
    scale: float

    def apply(self) -> Column:
        """Return the column's z-score using the fitted mean and scale."""
        return (column_named(self.column) - self.mean) / self.scale


class OneHotEncoding(NamedTuple):
    """A categorical column's fitted values in code point order, with their row counts."""

    column: str
    output: str
    values: list[str]
    rows: list[int]

    def apply(self) -> Column:
        """Return the one-hot array, which is all zeros for a value not seen during fitting."""
        size = len(self.values)
        position = array_position(
            string_array_literal(self.values), column_named(self.column)
        ).cast("int")
        one_hot = array_insert(array_repeat(lit(0), size - 1), position, lit(1))
        return when(position > 0, one_hot).otherwise(array_repeat(lit(0), size))


def _fill_missing_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    cast_df = df.withColumns(
        {name: column_named(name).cast("double") for name in numeric_cols}
    )
    return cast_df.fillna(0, list(numeric_cols)).fillna(UNKNOWN, list(categorical_cols))


def _fit_scalings(
    df: DataFrame, numeric_cols: Sequence[str]
) -> tuple[int, list[Scaling]]:
    row_count, *moments = df.agg(
        F.count("*"), *[struct(avg(name), stddev_pop(name)) for name in numeric_cols]
    ).first()
    scalings = []
    for name, (mean, stddev) in zip(numeric_cols, moments, strict=True):
        is_constant = row_count == 0 or stddev <= _ROUNDING_TOLERANCE * abs(mean)
        scalings.append(Scaling(name, mean or 0.0, 1.0 if is_constant else stddev))
    return row_count, scalings


def _fit_one_hot_encodings(
    df: DataFrame, output_names: Mapping[str, str]
) -> list[OneHotEncoding]:
    encodings = {
        name: OneHotEncoding(name, output, [], [])
        for name, output in output_names.items()
    }
    if encodings:
        unpivoted = df.unpivot([], list(encodings), "column", "value")
        counts = unpivoted.groupBy(unpivoted.columns).count()
        for name, value, row_count in sorted(
            collect_categories(counts, len(encodings))
        ):
            encodings[name].values.append(value)
            encodings[name].rows.append(row_count)
    return list(encodings.values())


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder. Vectors hold the scaled numeric values, then the one-hot arrays."""

    row_count: int
    scalings: list[Scaling]
    indicators: list[OneHotEncoding]

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> "Encoder":
        """Fit means, standard deviations and categories on all rows of a materialized DataFrame."""
        filled = _fill_missing_features(df, spec.numbers, list(spec.categories))
        (row_count, scalings), encodings = run_concurrently(
            df.sparkSession,
            lambda: _fit_scalings(filled, spec.numbers),
            lambda: _fit_one_hot_encodings(filled, spec.categories),
        )
        return cls(row_count, scalings, encodings)

    @property
    def feature_names(self) -> list[str]:
        """The feature names in vector order. One-hot features are named ``<column>=<value>``."""
        return [scaling.column for scaling in self.scalings] + [
            f"{encoding.column}={value}"
            for encoding in self.indicators
            for value in encoding.values
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Scale numeric columns in place and replace categorical columns with one-hot arrays."""
        numeric_cols = [scaling.column for scaling in self.scalings]
        output_names = {
            encoding.column: encoding.output for encoding in self.indicators
        }
        return (
            _fill_missing_features(df, numeric_cols, list(output_names))
            .withColumns(
                {
                    transform.column: transform.apply()
                    for transform in [*self.scalings, *self.indicators]
                }
            )
            .withColumnsRenamed(output_names)
        )

    def assemble(self, encoded: DataFrame) -> DataFrame:
        """Combine the encoded numeric and one-hot columns into a single ``features`` column."""
        numeric_cols = [scaling.column for scaling in self.scalings]
        one_hot_cols = [encoding.output for encoding in self.indicators]
        vector = concat(array(*numeric_cols), *one_hot_cols).cast("array<double>")
        return encoded.withColumn("features", vector).drop(*numeric_cols, *one_hot_cols)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Encode and assemble in one step."""
        return self.assemble(self.encode(df))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature: mean and scale if numeric, or fraction of rows if one-hot."""
        stats = [(scaling.mean, scaling.scale) for scaling in self.scalings] + [
            (count / self.row_count, None)
            for encoding in self.indicators
            for count in encoding.rows
        ]
        rows = [
            (name, position, *stats[position], self.row_count)
            for position, name in enumerate(self.feature_names)
        ]
        return create_local_table(
            spark,
            rows,
            "feature string, position int, mean double, scale double, row_count bigint",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a directory, overwriting any existing one."""
        record = {
            "row_count": self.row_count,
            "scalings": [scaling._asdict() for scaling in self.scalings],
            "indicators": [encoding._asdict() for encoding in self.indicators],
        }
        files.write_json_record(spark, f"{path}/encoder.json", record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load a saved encoder from a directory."""
        record = files.read_json_record(spark, f"{path}/encoder.json")
        if record is None:
            raise FileNotFoundError(f"There is no saved encoder at {path}")
        return cls(
            record["row_count"],
            [Scaling(**scaling) for scaling in record["scalings"]],
            [OneHotEncoding(**encoding) for encoding in record["indicators"]],
        )


def assemble_unscaled_vectors(
    df: DataFrame, keep: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Assemble all columns except ``keep`` into unscaled ``features``; also return their names."""
    feature_cols = [name for name in df.columns if name not in keep]
    return (
        df.select(*keep, array(*map(column_named, feature_cols)).alias("features")),
        feature_cols,
    )
