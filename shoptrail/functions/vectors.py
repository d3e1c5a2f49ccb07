"""Operations on vectors stored as ``array<double>`` columns."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit, zip_with


def vector_literal(values: np.ndarray) -> Column:
    """Build a vector or matrix from a single literal, avoiding one expression per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def mean_vector(col_name: str, size: int) -> Column:
    """Return an aggregate expression for the element-wise mean of vectors of the given size."""
    avg_exprs = ", ".join(f"avg({col_name}[{i}])" for i in range(size))
    return expr(f"array({avg_exprs})")
