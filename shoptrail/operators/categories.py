"""Cardinality check for categorical values that become columns or vector entries."""

from collections import Counter

from pyspark.sql import DataFrame, Row

from shoptrail.settings import MAX_CATEGORIES


def collect_categories(distinct_values: DataFrame, column_count: int = 1) -> list[Row]:
    """Collect a table with one row per category, raising if it exceeds the cardinality limit.

    Every row of the wide result has an entry per category, so free-text and id columns are
    rejected here before they exhaust memory. If ``column_count`` is greater than 1, the first
    field names the source column and the limit applies per column.
    """
    max_categories = MAX_CATEGORIES.read(distinct_values.sparkSession)
    rows = distinct_values.limit(column_count * max_categories + 1).collect()
    cardinalities = Counter(row[0] if column_count > 1 else None for row in rows)
    if max(cardinalities.values(), default=0) > max_categories:
        raise ValueError(
            f"There are more than {max_categories} distinct categories; "
            f"group the rare ones or raise {MAX_CATEGORIES.key}"
        )
    return rows
