"""Skew-aware ordered windows that spread each hot key across multiple tasks.

Non-skewed groups use a plain window. A skewed group is range-partitioned into consecutive slices.
Each slice evaluates the same window, then combines the result with the aggregate of the preceding
slices, which needs only one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shoptrail.operators.skew import HotKeys
from shoptrail.sources.workspace import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1


class PrecedingAggregate(NamedTuple):
    """An aggregate over the preceding rows whose partial results can be merged across slices."""

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: Column | str) -> PrecedingAggregate:
    """Select the previous row's columns as a struct; null on a group's first row."""
    return PrecedingAggregate(
        struct(*columns),
        over_earlier=lambda value, window: lag(value).over(window),
        of_slice=max_by,
        combine=coalesce,
    )


def preceding_max(column: Column) -> PrecedingAggregate:
    """Take the maximum non-null value over the preceding rows; null if there is none."""
    return PrecedingAggregate(
        column,
        over_earlier=lambda value, window: F.max(value).over(_preceding_frame(window)),
        of_slice=lambda value, _sort_key: F.max(value),
        combine=greatest,
    )


def preceding_sum(column: Column) -> PrecedingAggregate:
    """Sum over the preceding rows; 0 on a group's first row."""
    return PrecedingAggregate(
        column,
        over_earlier=lambda value, window: zeroifnull(
            F.sum(value).over(_preceding_frame(window))
        ),
        of_slice=lambda value, _sort_key: F.sum(value),
        combine=lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys, with a sort key that is unique within each group.

    Chained operations share one shuffle and one sort.
    """

    table: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
    ) -> "OrderedGroups":
        """Group by the key columns of ``hot_keys`` and range-partition the skewed groups."""
        if not hot_keys:
            return cls(df, hot_keys.keys, tuple(order))
        non_skewed, skewed = hot_keys.separate(df)
        partitioned = skewed.repartitionByRange(hot_keys.pieces, *hot_keys.keys, *order)
        # Range bounds are resampled on every evaluation, so the slices must be materialized.
        slices = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        table = non_skewed.withColumn(_SLICE_COLUMN, lit(_UNSLICED_ID)).unionByName(
            slices
        )
        return cls(table, hot_keys.keys, tuple(order), sliced=True)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Subsequent window operations see only the remaining rows."""
        return replace(self, table=self.table.where(condition))

    def look_back(self, name: str, aggregate: PrecedingAggregate) -> "OrderedGroups":
        """Add a column that aggregates the preceding rows of each row's group."""
        partition_keys = [*self.keys, _SLICE_COLUMN] if self.sliced else list(self.keys)
        window = Window.partitionBy(partition_keys).orderBy(*self.order)
        table = self.table.withColumn(
            name, aggregate.over_earlier(aggregate.value, window)
        )
        if self.sliced:
            table = (
                table.join(broadcast(self._carried(aggregate)), partition_keys, "left")
                .withColumn(name, aggregate.combine(col(name), col("_carried")))
                .select(table.columns)
            )
        return replace(self, table=table)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return self.table.drop(_SLICE_COLUMN)

    def _carried(self, aggregate: PrecedingAggregate) -> DataFrame:
        """Aggregate preceding slices: at most one row per range partition plus one per hot key."""
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return (
            self.table.where(col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                aggregate.of_slice(aggregate.value, struct(*self.order)).alias(
                    "_carried"
                )
            )
            .withColumn(
                "_carried", aggregate.over_earlier(col("_carried"), slice_window)
            )
        )
