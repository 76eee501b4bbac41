"""Window calculations for groups that are too large for one task.

A window sorts each group in a single task, which fails when a placeholder name accounts for a
third of the table. ``SortedSlices`` range-partitions the rows into roughly equal slices, runs the
window within each slice, and corrects for slice boundaries using a table with a row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from labledger.operators.joins import join_lookup, join_null_safe
from labledger.storage.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SortedSlices:
    """Rows grouped by ``keys``, with a ``_slice`` partition ID that increases with ``order``.

    ``order`` must be unique within a group. Groups are split only at partition boundaries, so
    the carry-over tables have no more rows than the job has tasks. They are materialised so that
    Spark knows their size and broadcasts them only if they fit the broadcast threshold.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SortedSlices:
        """Range-partition ``df``, materialising it so the sampled boundaries stay fixed."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(partitioned, "slices"), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def with_previous(self, name: str, columns: Sequence[str]) -> SortedSlices:
        """Add a struct of the previous row's ``columns``; null for a group's first row."""
        values = struct(*columns)
        last_row = max_by(
            struct(*self.keys, values.alias("_carried")),
            struct(*self.keys, *self.order),
        )
        carryover = (
            self.sliced.groupBy(SLICE_COLUMN)
            .agg(last_row.alias("last"))
            .select(
                SLICE_COLUMN,
                lag("last").over(Window.orderBy(SLICE_COLUMN)).alias("before"),
            )
            .select(SLICE_COLUMN, "before.*")
        )
        previous = coalesce(lag(values).over(self._window()), "_carried")
        return self._mended(carryover, name, previous)

    def with_running_total(self, name: str, value: Column) -> SortedSlices:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        slice_totals = self.sliced.withColumn(name, self.total_within_slice(value))
        return replace(self, sliced=slice_totals).plus_earlier_slices(name, value)

    def total_within_slice(self, value: Column) -> Column:
        """Return the running total of ``value`` from the start of the row's slice."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return zeroifnull(F.sum(value).over(running_window))

    def plus_earlier_slices(self, name: str, value: Column) -> SortedSlices:
        """Add the group's sum of ``value`` over all preceding slices to the column ``name``."""
        preceding_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = (
            self.sliced.groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.sum(value).alias("subtotal"))
            .select(
                *self.keys,
                SLICE_COLUMN,
                F.sum("subtotal").over(preceding_window).alias("_carried"),
            )
            .filter(col("_carried").isNotNull())
        )
        return self._mended(carryover, name, col(name) + zeroifnull("_carried"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _mended(self, carryover: DataFrame, name: str, value: Column) -> SortedSlices:
        joined = join_null_safe(
            self.sliced, materialize(carryover, "seams"), [*self.keys, SLICE_COLUMN]
        )
        return replace(self, sliced=joined.withColumn(name, value).drop("_carried"))


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    ``counts`` has one row per group and ``value_col`` value, with its frequency in ``count``.
    ``percentiles`` maps each output column to its percentile, from 0 to 100.
    """
    slices = SortedSlices.of(counts, keys, [value_col])
    group_sizes = slices.rows.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked = slices.with_running_total("_rank", col("count")).rows
    ranked = join_lookup(
        ranked, group_sizes, keys, key_sample=slices.rows.select(*keys)
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(col("_rank") * 100 >= col("_size") * p, col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        )
    )
