"""Window functions over ordered series of any length.

A standard window processes a whole series in one task, so it is used only for short series. Long
series are range-partitioned into blocks of consecutive rows. Each block is windowed in its own
task, and state from earlier rows is carried over through a table with one summary row per block.
``HotKeys`` bounds the number of long series and blocks, so these tables can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    isnotnull,
    reverse,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.numbers import relative_change
from quayside.operators.ranking import first_k_rows_per_group
from quayside.operators.skew import HotKeys
from quayside.storage import materialize

_BLOCK_COL = "_block"
_CARRY_COL = "_carry"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Series:
    """A collection of series, each identified by a non-null ``key`` and uniquely ordered.

    Create one with ``Series.of``, chain ``with_*`` calls, and call ``rows`` to get the result. All
    operations on the short series share one shuffle.
    """

    key: str
    order_by: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, *order_by: str) -> Series:
        """Create a ``Series`` from ``df``, splitting series too long for one task into blocks."""
        hot_keys = HotKeys.of(df, [key])
        if not hot_keys:
            return cls(key, order_by, df, None)
        is_long = isnotnull(key) & hot_keys.is_hot()
        partitioned_df = df.filter(is_long).repartitionByRange(
            sum(hot_keys.slices.values()), key, *order_by
        )
        # Range boundaries vary between evaluations, so materialize to keep block ids stable.
        blocks_df = materialize(
            partitioned_df.withColumn(_BLOCK_COL, spark_partition_id())
        )
        return cls(key, order_by, df.filter(~is_long), blocks_df)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(_BLOCK_COL))
        )

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns using row-level expressions."""
        return self._apply(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def with_stats(self, **aggregates: Column) -> Series:
        """Add per-series aggregates to every row."""

        def transform_short(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(self.key)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )

        def transform_long(df: DataFrame) -> DataFrame:
            agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
            return df.join(
                broadcast(df.groupBy(self.key).agg(*agg_exprs)), self.key, "left"
            )

        return self._apply(transform_short, transform_long)

    def with_max_before(self, name: str, value: Column) -> Series:
        """Add the maximum over preceding rows, or null if they have no non-null values."""
        return self._with_preceding(name, value, F.max, greatest)

    def with_sum_before(self, name: str, value: Column) -> Series:
        """Add the sum over preceding rows, or 0 if they have no non-null values."""
        summed = self._with_preceding(
            name, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )
        return summed.with_columns(**{name: zeroifnull(name)})

    def with_change(self, name: str, column: str) -> Series:
        """Add the relative change from the previous row, as a fraction.

        Nulls are forward-filled. The change is null at the start of a series and after a 0.
        """
        value = col(column)
        observation = when(
            value.isNotNull(), struct(*self.order_by, value.alias("_value"))
        )
        previous = col(name)["_value"]
        change = relative_change(coalesce(value, previous), previous)
        return self.with_max_before(name, observation).with_columns(**{name: change})

    def with_z_score(self, name: str, column: str) -> Series:
        """Add the z-score, using the population standard deviation; null for a constant series."""
        stats = self.with_stats(_mean=avg(column), _deviation=stddev_pop(column))
        z_score = try_divide(col(column) - col("_mean"), col("_deviation"))
        return stats.with_columns(**{name: z_score}).drop("_mean", "_deviation")

    def with_rolling_means(
        self, column: str, window_sizes: Mapping[str, int]
    ) -> Series:
        """Add rolling means over trailing windows that include the current row, ignoring nulls."""
        value = col(column).cast("double")

        def transform_short(df: DataFrame) -> DataFrame:
            windows = {
                name: self._window().rowsBetween(1 - n, 0)
                for name, n in window_sizes.items()
            }
            return df.withColumns(
                {name: avg(value).over(w) for name, w in windows.items()}
            )

        def rolling_mean(window_size: int) -> Column:
            window = self._window(_BLOCK_COL).rowsBetween(1 - window_size, 0)
            n_missing = window_size - count("*").over(window)
            lookback_values = array_compact(
                F.slice(_CARRY_COL, 1, n_missing.cast("int"))
            )
            local_sum = zeroifnull(F.sum(value).over(window))
            cross_block_mean = try_divide(
                aggregate(lookback_values, local_sum, lambda acc, x: acc + x),
                count(value).over(window) + F.size(lookback_values),
            )
            return when(n_missing == 0, avg(value).over(window)).otherwise(
                cross_block_mean
            )

        def transform_long(df: DataFrame) -> DataFrame:
            lookback_df = self._lead_ins(df, value, max(window_sizes.values()))
            means = {name: rolling_mean(size) for name, size in window_sizes.items()}
            return self._carry(df, lookback_df).withColumns(means).drop(_CARRY_COL)

        return self._apply(transform_short, transform_long)

    def drop(self, *names: str) -> Series:
        """Drop temporary columns."""
        return self._apply(lambda df: df.drop(*names), lambda df: df.drop(*names))

    def _apply(self, transform_short: Step, transform_long: Step) -> Series:
        long_df = None if self.long is None else transform_long(self.long)
        return replace(self, short=transform_short(self.short), long=long_df)

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *partition_cols).orderBy(*self.order_by)

    def _earlier_blocks(self, start: int = Window.unboundedPreceding) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_BLOCK_COL).rowsBetween(start, -1)

    def _carry(self, df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        return df.join(broadcast(summaries_df), [self.key, _BLOCK_COL], "left")

    def _with_preceding(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        merge_func: Callable[[Column, Column], Column],
    ) -> Series:
        """Aggregate all preceding rows. ``agg_func`` must also work on its own partial results."""

        def aggregate_preceding(*partition_cols: str) -> Column:
            window = self._window(*partition_cols).rowsBetween(
                Window.unboundedPreceding, -1
            )
            return agg_func(value).over(window)

        def transform_long(df: DataFrame) -> DataFrame:
            summaries_df = (
                df.groupBy(self.key, _BLOCK_COL)
                .agg(agg_func(value).alias(_CARRY_COL))
                .withColumn(
                    _CARRY_COL, agg_func(col(_CARRY_COL)).over(self._earlier_blocks())
                )
            )
            merged = merge_func(col(_CARRY_COL), aggregate_preceding(_BLOCK_COL))
            return (
                self._carry(df, summaries_df).withColumn(name, merged).drop(_CARRY_COL)
            )

        return self._apply(
            lambda df: df.withColumn(name, aggregate_preceding()), transform_long
        )

    def _lead_ins(self, df: DataFrame, value: Column, lookback: int) -> DataFrame:
        """Return the ``lookback`` values preceding each block, latest first and including nulls."""
        latest_first = [desc(name) for name in self.order_by]
        last_rows_df = first_k_rows_per_group(
            df, [self.key, _BLOCK_COL], latest_first, lookback, "_age"
        )
        tail = sort_array(collect_list(struct("_age", value.alias("_value"))))["_value"]
        preceding_tails = collect_list(_CARRY_COL).over(self._earlier_blocks(-lookback))
        return (
            last_rows_df.groupBy(self.key, _BLOCK_COL)
            .agg(tail.alias(_CARRY_COL))
            .withColumn(
                _CARRY_COL, F.slice(flatten(reverse(preceding_tails)), 1, lookback)
            )
        )
