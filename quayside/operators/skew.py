"""Skew detection: find hot keys with more rows than a single task should process."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from quayside.functions.expressions import quoted
from quayside.operators.sketching import frequent_items
from quayside.runtime import block_rows

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2_000
MAX_SLICES = 50_000

# Keep slices below the per-task row limit, so two in the same partition do not overload a task.
_SLICES_PER_BLOCK = 8


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, stored as a mapping from key hash to number of slices (salt buckets).

    There are at most ``MAX_HOT_KEYS + MAX_SLICES`` slices in total, regardless of table size.
    The choice of hot keys affects only how work is distributed, never the results.
    """

    on: tuple[str, ...]
    slices: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> HotKeys:
        """Detect hot keys with a frequent-items sketch, using one key scan and no row shuffle."""
        max_rows = block_rows(df.sparkSession)
        top_keys_df = frequent_items(df, xxhash64(*on), MAX_HOT_KEYS, 10 * MAX_HOT_KEYS)
        counts = dict(
            top_keys_df.filter(col("count") > max_rows)
            .select("item", "count")
            .collect()
        )
        rows_per_slice = max(
            max_rows / _SLICES_PER_BLOCK, sum(counts.values()) / MAX_SLICES, 1
        )
        return cls(
            tuple(on), {key: math.ceil(n / rows_per_slice) for key, n in counts.items()}
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(
            f"{self._hash()} IN ({', '.join(f'{key}L' for key in self.slices)})"
        )

    def n_slices(self) -> Column:
        """Return the number of slices for each row's key, or 1 if the key is not hot."""
        entries = ", ".join(f"{key}L, {n}" for key, n in self.slices.items())
        return when(self.is_hot(), expr(f"map({entries})[{self._hash()}]")).otherwise(1)

    def _hash(self) -> str:
        return f"xxhash64({', '.join(map(quoted, self.on))})"
