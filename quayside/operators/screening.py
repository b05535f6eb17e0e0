"""A DataFrame-backed Bloom filter for pruning non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    shiftrightunsigned,
    xxhash64,
)

# The filter has at most 2**19 rows of four 64-bit words (16 MB), regardless of the number of keys.
# The false positive rate is about 2% at 15 million keys and rises gradually beyond that.
_BLOCK_BITS = 19
_FILTER_WORD_COLS = tuple(f"_filter_word_{i}" for i in range(4))
_FILTER_BLOCK_COL = "_filter_block"
_FILTER_HASH_COL = "_filter_hash"
# Short fingerprints are cheap to shuffle. Collisions only produce extra duplicate candidates.
_FINGERPRINT_BITS = 40


def _place() -> tuple[Column, dict[str, Column]]:
    """Return a hash's block index in the filter and a single-bit mask for each word."""
    masks = {
        word: expr(f"shiftleft(1L, int(shiftright({_FILTER_HASH_COL}, {6 * i}) & 63))")
        for i, word in enumerate(_FILTER_WORD_COLS)
    }
    return shiftrightunsigned(_FILTER_HASH_COL, 64 - _BLOCK_BITS), masks


def build_bloom_filter(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Build a Bloom filter of the keys in ``df``, including null keys."""
    block, masks = _place()
    words = (bit_or(mask).alias(word) for word, mask in masks.items())
    return (
        df.select(xxhash64(*key).alias(_FILTER_HASH_COL))
        .groupBy(block.alias(_FILTER_BLOCK_COL))
        .agg(*words)
    )


def with_may_match(
    df: DataFrame, name: str, key: Sequence[Column | str], bloom_filter: DataFrame
) -> DataFrame:
    """Add a boolean column indicating whether each row's key may be in ``bloom_filter``.

    There are no false negatives, but positives need an exact check. The key types must match those
    passed to ``build_bloom_filter``.
    """
    block, masks = _place()
    may_match = isnotnull(_FILTER_BLOCK_COL)
    for word, mask in masks.items():
        may_match &= col(word).bitwiseAND(mask) != 0
    hashed_df = df.withColumn(_FILTER_HASH_COL, xxhash64(*key))
    joined_df = hashed_df.join(
        broadcast(bloom_filter), block == col(_FILTER_BLOCK_COL), "left"
    )
    return joined_df.withColumn(name, may_match).drop(
        _FILTER_HASH_COL, _FILTER_BLOCK_COL, *_FILTER_WORD_COLS
    )


def split_by_bloom_filter(
    df: DataFrame, key: Sequence[Column | str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``bloom_filter`` and definite non-matches."""
    flagged_df = with_may_match(df, "_may_match", key, bloom_filter)
    candidates_df = flagged_df.filter("_may_match")
    unmatched_df = flagged_df.filter("NOT _may_match")
    return candidates_df.drop("_may_match"), unmatched_df.drop("_may_match")


def _build_duplicate_filter(
    df: DataFrame, key: Sequence[Column | str]
) -> tuple[list[Column], DataFrame]:
    """Return the key's fingerprint expression and a Bloom filter of duplicated fingerprints."""
    fingerprint = shiftrightunsigned(xxhash64(*key), 64 - _FINGERPRINT_BITS)
    duplicates_df = (
        df.groupBy(fingerprint.alias("fingerprint")).count().filter(col("count") > 1)
    )
    return [fingerprint], build_bloom_filter(duplicates_df, ["fingerprint"])


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is definitely unique.

    Only fingerprints are shuffled. ``df`` must be deterministic, because it is scanned to compute
    the fingerprints and again for each output.
    """
    return split_by_bloom_filter(df, *_build_duplicate_filter(df, key))


def with_duplicate_candidate_flag(
    df: DataFrame, name: str, key: Sequence[Column | str]
) -> DataFrame:
    """Add a boolean column that flags possible duplicates.

    Uses the same check as ``split_duplicate_candidates``, but one scan covers both sets of rows.
    """
    return with_may_match(df, name, *_build_duplicate_filter(df, key))
