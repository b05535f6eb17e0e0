"""Exact token counting with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens. The
second is a per-worker caching encoder that handles table misses. Neither texts nor pre-tokens are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    slices,
    segment_sums,
    get_text_buffers,
)
from quayside.llm.documents import text_or_empty
from quayside.llm.pretokens import (
    CachingEncoder,
    broadcast_tokenizer,
    get_worker_encoder,
)
from quayside.llm.word_merges import TOKEN_ID_DTYPE

# A key stores the pre-token itself (up to 15 bytes, zero-padded) followed by its length, so hash
# collisions cannot cause false hits. A slot's value holds the vote count while the table is being
# built, and the token count afterwards.
_KEY_BYTES = 16
_SLOT_DTYPE = np.dtype([("key", np.uint64, 2), ("value", np.int64)])
_PARTITIONS_PER_TABLE = 16
_TABLES_PER_MERGE = 16
_MIN_VOTES = 3


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table: np.ndarray | None = None
) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes`` and ``n_tokens`` under a byte-level BPE tokenizer.

    No tokens are added, nothing is truncated, and a special string in a text is one token. A null
    text is empty. Every row is counted on its own, also a repeated one or one without an id.

    ``table`` comes from ``frequent_pre_tokens`` for the same tokenizer. It affects only speed, so
    one built on an earlier corpus saves a pass over this one.
    """
    spark = docs.sparkSession
    if table is None:
        table = build_pre_token_table(docs, tokenizer_file)
    count_partition = partial(
        _count_batch_tokens,
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        table=spark.sparkContext.broadcast(table),
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")


def build_pre_token_table(
    docs: DataFrame, tokenizer_file: str, n_slots: int = 2**18
) -> np.ndarray:
    """Build a hash table of token counts for the corpus's frequent pre-tokens.

    Slot collisions are resolved by majority vote. Each task builds a partial table, and these are
    merged by tree aggregation, so the size is ``n_slots`` regardless of corpus size. Each task
    reads only a few partitions, even if the session starts with few cores. This lets the scan use
    executors that are added later and keeps recovery from a lost executor cheap.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    texts = docs.select(text_or_empty().alias("text"))
    n_partitions = texts.rdd.getNumPartitions()
    n_cores = spark.sparkContext.defaultParallelism
    n_tables = max(
        math.ceil(n_partitions / _PARTITIONS_PER_TABLE), min(n_partitions, n_cores), 1
    )
    count_votes = partial(_poll, tokenizer=tokenizer, n_slots=n_slots)
    partial_tables = texts.coalesce(n_tables).mapInArrow(count_votes, "votes binary")
    while n_tables > _TABLES_PER_MERGE:
        n_tables = math.ceil(n_tables / _TABLES_PER_MERGE)
        merge_votes = partial(_merge_partition_votes, n_slots=n_slots)
        partial_tables = partial_tables.repartition(n_tables).mapInArrow(
            merge_votes, "votes binary"
        )

    table = _build_vote_table(partial_tables.toArrow().to_batches(), n_slots)
    is_frequent = table["value"] >= _MIN_VOTES
    table[~is_frequent] = 0
    frequent_pre_tokens = _decode_keys(table["key"][is_frequent])
    table["value"][is_frequent] = _encoded_lengths(
        get_worker_encoder(tokenizer), frequent_pre_tokens
    )
    return table


def _count_batch_tokens(
    batches: Batches, tokenizer: Broadcast, table: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        encoder = get_worker_encoder(tokenizer)
        unique_pre_tokens, indices, doc_offsets = encoder.split(batch["text"])
        keys = _encode_keys(unique_pre_tokens)
        entries = table.value[_hash_to_slots(keys, len(table.value))]
        token_counts = entries["value"]
        is_miss = ~_keys_equal(entries["key"], keys)
        token_counts[is_miss] = _encoded_lengths(
            encoder, unique_pre_tokens.filter(is_miss)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(get_text_buffers(batch["text"])[1]),
                "n_tokens": segment_sums(token_counts[indices], doc_offsets),
            }
        )


def _encoded_lengths(encoder: CachingEncoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        np.diff(get_text_buffers(encoder.encode(pre_tokens))[1])
        // TOKEN_ID_DTYPE.itemsize
    )


def _poll(
    batches: Batches, tokenizer: Broadcast, n_slots: int
) -> Iterator[pa.RecordBatch]:
    table = np.zeros(n_slots, _SLOT_DTYPE)
    for batch in slices(batches):
        unique_pre_tokens, indices, _ = get_worker_encoder(tokenizer).split(
            batch["text"]
        )
        fits_in_key = np.diff(get_text_buffers(unique_pre_tokens)[1]) < _KEY_BYTES
        _apply_majority_votes(
            table,
            _encode_keys(unique_pre_tokens)[fits_in_key],
            np.bincount(indices)[fits_in_key],
        )
    if table["value"].any():
        yield pa.record_batch({"votes": [table.tobytes()]})


def _merge_partition_votes(batches: Batches, n_slots: int) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"votes": [_build_vote_table(batches, n_slots).tobytes()]})


def _build_vote_table(batches: Batches, n_slots: int) -> np.ndarray:
    table = np.zeros(n_slots, _SLOT_DTYPE)
    for batch in batches:
        for votes in batch["votes"]:
            partial_table = np.frombuffer(votes.as_py(), _SLOT_DTYPE)
            _apply_majority_votes(table, partial_table["key"], partial_table["value"])
    return table


def _apply_majority_votes(
    table: np.ndarray, keys: np.ndarray, votes: np.ndarray
) -> None:
    """Update each slot's vote count in place, replacing its key if the count goes negative.

    Votes for the stored key are added, and votes for colliding keys are subtracted.
    """
    slots = _hash_to_slots(keys, len(table))
    is_match = _keys_equal(table["key"][slots], keys)
    np.add.at(table["value"], slots, np.where(is_match, votes, -votes))
    replacements = np.flatnonzero(~is_match & (table["value"][slots] < 0))
    replacements = replacements[np.argsort(votes[replacements])]
    table["key"][slots[replacements]] = keys[replacements]
    table["value"][slots[replacements]] = votes[replacements]


def _encode_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack pre-tokens into fixed-width keys.

    Pre-tokens longer than 15 bytes all get length 16, which never matches a stored key.
    """
    data, offsets = get_text_buffers(pre_tokens)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _decode_keys(keys: np.ndarray) -> pa.Array:
    padded = np.ascontiguousarray(keys).view(np.uint8)
    lengths = padded[:, -1]
    return to_binary_array(
        padded[np.arange(_KEY_BYTES) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0]) + keys[:, 1]) % np.uint64(n_slots)).astype(np.int64)


def _keys_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, 0] == right[:, 0]) & (left[:, 1] == right[:, 1])
