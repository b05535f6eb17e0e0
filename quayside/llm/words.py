"""Tokenize a batch of texts into flat arrays of words and sliding word windows.

A word is a run of bytes other than the space and the control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from quayside.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    mix64,
    get_text_buffers,
)

# An odd multiplier, 2**64 over the golden ratio, that makes a fingerprint depend on word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of a batch of texts, indexed in reading order.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at
    index ``first[t]``. Equal words have equal ``ids``, which are only valid within this batch.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = get_text_buffers(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self.values = to_binary_array(
            self.data[in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def ids(self) -> np.ndarray:
        """Return the dictionary-encoded id of each word."""
        return self.values.dictionary_encode().indices.to_numpy()

    def ids_and_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ``ids`` and, for each id, a 64-bit hash that is stable across batches."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return encoded.indices.to_numpy(), hashes

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the given spans of one or more words, each joined by single spaces."""
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(self.values, empty, space)
        )
        joined = data.tobytes()
        bounds = zip(offsets[starts].tolist(), (offsets[starts + lengths] - 1).tolist())
        return pa.array([joined[start:end] for start, end in bounds], pa.binary())


def get_window_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every window of ``size`` words that lies within one text."""
    return concat_ranges(
        lengths_to_offsets(counts)[:-1], np.maximum(counts - size + 1, 0)
    )


def assign_window_ids(
    word_ids: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Assign ids to windows by exact content, starting at 0 in order of first appearance."""
    if not len(starts):
        return np.empty(0, np.int32)
    windows = np.ascontiguousarray(sliding_window_view(word_ids, size)[starts])
    binary_type = pa.binary(size * windows.itemsize)
    packed = pa.Array.from_buffers(
        binary_type, len(starts), [None, pa.py_buffer(windows)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def hash_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every window of ``size`` words, ignoring text boundaries."""
    n_windows = max(len(word_hashes) - size + 1, 0)
    fingerprints = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        fingerprints *= _HASH_MULTIPLIER
        fingerprints += word_hashes[offset : offset + n_windows]
    return mix64(fingerprints)


def deduplicate_ids_per_text(
    text_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text id, 32-bit id) pairs, sorted by text id and then by id."""
    pairs = np.sort(text_ids << 32 | ids)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_duplicate_candidates(fingerprints: np.ndarray) -> np.ndarray:
    """Return the indices of fingerprints that share their upper 32 bits with another."""
    packed = np.sort(
        fingerprints.view(np.int64) >> 32 << 32 | np.arange(len(fingerprints))
    )
    collisions = np.flatnonzero(np.diff(packed >> 32) == 0)
    is_candidate = np.zeros(len(packed), bool)
    is_candidate[collisions] = is_candidate[collisions + 1] = True
    return packed[is_candidate] & 0xFFFFFFFF


class ShingleSets:
    """The distinct ``size``-word shingles of each text, after ASCII lowercasing.

    A shorter text is padded to one shingle, and a text without words has none. Text ``t`` owns the
    ``sizes[t]`` entries of ``members`` starting at ``first[t]``. Members are collision-free ids
    local to this batch, and ``fingerprints`` maps each id to a hash that is stable across batches.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_ids, hashes = words.ids_and_hashes()
        padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
        word_ids = np.insert(word_ids, np.repeat(words.first[1:], padding), len(hashes))
        hashes = np.append(hashes, np.uint64(0))
        counts = words.counts + padding

        starts = get_window_starts(counts, size)
        self.fingerprints = hash_windows(hashes[word_ids], size)[starts]
        # A shingle's id is the index of one of its windows. Only duplicate candidates are compared.
        shingle_ids = np.arange(len(starts))
        candidates = _find_duplicate_candidates(self.fingerprints)
        window_ids = assign_window_ids(word_ids, starts[candidates], size)
        representatives = np.empty_like(candidates)
        representatives[window_ids] = candidates
        shingle_ids[candidates] = representatives[window_ids]
        text_ids = lengths_to_segment_ids(np.maximum(counts - size + 1, 0))
        text_ids, self.members = deduplicate_ids_per_text(text_ids, shingle_ids)
        self.first = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)

    def of(self, text_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated shingle ids of the given texts."""
        return self.members[concat_ranges(self.first[text_ids], self.sizes[text_ids])]
