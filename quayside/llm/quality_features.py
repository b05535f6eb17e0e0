"""Language-agnostic text features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import lengths_to_segment_ids, segment_sums
from quayside.llm.words import (
    TokenizedTexts,
    deduplicate_ids_per_text,
    assign_window_ids,
    get_window_starts,
)

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
WORD_CLASSES = (
    "short_words",
    "non_words",
    "doubled_words",
    "reused_words",
    "reused_phrases",
)
FEATURES = (*BYTE_CLASSES, *WORD_CLASSES, "log_words", "log_word_bytes")

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
_LETTERS = (
    BYTE_CLASSES["lower_case"] + BYTE_CLASSES["upper_case"] + BYTE_CLASSES["non_ascii"]
)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using the full text.

    Class features are fractions of the byte or word count. A square-root transform spreads out
    the small values that distinguish prose from low-quality text.
    """
    words = TokenizedTexts(texts)
    n_bytes = np.diff(words.text_offsets)
    n_words = words.counts
    histogram = np.bincount(
        lengths_to_segment_ids(n_bytes) * 256 + words.data, minlength=256 * len(texts)
    )
    histogram = histogram.reshape(len(texts), 256)
    class_counts = [
        histogram[:, list(byte_values)].sum(axis=1)
        for byte_values in BYTE_CLASSES.values()
    ]
    fractions = [count / np.maximum(n_bytes, 1) for count in class_counts]
    fractions += [
        count / np.maximum(n_words, 1) for count in _count_word_classes(words)
    ]
    length_features = [np.log1p(n_words), np.log1p(n_bytes / np.maximum(n_words, 1))]
    return np.column_stack([*np.sqrt(fractions), *length_features])


def _count_word_classes(words: TokenizedTexts) -> list[np.ndarray]:
    """Return per-text counts for each of the ``WORD_CLASSES``."""
    word_ids = words.ids()
    text_ids = lengths_to_segment_ids(words.counts)
    is_letter = np.isin(np.arange(256), list(_LETTERS))
    starts_with_letter = is_letter[words.data[words.starts]]
    is_short = starts_with_letter & (words.ends - words.starts <= _SHORT_WORD_BYTES)
    is_doubled = np.zeros(len(words), bool)
    is_doubled[1:] = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ngram_ids = assign_window_ids(
        word_ids, get_window_starts(words.counts, _PHRASE_WORDS), _PHRASE_WORDS
    )
    return [
        segment_sums(is_short, words.first),
        segment_sums(~starts_with_letter, words.first),
        segment_sums(is_doubled, words.first),
        _count_repeated_ids(word_ids, words.counts),
        _count_repeated_ids(ngram_ids, np.maximum(words.counts - _PHRASE_WORDS + 1, 0)),
    ]


def _count_repeated_ids(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the ids in each text that already occurred earlier in that text."""
    text_ids, _ = deduplicate_ids_per_text(lengths_to_segment_ids(counts), ids)
    return counts - np.bincount(text_ids, minlength=len(counts))
