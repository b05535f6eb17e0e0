"""Verify and locate repeated phrases within one substring deduplication shard."""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np

from quayside.llm.arrays import spans_to_mask, lengths_to_segment_ids
from quayside.llm.words import TokenizedTexts, assign_window_ids, get_window_starts

# The automaton scans a node's edges linearly and frees its nodes recursively, so keep the
# alphabet small and the phrase length bounded. Longer passages are split into several phrases.
_BITS_PER_SYMBOL = 6
_MAX_WINDOWS_PER_PHRASE = 256


def find_repeated_window_starts(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return a mask of the words that start a window already seen earlier in these texts."""
    word_ids = words.ids()
    text_ids = lengths_to_segment_ids(words.counts)
    window_starts = get_window_starts(words.counts, window)
    phrase_starts, n_windows = _find_repeated_phrases(
        word_ids, text_ids, window_starts, window
    )
    if not len(phrase_starts):
        return np.zeros(len(words), bool)
    lengths = n_windows + window - 1
    phrase_ids, match_starts = _match_phrases(word_ids, phrase_starts, lengths)
    in_one_text = (
        text_ids[match_starts] == text_ids[match_starts + lengths[phrase_ids] - 1]
    )
    phrase_ids = phrase_ids[in_one_text]
    match_starts = match_starts[in_one_text]

    first_occurrence = np.full(len(phrase_starts), len(words))
    np.minimum.at(first_occurrence, phrase_ids, match_starts)
    is_repeat = match_starts > first_occurrence[phrase_ids]
    return spans_to_mask(
        match_starts[is_repeat],
        (match_starts + n_windows[phrase_ids])[is_repeat],
        len(words),
    )


def _find_repeated_phrases(
    word_ids: np.ndarray, text_ids: np.ndarray, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the window count for each repeated phrase.

    A phrase is a chain of windows that only ever occur consecutively, so every occurrence of a
    repeated window falls within an occurrence of exactly one phrase.
    """
    window_ids = assign_window_ids(word_ids, window_starts, window)
    counts = np.bincount(window_ids)
    # Window ids are assigned in order of first appearance, so a chain has consecutive ids.
    is_consecutive = (np.diff(window_ids) == 1) & (
        np.diff(text_ids[window_starts]) == 0
    )
    n_consecutive = np.bincount(window_ids[:-1][is_consecutive], minlength=len(counts))[
        :-1
    ]
    is_phrase_start = np.arange(len(counts)) % _MAX_WINDOWS_PER_PHRASE == 0
    is_phrase_start[1:] |= (n_consecutive != counts[:-1]) | (
        n_consecutive != counts[1:]
    )
    first_window_ids = np.flatnonzero(is_phrase_start)
    is_repeated = counts[first_window_ids] > 1
    positions = np.empty(len(counts), np.int64)
    positions[window_ids] = window_starts
    return (
        positions[first_window_ids[is_repeated]],
        np.diff(first_window_ids, append=len(counts))[is_repeated],
    )


def _match_phrases(
    word_ids: np.ndarray, phrase_starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Search all words with Aho-Corasick and return each match's phrase id and start position."""
    symbols, width = _encode_word_ids(word_ids)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    bounds = zip(
        (phrase_starts * width).tolist(), ((phrase_starts + lengths) * width).tolist()
    )
    for phrase_id, (start, end) in enumerate(bounds):
        automaton.add_word(symbols[start:end], phrase_id)
    automaton.make_automaton()
    matches = np.fromiter(chain.from_iterable(automaton.iter(symbols)), np.int64)
    end_indices = matches[0::2]
    phrase_ids = matches[1::2]
    return phrase_ids, (end_indices + 1) // width - lengths[phrase_ids]


def _encode_word_ids(word_ids: np.ndarray) -> tuple[str, int]:
    """Encode word ids as fixed-width symbol sequences and return the string and the width.

    Each position within a word uses its own symbol range, so a match cannot start mid-word.
    """
    width = max(-(-int(word_ids.max()).bit_length() // _BITS_PER_SYMBOL), 1)
    positions = np.arange(width, dtype=np.int32)
    base = 1 << _BITS_PER_SYMBOL
    codes = (word_ids[:, None] >> (positions * _BITS_PER_SYMBOL)) % base + (
        positions + 1
    ) * base
    return codes.astype("<u2").tobytes().decode("utf-16-le"), width
