"""Tests for substring deduplication against a brute-force, set-based reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.phrase_automata import find_repeated_window_starts
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_words,
    numbered,
    words_of,
)


def find_repeated_windows(texts, window):
    """Yield, for each text in order, the start positions of previously seen windows."""
    seen = set()
    for words in map(words_of, texts):
        starts = []
        for start in range(len(words) - window + 1):
            phrase = tuple(words[start : start + window])
            starts += [start] * (phrase in seen)
            seen.add(phrase)
        yield starts


def brute_force(rows, window):
    rows = sorted(rows)
    for (doc_id, text), starts in zip(
        rows, find_repeated_windows([text for _, text in rows], window)
    ):
        words, removed_positions = words_of(text), {
            s + offset for s in starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def make_overlapping_texts(window):
    rng = random.Random(13)
    passage = generate_words(rng, 3 * window)
    long_text = generate_words(rng, 20_000)
    texts = [
        long_text,
        long_text[:9000] + ["changed"] + long_text[9001:],
        ["la"] * (window + 1),
        ["a", "b"] * 90,
    ]
    for _ in range(120):
        start = rng.randint(0, window)
        excerpt = passage[start : start + rng.choice([window - 1, window, 3 * window])]
        texts.append(
            generate_words(rng, rng.randint(0, 25)) + excerpt + generate_words(rng, 9)
        )
    texts += [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(40)]
    return [
        "".join(word + rng.choice([" ", "\n", "\t "]) for word in text)
        for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab  ", max_size=60), min_size=1, max_size=5), st.integers(1, 4)
)
def test_automaton_finds_all_repeated_windows(texts, window):
    words = TokenizedTexts(pa.array(texts))
    expected = [
        offset + s
        for offset, starts in zip(words.first, find_repeated_windows(texts, window))
        for s in starts
    ]
    assert find_repeated_window_starts(words, window).nonzero()[0].tolist() == expected


@pytest.mark.parametrize(
    ("window", "part_rows"), [(20, 256), (20, 3), (6, 10), (1, 50)]
)
def test_removes_exactly_the_words_in_repeated_windows(spark, window, part_rows):
    rows = numbered([*make_overlapping_texts(window), *EDGE_CASE_TEXTS])
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, " ", part_rows
    )
    assert to_sorted_tuples(deduped_df.drop("removed").collect()) == to_sorted_tuples(
        brute_force(rows, window)
    )


def test_preserves_whitespace_and_identical_rows_with_same_id(spark):
    first_doc = (1, "a b c")
    later_doc = (2, " x\n\na  b c\ty\nA b c a b c")
    deduped_df = remove_repeated_passages(
        documents(spark, [first_doc, first_doc, later_doc, (None, "a b c")]), 3
    )
    assert sorted(deduped_df.select("doc_id", "text", "removed").collect()) == [
        *[(1, "a b c", [])] * 2,
        (2, " x\n\ny\nA b c ", [(1, 3), (8, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
