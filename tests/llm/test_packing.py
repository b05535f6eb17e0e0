"""Tests for best-fit packing, using a linear-scan reference and document round trips."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.packing import OpenBins, Piece, pack_best_fit, pack_sequences
from quayside.llm.pretokens import resolve_tokenizer_path
from quayside.llm.word_merges import TOKEN_ID_DTYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered, prose

CAPACITY, END = 64, 2


def reference_best_fit(lengths, max_open):
    closed_loads, open_loads = [], []
    for length in lengths:
        load = max(
            (load for load in open_loads if load + length <= CAPACITY), default=0
        )
        if load:
            open_loads.remove(load)
        open_loads.append(load + length)
        if max(open_loads) == CAPACITY or len(open_loads) > max_open:
            closed_loads.append(max(open_loads))
            open_loads.remove(closed_loads[-1])
    return closed_loads + sorted(open_loads, reverse=True)


@given(st.lists(st.integers(1, CAPACITY), max_size=80), st.integers(1, 6))
def test_open_bins_selects_best_fit_and_closes_fullest_bin(lengths, max_open):
    bins = OpenBins(CAPACITY, max_open)
    closed_bins = [
        bins.place(Piece(0, 0, 0, length, b"")) for length in lengths
    ] + bins.close_all()
    loads = [sum(piece.length for piece in pieces) for pieces in closed_bins if pieces]
    assert loads == reference_best_fit(lengths, max_open)


def get_bin_loads(lengths, max_open, lookahead):
    pieces = (Piece(0, 0, 0, length, b"") for length in lengths)
    bins = pack_best_fit(pieces, CAPACITY, max_open, lookahead)
    return (sum(piece.length for piece in pieces) for pieces in bins)


@given(
    st.lists(st.integers(1, CAPACITY), max_size=80),
    st.integers(1, 6),
    st.integers(1, 9),
)
def test_buffered_pieces_are_placed_longest_first(lengths, max_open, lookahead):
    windows = (
        lengths[start : start + lookahead]
        for start in range(0, len(lengths), lookahead)
    )
    ordered = [length for window in windows for length in sorted(window, reverse=True)]
    assert list(get_bin_loads(lengths, max_open, lookahead)) == reference_best_fit(
        ordered, max_open
    )


def test_lookahead_reduces_bin_count():
    lengths = [24] * 4 + [40] * 4
    assert len(list(get_bin_loads(lengths, 8, lookahead=1))) == 6
    assert list(get_bin_loads(lengths, 8, lookahead=8)) == [CAPACITY] * 4


def test_input_is_consumed_lazily_up_to_lookahead():
    lengths = iter([CAPACITY // 2] * 100)
    assert next(get_bin_loads(lengths, 4, lookahead=10)) == CAPACITY
    assert len(list(lengths)) == 90


def run_packing(spark, rows):
    return pack_sequences(
        documents(spark, rows), resolve_tokenizer_path(), CAPACITY, END, 16
    ).collect()


def test_documents_round_trip_through_densely_packed_sequences(spark, library_ids):
    rng = random.Random(3)
    boundary_texts = [" a" * (CAPACITY - 1), " a" * CAPACITY, " a" * (2 * CAPACITY - 1)]
    typical_texts = [prose(rng, rng.randint(1, 40)) for _ in range(400)]
    rows = numbered(
        [*EDGE_CASE_TEXTS, *boundary_texts, prose(rng, 5000), *typical_texts]
    )
    sequences = run_packing(spark, rows)
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id].append(
                (piece.piece, piece.start, ids[piece.offset : offset])
            )
        assert offset == len(ids) == sequence.n_tokens <= CAPACITY

    for doc_id, text in rows:
        reassembled_ids = []
        for i, (piece_index, start, ids) in enumerate(sorted(pieces_by_doc[doc_id])):
            assert (piece_index, start) == (i, len(reassembled_ids))
            assert i == 0 or len(ids) == CAPACITY
            reassembled_ids += ids
        assert reassembled_ids == [*library_ids(text), END]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.96 * CAPACITY * len(
        sequences
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    sequences = run_packing(spark, [(1, "a"), (1, "a"), (None, None)])
    pieces = [(piece.doc_id, piece.length) for row in sequences for piece in row.pieces]
    assert sorted(pieces, key=repr) == [(1, 2), (1, 2), (None, 1)]
    assert run_packing(spark, []) == []
