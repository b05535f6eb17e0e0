"""Pack tokenized documents into training sequences with bounded-space online best-fit packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from quayside.llm.arrays import SLICE_BYTES, Batches, lengths_to_offsets, slices
from quayside.llm.documents import text_or_empty
from quayside.llm.pretokens import broadcast_tokenizer, get_worker_encoder
from quayside.llm.word_merges import TOKEN_ID_DTYPE

_SEQUENCE_SCHEMA = (
    "n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id long, piece int, start long, length long, offset long>>"
)


class Piece(NamedTuple):
    """A document chunk with index ``piece``, holding ``length`` token ids from offset ``start``."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """A pool of at most ``max_open`` partially filled sequences.

    Bit ``f`` of a bitset is set if an open bin has exactly ``f`` free slots, so finding either the
    best-fit bin for a piece or the fullest bin takes a single lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._by_free_space: dict[int, list[list[Piece]]] = defaultdict(list)
        self._bitset = 0
        self._n_open = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best-fit bin and return the bin closed as a result, if any."""
        free_space = self._tightest(piece.length)
        pieces, free_space = (
            ([], self._capacity)
            if free_space is None
            else (self._take(free_space), free_space)
        )
        pieces.append(piece)
        free_space -= piece.length
        if free_space == 0:
            return pieces
        self._by_free_space[free_space].append(pieces)
        self._bitset |= 1 << free_space
        self._n_open += 1
        return self._take(self._tightest(0)) if self._n_open > self._max_open else None

    def close_all(self) -> list[list[Piece]]:
        """Close and return the remaining bins, fullest first."""
        return [self._take(self._tightest(0)) for _ in range(self._n_open)]

    def _tightest(self, min_space: int) -> int | None:
        candidate_bits = self._bitset >> min_space
        return (
            min_space + (candidate_bits & -candidate_bits).bit_length() - 1
            if candidate_bits
            else None
        )

    def _take(self, free_space: int) -> list[Piece]:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int, lookahead: int
) -> Iterator[list[Piece]]:
    """Yield bins as they close, placing each buffer of ``lookahead`` pieces longest first."""
    bins = OpenBins(capacity, open_bins)
    pieces = iter(pieces)
    while buffer := list(islice(pieces, lookahead)):
        buffer.sort(key=attrgetter("length"), reverse=True)
        yield from filter(None, map(bins.place, buffer))
    yield from bins.close_all()


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    open_bins: int = 1024,
    lookahead: int | None = None,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds
    the capacity: the first piece holds the remainder and the rest are full. Each task streams its
    partition with at most ``open_bins`` unfinished sequences, so no shuffle is needed. Pass a
    materialized table so that a retried task sees the same row order.

    Up to ``lookahead`` pieces are buffered so that short pieces can fill the gaps left by long
    ones. It defaults to ``open_bins``, because a much larger buffer would evict bins before the
    short pieces reach them. With a value of 1, pieces are placed strictly in arrival order.

    Each output row is one sequence, with a unique ``sequence_id``, ``n_tokens``, ``token_ids`` as
    little-endian unsigned 32-bit integers, and ``pieces``. Each piece maps a document's token range
    (``doc_id``, ``piece``, ``start``, ``length``) to its ``offset`` in the sequence.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates,
    and a row with a null id produces pieces with a null id. Empty input returns no sequences.
    """
    lookahead = open_bins if lookahead is None else lookahead
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError(
            "The capacity, the open bins and the lookahead must be positive."
        )
    pack_partition = partial(
        _pack_partition,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        capacity=capacity,
        end_id=end_id,
        open_bins=open_bins,
        lookahead=lookahead,
    )
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sequence_id = monotonically_increasing_id().alias("sequence_id")
    return texts_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).select(
        sequence_id, "*"
    )


def _pack_partition(
    batches: Batches,
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    open_bins: int,
    lookahead: int,
) -> Iterator[pa.RecordBatch]:
    pieces = _tokenize_to_pieces(batches, tokenizer, capacity, end_id)
    closed_bins = pack_best_fit(pieces, capacity, open_bins, lookahead)
    bins_per_batch = max(SLICE_BYTES // (capacity * TOKEN_ID_DTYPE.itemsize), 1)
    while bins := list(islice(closed_bins, bins_per_batch)):
        yield _build_sequence_batch(bins)


def _tokenize_to_pieces(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[Piece]:
    for batch in slices(batches):
        token_ids, offsets = get_worker_encoder(tokenizer).token_ids(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield from _split_document(doc_id, token_ids[start:end], capacity)


def _split_document(
    doc_id: int | None, token_ids: np.ndarray, capacity: int
) -> Iterator[Piece]:
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
        yield Piece(
            doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
        )


def _build_sequence_batch(bins: list[list[Piece]]) -> pa.RecordBatch:
    doc_ids, piece_indices, starts, lengths, _ = zip(
        *(piece for pieces in bins for piece in pieces)
    )
    n_pieces = list(map(len, bins))
    bin_offsets = lengths_to_offsets(n_pieces)
    token_offsets = lengths_to_offsets(lengths)
    fields = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "piece": pa.array(piece_indices, pa.int32()),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array(lengths, pa.int64()),
        "offset": pa.array(
            token_offsets[:-1] - np.repeat(token_offsets[bin_offsets[:-1]], n_pieces)
        ),
    }
    piece_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {
            "n_tokens": np.diff(token_offsets[bin_offsets]),
            "token_ids": [b"".join(piece.ids for piece in pieces) for pieces in bins],
            "pieces": pa.ListArray.from_arrays(
                bin_offsets.astype(np.int32), piece_structs
            ),
        }
    )
