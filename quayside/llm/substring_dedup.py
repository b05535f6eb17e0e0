"""Exact substring deduplication with sharded Aho-Corasick automata.

A window's *anchor* (its minimizer) is the smallest fingerprint among the word n-grams it contains.
Identical windows have the same anchor and adjacent windows usually share one, so anchors serve both
as a prefilter on the corpus and as the shard key that assigns each window to an automaton:

1. Count anchors across all documents. A window with a unique anchor cannot be a duplicate.
2. Shuffle the passage around each duplicate anchor to that anchor's shard.
3. In each shard, verify duplicate phrases by exact comparison, compile them into an automaton, and
   stream the passages through it in document order to locate every occurrence.
4. Remove all but the first occurrence of each phrase from the documents.

Fingerprints are used only for routing. A hash collision shuffles an extra passage but does not
affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, pmod, struct, when, xxhash64

from quayside.llm.arrays import (
    Batches,
    spans_to_mask,
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    slices,
    segment_sums,
    slice_by_group,
)
from quayside.llm.documents import select_texts
from quayside.llm.grouping import (
    OCCURRENCES_SCHEMA,
    aggregate_occurrences,
    find_duplicate_keys,
)
from quayside.llm.phrase_automata import find_repeated_window_starts
from quayside.llm.words import TokenizedTexts, hash_windows, get_window_starts

# Approximate passage bytes per automaton, sized so that the automaton fits in the CPU cache.
_AUTOMATON_BYTES = 256 << 10

_PASSAGES_SCHEMA = "anchor long, n_parts long, doc_id long, start long, text binary"
_MATCHES_SCHEMA = "doc_id long, start long, n_windows long, claim binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start long, length long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    separator: str | None = None,
    part_rows: int = 256,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by document id, then by start position, and windows are compared on the
    original input. Each output row has the ``doc_id``, the remaining ``text``, the original word
    count ``n_words``, ``n_removed``, and the ``removed`` spans as start word and length. Remaining
    words keep their whitespace, or are joined with ``separator`` if one is given.

    A skewed anchor with more than ``part_rows`` occurrences is salted across several shards. Each
    shard then emits its local first occurrence of a window as a candidate (a *claim*), and the
    earliest candidate across shards is kept.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows
    are treated as one document rather than as copies, so each gets the same result. Rows with a
    null id are dropped, and empty input returns no rows.
    """
    if window < 1 or part_rows < 1:
        raise ValueError("The window and the rows per part must be positive.")
    texts = select_texts(docs)
    duplicate_anchors = find_duplicate_keys(
        texts.mapInArrow(partial(_emit_anchors, window=window), OCCURRENCES_SCHEMA)
    )
    anchors_by_doc = duplicate_anchors.groupBy("doc_id").agg(
        collect_list(struct("key", ceil(col("total") / part_rows))).alias("anchors")
    )
    passages = texts.join(anchors_by_doc, "doc_id").mapInArrow(
        partial(_extract_passages, window=window), _PASSAGES_SCHEMA
    )

    salt = pmod(xxhash64("doc_id"), col("n_parts"))
    keyed_passages = passages.select(
        xxhash64("anchor", salt).alias("shard"),
        (col("n_parts") > 1).alias("is_dealt"),
        "doc_id",
        "start",
        "text",
    )
    shards = keyed_passages.repartition("shard").sortWithinPartitions("shard")
    matches = shards.mapInArrow(
        partial(_find_duplicate_windows, window=window), _MATCHES_SCHEMA
    )

    spans = (
        _resolve_first_occurrences(matches)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_windows")).alias("spans"))
    )
    remove_spans = partial(_remove_spans, window=window, separator=separator)
    return texts.join(spans, "doc_id", "left").mapInArrow(remove_spans, _RESULT_SCHEMA)


def _resolve_first_occurrences(matches: DataFrame) -> DataFrame:
    """Keep the earliest candidate per ``claim``, plus every distinct row with a null ``claim``."""
    span = struct("doc_id", "start", "n_windows")
    groups = matches.groupBy("claim", when(col("claim").isNull(), span))
    return groups.agg(F.min(span).alias("place")).select("place.*")


class _AnchorRuns:
    """Runs of consecutive windows sharing an anchor, with their text index, start word and length.

    ``counts`` is the number of distinct anchor positions in each run. Windows that share an anchor
    position cannot be identical, so a run can contain duplicates only if its count exceeds one.
    """

    def __init__(self, words: TokenizedTexts, window: int) -> None:
        ngram_size = -(-window // 3)
        word_ids, hashes = words.ids_and_hashes()
        fingerprints = hash_windows(hashes[word_ids], ngram_size)
        starts = get_window_starts(words.counts, window)
        anchors = _sliding_minimum(fingerprints, window - ngram_size + 1)[starts]
        text_ids = lengths_to_segment_ids(np.maximum(words.counts - window + 1, 0))
        run_starts = find_run_starts(anchors, text_ids)
        self.anchors = anchors[run_starts]
        self.texts = text_ids[run_starts]
        self.starts = starts[run_starts]
        self.n_windows = np.diff(run_starts, append=len(starts))
        anchors_passed = lengths_to_offsets(fingerprints[starts] == anchors)
        self.counts = (
            1
            + anchors_passed[run_starts + self.n_windows - 1]
            - anchors_passed[run_starts]
        )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _emit_anchors(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        runs = _AnchorRuns(TokenizedTexts(batch["text"]), window)
        yield aggregate_occurrences(
            runs.anchors, batch["doc_id"].to_numpy()[runs.texts], runs.counts
        )


def _extract_passages(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = TokenizedTexts(batch["text"])
        runs = _AnchorRuns(words, window)
        duplicate_anchors, n_parts = batch["anchors"].flatten().flatten()
        match_indices = pc.index_in(runs.anchors.view(np.int64), duplicate_anchors)
        is_match = match_indices.is_valid().to_numpy(zero_copy_only=False)
        text_ids = runs.texts[is_match]
        starts = runs.starts[is_match]
        yield pa.record_batch(
            {
                "anchor": runs.anchors[is_match].view(np.int64),
                "n_parts": n_parts.take(match_indices.drop_null()),
                "doc_id": batch["doc_id"].take(text_ids),
                "start": starts - words.first[text_ids],
                "text": words.phrases(starts, runs.n_windows[is_match] + window - 1),
            }
        )


def _find_duplicate_windows(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows to remove, plus first-occurrence candidates for salted anchors.

    Candidates are included in the runs. One that proves to be the global first occurrence exempts
    its window from removal.
    """
    for shard in slice_by_group(batches, "shard", _AUTOMATON_BYTES):
        doc_ids = shard["doc_id"].to_numpy()
        starts = shard["start"].to_numpy()
        order = np.lexsort((starts, doc_ids))
        order = order[find_run_starts(doc_ids[order], starts[order])]
        words = TokenizedTexts(shard["text"].take(order))
        passage_ids = lengths_to_segment_ids(words.counts)
        is_duplicate = find_repeated_window_starts(words, window)

        is_salted = shard["is_dealt"].to_numpy(zero_copy_only=False)[order]
        candidates = get_window_starts(words.counts, window)
        candidates = candidates[
            is_salted[passage_ids[candidates]] & ~is_duplicate[candidates]
        ]
        is_duplicate[candidates] = True
        run_starts, run_lengths = _find_runs(is_duplicate, passage_ids)

        positions = np.concatenate([run_starts, candidates])
        row_indices = order[passage_ids[positions]]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_indices],
                "start": starts[row_indices]
                + positions
                - words.first[passage_ids[positions]],
                "n_windows": np.concatenate([run_lengths, np.zeros_like(candidates)]),
                "claim": pa.concat_arrays(
                    [
                        pa.nulls(len(run_starts), pa.binary()),
                        words.phrases(candidates, window),
                    ]
                ),
            }
        )


def _remove_spans(
    batches: Batches, window: int, separator: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = TokenizedTexts(batch["text"])
        is_removed = _build_removal_mask(words, batch["spans"], window)
        text_ids = lengths_to_segment_ids(words.counts)
        run_starts, run_lengths = _find_runs(is_removed, text_ids)
        runs = pa.StructArray.from_arrays(
            [run_starts - words.first[text_ids[run_starts]], run_lengths],
            ["start", "length"],
        )
        run_offsets = np.searchsorted(run_starts, words.first).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": _build_remaining_text(words, is_removed, separator)
                .cast(pa.binary())
                .view(pa.utf8()),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.first),
                "removed": pa.ListArray.from_arrays(run_offsets, runs),
            }
        )


def _build_removal_mask(
    words: TokenizedTexts, spans: pa.ListArray, window: int
) -> np.ndarray:
    """Return a mask of the words covered by the spans' windows.

    A span with zero windows marks a global first occurrence, whose window is excluded.
    """
    starts, n_windows = (field.to_numpy() for field in spans.flatten().flatten())
    text_ids = lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    in_bounds = starts + np.maximum(n_windows, 1) + window - 1 <= words.counts[text_ids]
    starts = (starts + words.first[text_ids])[in_bounds]
    n_windows = n_windows[in_bounds]
    is_duplicate = spans_to_mask(starts, starts + n_windows, len(words))
    is_duplicate[starts[n_windows == 0]] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    return spans_to_mask(duplicate_starts, duplicate_starts + window, len(words))


def _build_remaining_text(
    words: TokenizedTexts, is_removed: np.ndarray, separator: str | None
) -> pa.Array:
    if separator is not None:
        remaining_offsets = lengths_to_offsets(~is_removed)[words.first]
        remaining_words = pa.LargeListArray.from_arrays(
            remaining_offsets, words.values.filter(~is_removed)
        )
        return pc.binary_join(
            remaining_words, pa.scalar(separator.encode(), pa.large_binary())
        )
    text_ends = np.repeat(words.text_offsets[1:], words.counts)
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:], text_ends
    )
    keep_mask = ~spans_to_mask(
        words.starts[is_removed], whitespace_ends[is_removed], len(words.data)
    )
    return to_binary_array(
        words.data[keep_mask], lengths_to_offsets(keep_mask)[words.text_offsets]
    )


def _find_runs(mask: np.ndarray, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values, split at text boundaries."""
    run_starts = find_run_starts(mask, text_ids)
    return (
        run_starts[mask[run_starts]],
        np.diff(run_starts, append=len(mask))[mask[run_starts]],
    )
