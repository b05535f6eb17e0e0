"""PartEnum signatures: any two sets that meet the similarity threshold share at least one.

This follows Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Sets
with Jaccard similarity ``t`` differ in at most ``k = n (1 - t) / t`` elements, where ``n`` is the
smaller size. They are compared in the size band of the smaller set. For each band, the domain is
hash-partitioned into more than ``k / 2`` groups of three parts each. Some group then has at most
one difference, so the sets agree on two of its parts. Each pair of parts in a group is a signature.

Using more groups than required lets a set skip signatures that would produce false positives:
empty ones and those made of boilerplate. All sets rank signatures the same way, and each selects
its top-ranked ones until ``k`` differences can no longer invalidate them all. The highest-ranked
signature that two similar sets have in common is therefore selected by both.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from quayside.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from quayside.llm.words import ShingleSets

_PARTS_PER_GROUP = 3
_GROUP_COUNT_FACTOR = 1.5
# Weight of a rare element relative to a common one when ranking signatures.
_RARE_WEIGHT = 16
_WEIGHT_BITS, _SLOT_BITS = 10, 32


def compute_signatures(
    sets: ShingleSets, threshold: Fraction, is_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit signatures of a batch of sets and the set index of each signature.

    ``is_common`` is a mask indexed by element id. It must depend only on the element; it then
    affects the number of false positives but never causes a false negative.
    """
    set_ids, bands = _assign_size_bands(sets.sizes, threshold)
    band_max_distances = _max_hamming_distances(1 << bands, threshold)
    n_groups = np.ceil(_GROUP_COUNT_FACTOR * (band_max_distances + 1) / 2).astype(
        np.int64
    )
    n_slots = _PARTS_PER_GROUP * n_groups
    slot_offsets = lengths_to_offsets(n_slots)

    element_ids = sets.of(set_ids)
    sizes = sets.sizes[set_ids]
    fingerprints = sets.fingerprints[element_ids]
    local_part_ids = (fingerprints >> np.uint64(33)).astype(np.int64) * np.repeat(
        n_slots, sizes
    ) >> 31
    part_ids = np.repeat(slot_offsets[:-1], sizes) + local_part_ids
    part_hashes = np.zeros(slot_offsets[-1], np.uint64)
    np.add.at(part_hashes, part_ids, fingerprints)
    weights = np.bincount(
        part_ids, np.where(is_common[element_ids], 1, _RARE_WEIGHT), slot_offsets[-1]
    )

    max_distances = np.minimum(
        _max_hamming_distances(sizes, threshold), band_max_distances
    )
    selected = _select_signature_slots(
        _leave_one_out_sums(weights.astype(np.int64)), n_slots, max_distances
    )
    segment_ids = lengths_to_segment_ids(n_slots)[selected]
    salts = mix64(
        (
            bands[segment_ids] << _SLOT_BITS | selected - slot_offsets[segment_ids]
        ).astype(np.uint64)
    )
    return (
        mix64(_leave_one_out_sums(part_hashes).ravel()[selected] + salts),
        set_ids[segment_ids],
    )


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-empty set with its own band and every lower band that may hold a similar set.

    Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``.
    """
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    min_band, max_band = (
        np.frexp(size - 1)[1].astype(np.int64) for size in (min_match_sizes, sizes)
    )
    n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
    return lengths_to_segment_ids(n_bands), concat_ranges(min_band, n_bands)


def _max_hamming_distances(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _leave_one_out_sums(part_values: np.ndarray) -> np.ndarray:
    """For each part, sum the values of the other parts in its group."""
    groups = part_values.reshape(-1, _PARTS_PER_GROUP)
    return sum(groups.T)[:, None] - groups


def _select_signature_slots(
    weights: np.ndarray, n_slots: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Select each set's highest-weight signatures.

    Selection stops once invalidating them all would take more than ``max_distances`` differences.
    One difference invalidates all but one of a group's signatures, so the first and last selected
    from a group each cost one difference, and those in between cost none.
    """
    max_weight = (1 << _WEIGHT_BITS) - 1
    inverted_weights = max_weight - np.minimum(weights, max_weight)
    ranks = inverted_weights << _SLOT_BITS | np.arange(weights.size).reshape(
        weights.shape
    )
    min_rank = np.minimum.reduce(list(ranks.T))
    max_rank = np.maximum.reduce(list(ranks.T))
    costs = ((ranks == min_rank[:, None]) | (ranks == max_rank[:, None])).ravel()

    segment_ids = lengths_to_segment_ids(n_slots)
    order = np.sort(segment_ids << (_WEIGHT_BITS + _SLOT_BITS) | ranks.ravel()) % (
        1 << _SLOT_BITS
    )
    cumulative_cost = lengths_to_offsets(costs[order])
    cost_before = (
        cumulative_cost[:-1]
        - cumulative_cost[lengths_to_offsets(n_slots)[:-1]][segment_ids]
    )
    return order[cost_before <= max_distances[segment_ids]]
