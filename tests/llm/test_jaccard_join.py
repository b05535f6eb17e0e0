"""Tests for PartEnum signatures and the Jaccard join, compared with an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.jaccard_join import (
    find_spanning_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quayside.llm.partenum import compute_signatures
from quayside.llm.words import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_words,
    ascii_lower,
    numbered,
    words_of,
)


def shingles(text, size):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force(rows, shingle_size, threshold_pct):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        n_shared = len(set_a & set_b)
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(set_a) + len(set_b) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id, _ in rows]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return words


def make_near_duplicate_groups():
    """Generate near-duplicate texts.

    Covers variants above and below the similarity threshold, a transitive chain of overlapping
    texts, shared boilerplate and a pair of long documents.
    """
    rng = random.Random(14)
    texts = []
    for n_words in (7, 19, 35, 67, 70, 131, 260):
        base = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 45))
            for _ in range(14)
        ]
        texts += [
            base[: n_words * numerator // 20] for numerator in (15, 16, 17, 18, 19)
        ]
    chain = generate_words(rng, 300)
    texts += [chain[start : start + 60] for start in range(0, 240, 4)]
    boilerplate = generate_words(rng, 60)
    long_doc = generate_words(rng, 20_000)
    texts += [boilerplate + generate_words(rng, rng.randint(2, 20)) for _ in range(90)]
    texts += [long_doc, apply_random_edits(rng, long_doc, 300)]
    return [" ".join(words) for words in texts]


def signatures_by_text(texts, threshold, common_tenths):
    sets = ShingleSets(pa.array(texts), 1)
    keys, text_indices = compute_signatures(
        sets, threshold, sets.fingerprints % np.uint64(10) < common_tenths
    )
    return [set(keys[text_indices == i].tolist()) for i in range(len(texts))]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.integers(30, 100),
    st.floats(0, 1),
    st.integers(0, 10),
    st.uuids(),
)
def test_sets_at_threshold_share_a_signature(
    n_shared, threshold_pct, split_ratio, common_tenths, salt
):
    n_differences = n_shared * (100 - threshold_pct) // threshold_pct
    words = [f"{salt}:{n}" for n in range(n_shared + n_differences)]
    split_index = round(split_ratio * n_differences)
    pair = [" ".join(words[: n_shared + split_index]), " ".join(words[split_index:])]
    # Compute the signatures in separate batches, as separate tasks would.
    signatures_a, signatures_b = (
        signatures_by_text([t], Fraction(threshold_pct, 100), common_tenths)[0]
        for t in pair
    )
    assert signatures_a & signatures_b


def test_disjoint_sets_share_no_signatures():
    texts = [" ".join(f"{i}:{n}" for n in range(20 + i)) for i in range(300)]
    signatures = signatures_by_text(texts, Fraction(4, 5), 0)
    assert len(set().union(*signatures)) == sum(map(len, signatures))


@pytest.mark.parametrize(
    ("size", "percent", "block_bytes"), [(4, 85, 1 << 19), (5, 80, 4000)]
)
def test_groups_match_brute_force(spark, size, percent, block_bytes):
    rows = numbered(
        [
            *make_near_duplicate_groups(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:3],
            "a b",
            "A  b",
            "a b c",
        ]
    )
    rows.append(rows[0])
    docs_df = documents(spark, [*rows, (None, "a b")])
    result_df = find_near_duplicate_groups(docs_df, size, percent / 100, block_bytes)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force(rows, size, percent)
    )


def test_spanning_edges_meet_threshold_and_connect_every_group(spark):
    rows = numbered(
        [*make_near_duplicate_groups(), *EDGE_CASE_TEXTS, *["the same few words"] * 200]
    )
    docs_df = documents(spark, [*rows, rows[0], (None, "one")])
    edges = find_spanning_edges(docs_df, block_bytes=4000).collect()
    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, n_shared, n_union, similarity in edges:
        assert a < b and (n_shared, n_union) == (
            len(sets[a] & sets[b]),
            len(sets[a] | sets[b]),
        )
        assert similarity == n_shared / n_union >= 0.8
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    assert [(i, len(sets[i]), min(groups[i])) for i, _ in rows] == brute_force(
        rows, 5, 80
    )
    assert len(set(edges)) == len(edges) < 3 * len(rows)


def test_drop_near_duplicates_keeps_first_full_row_per_group(spark):
    words = generate_words(random.Random(15), 50)
    near_duplicates = [(3, " ".join(words), "en"), (4, " ".join(words[1:]), "fr")]
    docs_df = documents(
        spark, [*near_duplicates, near_duplicates[0], (5, None), (6, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "lang").collect()) == [
        (3, "en"),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert find_spanning_edges(documents(spark, [])).collect() == []
