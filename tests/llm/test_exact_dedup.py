"""Tests for radix deduplication, compared with a dictionary-based reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import trim

from quayside.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    ascii_lower,
    numbered,
    prose,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return [
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    ]


@pytest.mark.parametrize("first_digit_bytes", [1, 256])
def test_duplicate_groups_match_reference(spark, first_digit_bytes):
    long_text = prose(random.Random(4), 12_000)
    # These end at, just before or just after a radix digit boundary, or are split mid-character.
    prefixes = [f"a{'é' * 200}"[:n] for n in (1, 2, 8, 9, 10)] + [
        "b" * n for n in (255, 256, 257)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *prefixes * 2,
        long_text,
        long_text.swapcase(),
        long_text,
        long_text + "x",
        *["hot"] * 40,
    ]
    rows = [*numbered(texts), (999, "twice"), (999, "twice")]
    docs_df = documents(spark, [*rows, (None, "hot")])
    result_df = find_exact_duplicates(docs_df, first_digit_bytes=first_digit_bytes)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        reference_exact_dedup(rows)
    )


def test_supports_custom_normalizer_and_passthrough_columns(spark):
    docs_df = documents(spark, [(1, " a", "en"), (2, "a ", "fr"), (3, "A", None)])
    result_df = find_exact_duplicates(docs_df, trim, carry=["lang", "kept"]).select(
        "doc_id", "lang", "kept"
    )
    assert to_sorted_tuples(result_df.collect()) == [
        (1, "en", False),
        (2, "fr", True),
        (3, None, True),
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "A", "en"), (3, None), (4, ""), (5, "b"), (5, "b")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text", "lang").collect()
    ) == [
        (2, "A", "en"),
        (4, "", None),
        (5, "b", None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
