"""Tests for pre-tokenization and token counts against the tokenizer library run on full texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import pretokens, token_counts
from quayside.llm.pretokens import (
    broadcast_tokenizer,
    resolve_tokenizer_path,
    get_worker_encoder,
)
from quayside.llm.token_counts import count_tokens, build_pre_token_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    numbered,
    prose,
)
from tests.support import get_final_plan

FRAGMENTS = st.sampled_from(
    [*"'  \n\t\u00a0\u2028.sd1é世\u0301", "'ll", "<|endoftext|>", "<|"]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join)


@pytest.fixture(scope="module")
def encoder(spark):
    return get_worker_encoder(broadcast_tokenizer(spark, resolve_tokenizer_path()))


def encode_and_check_cache(encoder, texts):
    """Return each text's token IDs, asserting they match encoding every pre-token via the cache."""
    ids, offsets = encoder.token_ids(pa.array(texts, pa.string()))
    distinct_pre_tokens, indices, _ = encoder.split(pa.array(texts, pa.string()))
    assert (
        b"".join(encoder.encode(distinct_pre_tokens).take(indices).to_pylist())
        == ids.tobytes()
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_pre_tokens_match_library_ids(encoder, library_ids, texts):
    assert encode_and_check_cache(encoder, texts) == list(map(library_ids, texts))


def test_every_bmp_character_is_tokenized_like_library(encoder, library_ids):
    characters = (chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    text = "".join(f"a{c}1{c}.{c}  {c}'s" for c in characters)
    assert encode_and_check_cache(encoder, [text]) == [library_ids(text)]


def test_cache_size_is_bounded(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_ENTRIES", 200)
    rng = random.Random(1)
    for _ in range(30):
        text = prose(rng, 100)
        assert encode_and_check_cache(encoder, [text]) == [library_ids(text)]
    assert len(encoder._cache) <= 200


def test_counts_are_exact_for_edge_case_long_and_duplicate_rows(spark, library_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 30_000,
        prose(rng, 40_000),
        *(prose(rng, 60) for _ in range(50)),
    ]
    rows = [*numbered(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    counts_df = count_tokens(documents(spark, rows), resolve_tokenizer_path())
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(expected)


def test_lookup_table_stores_frequent_pre_tokens_and_takes_precedence(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "_TABLES_PER_MERGE", 2)
    rows = [(i, f" harbour harbour {i + 1000}") for i in range(40)]
    lookup_table = build_pre_token_table(
        documents(spark, rows, n_partitions=8), resolve_tokenizer_path()
    )
    assert np.count_nonzero(lookup_table["value"]) == 1
    lookup_table["value"][lookup_table["value"] > 0] = 100
    docs_df = spark.range(1).selectExpr("id AS doc_id", "' harbour of' AS text")
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(), lookup_table)
    assert counts_df.first().n_tokens == 101
    assert "Exchange" not in get_final_plan(counts_df)


def test_first_pass_uses_more_tasks_than_cores_on_large_input(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_PARTITIONS_PER_TABLE", 2)
    n_tasks = spark.sparkContext.defaultParallelism + 2
    tasks_started = spark.sparkContext.accumulator(0)
    original_poll = token_counts._poll

    def counting_poll(batches, **options):
        tasks_started.add(1)
        return original_poll(batches, **options)

    monkeypatch.setattr(token_counts, "_poll", counting_poll)
    docs_df = spark.range(0, 200, 1, 2 * n_tasks).selectExpr("' harbour' AS text")
    lookup_table = build_pre_token_table(docs_df, resolve_tokenizer_path(), n_slots=64)
    assert (tasks_started.value, np.count_nonzero(lookup_table["value"])) == (
        n_tasks,
        1,
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), resolve_tokenizer_path()).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_tokenizers_that_cross_pre_token_boundaries(spark, name):
    with pytest.raises(ValueError, match="byte-level BPE"):
        broadcast_tokenizer(spark, resolve_tokenizer_path(name))
