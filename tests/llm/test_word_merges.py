"""Tests for batch BPE encoding against the tokenizer library. Small vocabularies are synthetic."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quayside.llm.pretokens import (
    broadcast_tokenizer,
    resolve_tokenizer_path,
    get_worker_encoder,
)
from quayside.llm.word_merges import TOKEN_ID_DTYPE, BpeWordEncoder, build_merge_ranks

WORDS = ["".join(letters) for n in range(1, 9) for letters in product("ab", repeat=n)]


def make_small_tokenizer(merges, added=(), **options):
    tokens = dict.fromkeys(
        [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    )
    vocabulary = {token: token_id for token_id, token in enumerate(reversed(tokens))}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, **options))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(list(added))
    return tokenizer


@st.composite
def merge_lists(draw):
    merges = []
    for _ in range(draw(st.integers(0, 7))):
        known_tokens = st.sampled_from(["a", "b", *map("".join, merges)])
        merges.append((draw(known_tokens), draw(known_tokens)))
    return draw(st.permutations(merges))


@settings(max_examples=200, deadline=None)
@given(merge_lists())
def test_supported_vocabulary_matches_library_ids(merges):
    tokenizer = make_small_tokenizer(merges)
    if merge_ranks := build_merge_ranks(tokenizer.to_str()):
        packed_ids = BpeWordEncoder(merge_ranks).encode(pa.array(WORDS)).to_pylist()
        actual = [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed_ids]
        assert actual == [tokenizer.encode(word).ids for word in WORDS]


def test_default_vocabulary_is_supported():
    assert (
        len(build_merge_ranks(Path(resolve_tokenizer_path()).read_text("utf-8")))
        == 50_256
    )


@pytest.mark.parametrize(
    "tokenizer",
    [
        make_small_tokenizer([("a", "b"), ("b", "c"), ("a", "bc")]),
        make_small_tokenizer([("a", "b"), ("b", "c"), ("a", "bc")], ignore_merges=True),
        make_small_tokenizer([("a", "b")], added=["bc"]),
    ],
    ids=["unreachable-token", "whole-words-first", "added-word"],
)
def test_unsupported_vocabularies_fall_back_to_library(spark, tmp_path, tokenizer):
    assert build_merge_ranks(tokenizer.to_str()) is None
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    ids, _ = get_worker_encoder(broadcast_tokenizer(spark, path)).token_ids(
        pa.array(["abc abcabc"])
    )
    assert ids.tolist() == tokenizer.encode("abc abcabc").ids


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, library_ids):
    # Deliberately invalid UTF-8: a lead byte without its continuation byte.
    invalid_utf8 = b"one caf\xc3i two"
    ids, _ = get_worker_encoder(
        broadcast_tokenizer(spark, resolve_tokenizer_path())
    ).token_ids(pa.array([invalid_utf8]))
    assert ids.tolist() == library_ids(invalid_utf8.decode(errors="replace"))
