"""Batched byte-pair encoding (BPE) of plain words, for tiktoken-compatible vocabularies.

``tokenizers`` merges an adjacent pair only if it is in the merge list. ``tiktoken``, which is
several times faster, merges any pair whose concatenation is a token. They can diverge only when a
token's bytes appear as a pair other than its listed merge, and in that case ``tokenizers`` would
stop at the same pair when encoding that token alone. The two therefore agree on every word as long
as every token encodes to itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from quayside.llm.arrays import to_binary_array, lengths_to_offsets, get_text_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")


class BpeWordEncoder:
    """Encodes words using the vocabulary returned by ``build_merge_ranks``."""

    def __init__(self, vocab: dict[bytes, int]) -> None:
        ranks = {token: rank for rank, token in enumerate(vocab)}
        self._by_line = tiktoken.Encoding(
            "words", pat_str=r"[^\n]+", mergeable_ranks=ranks, special_tokens={}
        )
        self._ids = np.fromiter(vocab.values(), TOKEN_ID_DTYPE)
        self._lengths = np.fromiter(map(len, vocab), np.int64)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as ``TOKEN_ID_DTYPE`` values.

        Each word must be a single pre-token with no newline.
        """
        data, offsets = get_text_buffers(words)
        lines = np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        ranks = self._by_line.encode_to_numpy(lines)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ranks]), offsets
        )
        return to_binary_array(
            self._ids[ranks].view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize
        )


def build_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to token ids in rank order: single bytes first, then merges.

    Return None if ``BpeWordEncoder`` is not guaranteed to match this tokenizer's output.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    byte_decoder = _build_byte_decoder()
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
        "dropout",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    added_tokens = (
        token["content"].removeprefix(" ") for token in config["added_tokens"]
    )
    if any(not text or text.isalpha() for text in added_tokens):
        return None

    tokens = [
        *byte_decoder,
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    all_round_trip = all(
        [piece.value for piece in tokenize(token)] == [token] for token in tokens
    )
    if (
        not all_round_trip
        or len(set(tokens)) < len(tokens)
        or set("".join(tokens)) != set(byte_decoder)
    ):
        return None
    return {
        bytes(map(byte_decoder.get, token)): model["vocab"][token] for token in tokens
    }


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level BPE.

    Printable Latin-1 characters other than space map to their own byte. The remaining bytes are
    assigned consecutive code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
