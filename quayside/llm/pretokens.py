"""Cutting texts into the pre-tokens of a byte-level BPE tokenizer, and caching their token ids.

Such a tokenizer splits a text into words, numbers, punctuation and white space, and encodes each
of these pre-tokens on its own. So a pre-token has to be encoded only once, however often it
occurs. Cuts are made only where the tokenizer is certain to make one. Around line breaks,
apostrophes and unusual characters a piece may hold several pre-tokens, which the tokenizer then
separates itself: the ids are always exactly its own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayside.llm.arrays import to_binary_array, segment_sums, get_text_buffers
from quayside.llm.word_merges import TOKEN_ID_DTYPE, BpeWordEncoder, build_merge_ranks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_UNSURE, _SPACE, _LETTER, _NUMBER, _SYMBOL, _APOSTROPHE = range(6)
_SAFE_SPLIT_CLASSES = {
    _LETTER: (_SPACE, _NUMBER, _SYMBOL, _APOSTROPHE),
    _NUMBER: (_SPACE, _LETTER, _SYMBOL, _APOSTROPHE),
    _SYMBOL: (_SPACE, _LETTER, _NUMBER),
    _APOSTROPHE: (_SPACE, _NUMBER),
}
_SAFE_SPLIT_LOOKUP = bytes(
    pair % 8 in _SAFE_SPLIT_CLASSES.get(pair // 8, ()) for pair in range(256)
)

_CACHE_ENTRIES = 500_000
_MAX_CACHED_BYTES = 48
_PIECES_PER_CALL = 2_000
# Bulk BPE merging is quadratic in word length.
_MAX_WORD_BYTES = 64


def resolve_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file for workers to load with ``get_worker_encoder``."""
    tokenizer_json = Path(path).read_text(encoding="utf-8", errors="replace")
    if not _has_independent_pre_tokens(tokenizer_json):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer in JSON form."
        )
    encoder_args = (tokenizer_json, _classes(), build_merge_ranks(tokenizer_json))
    return spark.sparkContext.broadcast({"arguments": encoder_args})


def get_worker_encoder(tokenizer_broadcast: Broadcast) -> CachingEncoder:
    """Return this worker's encoder, stored on the broadcast so its cache persists across tasks."""
    state = tokenizer_broadcast.value
    if "encoder" not in state:
        state["encoder"] = CachingEncoder(*state["arguments"])
    return state["encoder"]


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(
        self,
        tokenizer_json: str,
        char_classes: np.ndarray,
        merge_ranks: dict[bytes, int] | None,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special_strings = [token.content.encode() for token in added_tokens]
        self._classes = char_classes
        self._merger = BpeWordEncoder(merge_ranks) if merge_ranks else None
        self._cache: dict[bytes, bytes] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the texts as indices into them, and the text offsets."""
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_classes = self._classify(data)
        class_pairs = (8 * byte_classes[:-1] + byte_classes[1:]).tobytes()
        is_boundary[1:-1] = np.frombuffer(
            class_pairs.translate(_SAFE_SPLIT_LOOKUP), bool
        )
        raw = data.tobytes()
        for special_token in self._special_strings:
            match_start = -1
            while (match_start := raw.find(special_token, match_start + 1)) >= 0:
                is_boundary[match_start + 1 : match_start + len(special_token)] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        return (
            pieces.dictionary,
            pieces.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as packed ``TOKEN_ID_DTYPE`` ids, using the cache if possible."""
        pieces = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, pieces))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        encoded_misses = self._merge_words(
            pre_tokens.take(np.array(misses, np.int64)), self._tokenize
        )
        for index, ids in zip(
            misses, encoded_misses.to_numpy(zero_copy_only=False).tolist()
        ):
            encoded[index] = ids
            if len(pieces[index]) <= _MAX_CACHED_BYTES:
                self._cache[pieces[index]] = ids
        if len(self._cache) > _CACHE_ENTRIES:
            self._evict()
        return pa.array(encoded, pa.large_binary())

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the text offsets.

        Plain words bypass the cache because bulk merging is faster than individual lookups.
        """
        pre_tokens, indices, text_offsets = self.split(texts)
        data, offsets = get_text_buffers(
            self._merge_words(pre_tokens, self.encode).take(indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _merge_words(
        self, pre_tokens: pa.Array, encode_fallback: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Bulk-encode plain words (letters after at most one space); fall back for the rest."""
        if self._merger is None:
            return encode_fallback(pre_tokens)
        data, offsets = get_text_buffers(pre_tokens)
        n_non_letters = segment_sums(self._classify(data) != _LETTER, offsets)
        is_word = n_non_letters == (data[offsets[:-1]] == ord(" "))
        is_word &= np.diff(offsets) <= _MAX_WORD_BYTES
        try:
            encoded_words = self._merger.encode(pre_tokens.filter(is_word))
        except UnicodeDecodeError:
            return encode_fallback(pre_tokens)
        combined = pa.concat_arrays(
            [encoded_words, encode_fallback(pre_tokens.filter(~is_word))]
        )
        return combined.take(
            np.where(
                is_word, is_word.cumsum(), len(encoded_words) + (~is_word).cumsum()
            )
            - 1
        )

    def _tokenize(self, pre_tokens: pa.Array) -> pa.Array:
        pieces = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        encoded = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            encoded += self._library_ids(pieces[start : start + _PIECES_PER_CALL])
        return pa.array(encoded, pa.large_binary())

    def _library_ids(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def _evict(self) -> None:
        """Evict a random half of the cache. Frequent pre-tokens are soon cached again."""
        keep_mask = np.random.default_rng().random(len(self._cache)) < 0.5
        self._cache = dict(compress(self._cache.items(), keep_mask.tolist()))

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        ascii_lookup = self._classes[:128].tobytes().ljust(256, bytes([_UNSURE]))
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        byte_classes = np.frombuffer(
            bytearray(padded).translate(ascii_lookup), np.uint8
        )
        starts = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
        lead, second, third = (
            padded[starts + offset].astype(np.int32) for offset in range(3)
        )
        is_three_byte = lead >= 0xE0
        code = (lead & 0x1F) << 6 | second & 0x3F
        char_classes = self._classes[
            np.where(is_three_byte, code << 6 | third & 0x3F, code)
        ]
        byte_classes[starts] = byte_classes[starts + 1] = byte_classes[
            starts + 1 + is_three_byte
        ] = char_classes
        return byte_classes[: len(data)]


def _classes() -> np.ndarray:
    """Classify each character below U+10000 on which Unicode 3.2 and the current version agree."""
    class_by_category = {"L": _LETTER, "N": _NUMBER, "P": _SYMBOL, "S": _SYMBOL}
    char_classes = np.full(0x10000, _UNSURE, np.uint8)
    for code_point in range(len(char_classes)):
        category = unicodedata.category(chr(code_point))[0]
        if category == unicodedata.ucd_3_2_0.category(chr(code_point))[0]:
            char_classes[code_point] = class_by_category.get(category, _UNSURE)
    char_classes[list(b" \t\n\v\f\r")] = _SPACE
    char_classes[ord("'")] = _APOSTROPHE
    return char_classes


def _has_independent_pre_tokens(tokenizer_json: str) -> bool:
    try:
        config = json.loads(tokenizer_json)
    except ValueError:
        return False
    pre_tokenizer = config.get("pre_tokenizer") or {}
    context_flags = ("single_word", "lstrip", "rstrip")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )
