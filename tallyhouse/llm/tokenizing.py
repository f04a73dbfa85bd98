"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes of text to encode per batch. Larger batches benefit more from word deduplication.
BATCH_BYTES = 8 << 20

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Beyond Latin letters and general punctuation, matches depend on the regex engine's Unicode version.
_UNSAFE_CHAR_PATTERN = r"[^\x00-\x{024F}\x{2010}-\x{2027}]"
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast tokenizer for Spark tasks. Its ``version`` changes whenever its file does."""

    version: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = file.read_bytes()
        version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(content.decode()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for non-null texts, adding no special tokens."""
        return _get_encoder(self.definition.value).encode(texts)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and _ids_follow_merges(model)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    return (
        _ByteLevelEncoder(definition) if is_plain_byte_level else _Encoder(definition)
    )


def _ids_follow_merges(model: dict) -> bool:
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return all(
        prev_id < next_id for prev_id, next_id in itertools.pairwise([-1, *merge_ids])
    )


class _Encoder:
    """Generic encoder that applies any tokenizer to one text at a time."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class _ByteLevelEncoder(_Encoder):
    """Fast path for plain byte-level BPE that produces the same ids about ten times as fast.

    A space after a visible character is always a token boundary for such a tokenizer, so texts are
    split into words there and each distinct word is encoded once per batch. Latin-script words, the
    majority, are encoded by ``tiktoken`` with the same vocabulary.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        # The vocabulary maps visible bytes to themselves and the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, 256))
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in self.tokenizer.get_vocab().items()
            if token not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "byte_level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._unusual = "|".join(
            [_UNSAFE_CHAR_PATTERN, *(rf"\Q{token}\E" for token in added_tokens)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        word_offsets = _word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_ids, starts, lengths = self._encode_words(
            words.dictionary.cast(pa.string())
        )
        codes = words.indices.to_numpy()
        bounds = lengths_to_offsets(lengths[codes])
        ids = np.empty(bounds[-1], np.uint32)
        for batch_start in range(0, len(codes), _WORDS_PER_BATCH):
            batch_codes = codes[batch_start : batch_start + _WORDS_PER_BATCH]
            batch_tokens = word_ids[
                concat_ranges(starts[batch_codes], lengths[batch_codes])
            ]
            ids[bounds[batch_start] : bounds[batch_start] + len(batch_tokens)] = (
                batch_tokens
            )
        return ids, bounds[np.searchsorted(word_offsets, offsets)]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each word's start offset and token count."""
        is_unsafe = pc.match_substring_regex(words, self._unusual).to_numpy(
            zero_copy_only=False
        )
        # Words matching this pattern can be concatenated without changing their tokens.
        can_concat = pc.match_substring_regex(words, r"(?s)^ .*[^\x00-\x20\x7F-\xA0]\z")
        is_fast = can_concat.to_numpy(zero_copy_only=False) & ~is_unsafe
        data, offsets = flatten(words.filter(is_fast))
        fast_ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        fast_bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[fast_ids]), offsets
        )
        slow_ids, slow_bounds = super().encode(words.filter(~is_fast))
        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[is_fast], lengths[is_fast] = fast_bounds[:-1], np.diff(fast_bounds)
        starts[~is_fast], lengths[~is_fast] = slow_bounds[:-1] + len(fast_ids), np.diff(
            slow_bounds
        )
        return np.concatenate([fast_ids, slow_ids]), starts, lengths


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces known to follow non-whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # No two-byte UTF-8 character from U+00C0 onwards is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
