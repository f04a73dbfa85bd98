"""Array helpers for vectorized processing of text batches.

A batch is one flat array with ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_lookup(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry lookup table for ``member_mask``."""
    included = set(byte_values)
    return bytes(byte in included for byte in range(256))


# ASCII letters and digits, plus all bytes of non-ASCII characters.
WORD_BYTES = build_byte_lookup(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)


def member_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes included in a ``build_byte_lookup`` table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that each total less than ``limit``, excluding their first item."""
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits, len(sizes)])
        if start < stop
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``max_bytes`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in bounded_slices(sizes.astype(np.int64) + _ROW_BYTES, max_bytes):
            yield batch[row_slice]


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a flat ``dtype`` array and its offsets."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its offsets; the inverse of ``flatten``."""
    offsets_buf = pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize)
    data_buf = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )
    return values.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values within each item."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values using the bijective SplitMix64 step."""
    mixed = values.astype(np.uint64) + _ODD_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class TokenizedBatch(NamedTuple):
    """The words of a text batch, dictionary-encoded as indices into the batch's vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes = WORD_BYTES) -> TokenizedBatch:
    """Tokenize texts, treating each maximal run of ``word_bytes`` as a word."""
    data, offsets = flatten(texts)
    word_mask = member_mask(data, word_bytes)
    starts, ends = true_runs(word_mask, offsets)
    words = to_binary_array(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedBatch(
        words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, offsets)
    )


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, starts and offsets of each item's sliding windows of size ``width``."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    num_positions = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_positions, np.uint64)
    for step in range(width):
        combined += hashes[step : step + num_positions]
        combined *= _ODD_MULTIPLIER
    return combined[starts], starts, lengths_to_offsets(window_counts)
