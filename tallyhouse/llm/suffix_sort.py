"""Suffix sorting with merge sort, using polynomial prefix hashes for comparisons."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import concat_ranges, run_offsets

# Any odd base is invertible modulo 2**64, so substring hashes can be normalized to offset 0.
BASE = 0xD6E8FEB86659FD93

_COMPARE_BATCH_BYTES = 1 << 20

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial prefix hashes for computing the hash of any substring in O(1)."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        powers, self._inverses = _powers(base, 1 << len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each suffix pair's longest common prefix (LCP) length by hash, up to ``depth``."""
        sums, inverses = self._sums, self._inverses
        left_scale, right_scale = inverses[left], inverses[right]
        delta = sums[left] * left_scale - sums[right] * right_scale
        lcp = np.full(len(left), depth)
        mismatch = (
            sums[left + depth] * left_scale - sums[right + depth] * right_scale != delta
        )
        left, right, left_scale, right_scale, delta = (
            values[mismatch] for values in (left, right, left_scale, right_scale, delta)
        )
        left_start, remaining = left.copy(), depth
        while remaining > 1:
            step = remaining // 2
            shifted = sums[step:]
            advance = step * (
                shifted[left] * left_scale - shifted[right] * right_scale == delta
            )
            left += advance
            right += advance
            remaining -= step
        lcp[mismatch] = left - left_start
        return lcp


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``base ** (i + 1)`` and ``base ** -i`` modulo 2**64 for ``i`` in ``range(count)``."""
    powers, inverses = (
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    return powers, inverses * np.uint64(base)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int = BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by group ID, then by their first ``depth`` bytes.

    Returns the sorted start offsets and a mask of suffixes that tie with their predecessor. Every
    suffix must have at least ``depth`` bytes. Suffixes are bucketed by their leading bytes and each
    bucket is merge sorted, with O(log depth) hash probes per comparison. The order is then verified
    by comparing adjacent suffixes byte by byte. If a hash collision produced the wrong order, the
    sort is rerun with exact byte comparisons.
    """
    bucket_keys = groups.astype(np.uint64)
    for offset in range(
        min((64 - int(groups.max(initial=0)).bit_length()) // 8, depth)
    ):
        bucket_keys = bucket_keys << np.uint64(8) | data[offset:][starts]
    key_order = np.argsort(bucket_keys)
    order = starts[key_order]
    bucket_offsets = run_offsets(bucket_keys[key_order])
    needs_sort = np.diff(bucket_offsets) > 1
    bucket_starts = bucket_offsets[:-1][needs_sort]
    sizes = np.diff(bucket_offsets)[needs_sort]
    successors = concat_ranges(bucket_starts + 1, sizes - 1)

    hash_lcp = functools.partial(PrefixHashes(data, base).common_extension, depth=depth)
    exact_lcp = functools.partial(_exact_extension, data, depth=depth)
    for lcp_fn in (hash_lcp, exact_lcp):
        _merge_sort(
            order,
            bucket_starts,
            sizes,
            functools.partial(_compare, data, depth, lcp_fn),
        )
        comparisons = _compare(
            data, depth, exact_lcp, order[successors - 1], order[successors]
        )
        if (comparisons <= 0).all():
            break
    ties = np.zeros(len(order), bool)
    ties[successors] = comparisons == 0
    return order, ties


def _compare(
    data: np.ndarray,
    depth: int,
    extension: Extension,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compare suffix pairs: negative if left sorts first, zero if tied, positive otherwise."""
    offset = np.minimum(extension(left, right), depth - 1)
    return data[left + offset].astype(np.int16) - data[right + offset]


def _exact_extension(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    lcp = np.empty(len(left), np.int64)
    batch_size = _COMPARE_BATCH_BYTES // depth + 1
    for start in range(0, len(left), batch_size):
        windows = sliding_window_view(data, depth)
        batch = slice(start, start + batch_size)
        mismatch = windows[left[batch]] != windows[right[batch]]
        offset = mismatch.argmax(axis=1)
        lcp[batch] = np.where(mismatch[np.arange(len(offset)), offset], offset, depth)
    return lcp


def _merge_sort(
    order: np.ndarray, bucket_starts: np.ndarray, sizes: np.ndarray, compare: Extension
) -> None:
    """Sort each bucket of ``order`` in place with a bottom-up merge sort, vectorized per level."""
    width = 1
    while len(sizes):
        merges = (sizes + width - 1) // (2 * width)
        starts = np.repeat(bucket_starts, merges) + concat_ranges(0, merges) * 2 * width
        right_sizes = np.minimum(
            np.repeat(bucket_starts + sizes, merges) - starts - width, width
        )
        needs_merge = compare(order[starts + width - 1], order[starts + width]) > 0
        _merge(order, starts[needs_merge], width, right_sizes[needs_merge], compare)
        width *= 2
        bucket_starts = bucket_starts[sizes > width]
        sizes = sizes[sizes > width]


def _merge(
    order: np.ndarray,
    starts: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
    compare: Extension,
) -> None:
    """Merge pairs of adjacent sorted runs in place.

    Each right-run element is positioned by binary search in the left run. Left-run elements fill
    the remaining slots.
    """
    right_values = order[concat_ranges(starts + width, right_sizes)]
    rank = np.repeat(starts, right_sizes)
    for step in [*(width >> level for level in range(1, width.bit_length())), 1]:
        rank += step * (compare(order[rank + step - 1], right_values) <= 0)
    targets = rank + concat_ranges(0, right_sizes)
    left_values = order[concat_ranges(starts, np.full(len(starts), width))]
    slots = concat_ranges(starts, width + right_sizes)
    order[targets] = -1
    order[slots[order[slots] >= 0]] = left_values
    order[targets] = right_values
