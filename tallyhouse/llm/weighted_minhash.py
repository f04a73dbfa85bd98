"""Weighted MinHash sketches of TF-IDF shingle vectors, using improved consistent weighted sampling.

The sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010:
two vectors draw the same sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    split_batches_by_size,
    split_words,
    window_hashes,
)
from tallyhouse.llm.tasks import Batches, map_batches, map_groups
from tallyhouse.sources.workspace import Workspace

# Weights are fixed-point multiples of 1 / WEIGHT_UNIT, so their sums are exact in any order.
WEIGHT_UNIT = 1 << 10

_BLOCK_BYTES = 4 << 20
_VARIATE_ROWS = 1 << 14
_SHINGLES_PER_BATCH = 256
_SKETCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "shared": pa.int64(),
        "private": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "holders": pa.binary(),
        "rarity": pa.float64(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lower-cased words; a shorter text is one shingle. Its
    weight is its term frequency times ``ln(1 + 1 / (p + idf_smoothing))``, where ``p`` is the
    fraction of distinct texts that contain it. The smoothing down-weights boilerplate without
    letting a text's own near-duplicates make its shingles look common.

    A pair at ``threshold`` collides in at least one of the ``bands`` of ``band_rows`` samples with
    probability ``1 - (1 - threshold ** band_rows) ** bands``, which is 0.99995 for the defaults.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.02
    bands: int = 25
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")

    def idf(self, doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
        weight = np.log1p(1 / (doc_freqs / n_texts + self.idf_smoothing))
        return np.ceil(weight * WEIGHT_UNIT).astype(np.int64)


def sketch_texts(
    work: Workspace, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Sketch the distinct ``texts``, keyed by ``digest``, that could have a near-duplicate.

    A shingle that occurs in only one text is *private* and can only lower similarity. A text whose
    ``shared`` weight is too small relative to its ``private`` weight cannot have a near-duplicate
    and is pruned. Each remaining text gets its shared ``shingles``, their ``weights`` and document
    frequencies (``holders``), its ``rarity`` (the mean of 1 / document frequency), and its LSH
    ``buckets``, one per band.

    Document frequencies are counted for every shingle. Texts are stored in blocks. Each block's
    distinct shingles are shuffled by hash range and aggregated, and the shared ones are then
    cogrouped with their block.
    """
    blocks = work.store(
        map_batches(
            texts, _assign_blocks, "digest binary, text string, block long, n_bytes int"
        )
    )
    n_texts, n_bytes = blocks.agg(F.count("*"), zeroifnull(F.sum("n_bytes"))).first()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_counts = map_batches(
        blocks.select("block", "text"),
        _count_shingles_per_block,
        "range long, block long, shingles binary, holders binary",
        width=config.shingle_words,
        n_ranges=max(math.ceil(n_bytes / _BLOCK_BYTES), n_partitions),
    )
    shared_shingles_df = work.store(
        map_groups(
            partial_counts,
            ["range"],
            _find_shared_shingles,
            "block long, shingles binary, holders binary",
        )
    )

    def sketch_block(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        return _sketch_block(block, shared_shingles, config, n_texts)

    cogrouped = blocks.groupBy("block").cogroup(shared_shingles_df.groupBy("block"))
    return work.store(
        cogrouped.applyInArrow(sketch_block, from_arrow_schema(_SKETCH_SCHEMA))
    )


def shingle_counts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and per-text offsets."""
    codes, vocabulary, offsets = split_words(pc.utf8_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )[codes]
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    hashes, _, offsets = window_hashes(
        word_hashes, lengths_to_offsets(lengths + padding), width
    )
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    runs = np.flatnonzero(is_run_start)
    return hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, count: int, seed: int = 0
) -> np.ndarray:
    """Draw ``count`` samples from a vector, each a hash of a shingle and its quantised weight."""
    rates, offsets, log_scales = _generate_random_tables(count, seed)
    columns = np.arange(count)
    min_log_keys = np.full(count, np.inf, np.float32)
    sampled_shingles = np.zeros(count, np.uint64)
    levels = np.zeros(count, np.int64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = shingles[start : start + _SHINGLES_PER_BATCH]
        log_weight = np.log(
            weights[start : start + _SHINGLES_PER_BATCH, None], dtype=np.float32
        )
        rows = splitmix64(batch).view(np.uint16).reshape(-1, 4) % _VARIATE_ROWS
        rate = rates[rows[:, 0]]
        offset = offsets[rows[:, 1]]
        level = np.floor(log_weight / rate + offset)
        log_key = log_scales[rows[:, 2]] - rate * (level - offset + 1)
        min_rows = log_key.argmin(axis=0)
        is_new_min = log_key[min_rows, columns] < min_log_keys
        min_log_keys[is_new_min] = log_key[min_rows, columns][is_new_min]
        sampled_shingles[is_new_min], levels[is_new_min] = (
            batch[min_rows[is_new_min]],
            level[min_rows, columns][is_new_min],
        )
    return splitmix64(sampled_shingles + splitmix64(levels))


@functools.lru_cache(maxsize=1)
def _generate_random_tables(count: int, seed: int) -> tuple[np.ndarray, ...]:
    """Generate tables of Ioffe's ``r``, ``beta`` and ``ln c`` variates, indexed by shingle hash."""
    rng = np.random.default_rng(seed)
    shape = (_VARIATE_ROWS, count)
    rates, scales = rng.standard_gamma(2, (2, *shape), np.float32)
    return rates, rng.random(shape, np.float32), np.log(scales, out=scales)


def _assign_blocks(batches: Batches) -> Batches:
    for batch_index, batch in enumerate(
        split_batches_by_size(batches, "text", _BLOCK_BYTES)
    ):
        block_ids = pa.repeat(
            TaskContext.get().partitionId() << 32 | batch_index, len(batch)
        )
        sizes = pc.binary_length(batch["text"])
        yield batch.append_column("block", block_ids).append_column("n_bytes", sizes)


def _count_shingles_per_block(batches: Batches, width: int, n_ranges: int) -> Batches:
    """Emit the distinct shingles and their document frequencies for each block and hash range."""
    for batch in batches:
        for start, stop in pairwise(run_offsets(batch["block"].to_numpy())):
            hashes = np.sort(shingle_counts(batch["text"][start:stop], width)[0])
            runs = run_offsets(hashes)
            hashes = hashes[runs[:-1]]
            hash_range = (hashes >> np.uint64(32)).astype(np.int64) * n_ranges >> 32
            bounds = run_offsets(hash_range)
            yield pa.record_batch(
                {
                    "range": hash_range[bounds[:-1]],
                    "block": pa.repeat(batch["block"][start], len(bounds) - 1),
                    "shingles": _byte_shuffle(hashes, bounds),
                    "holders": _byte_shuffle(np.diff(runs).astype(np.uint32), bounds),
                }
            )


def _byte_shuffle(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte-shuffle each slice (all first bytes, then all second bytes, etc.) to aid compression."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return pa.array(
        [planes[:, start:stop].tobytes() for start, stop in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _byte_unshuffle(items: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_byte_shuffle``, returning the values and their offsets."""
    data, offsets = flatten(items)
    size = np.dtype(dtype).itemsize
    planes = np.hstack(
        [
            data[start:stop].reshape(size, -1)
            for start, stop in pairwise(offsets.tolist())
        ]
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel(), offsets // size


def _find_shared_shingles(tallies: pa.Table) -> pa.Table:
    """Sum document frequencies for one hash range and return each block's shared shingles."""
    hashes, offsets = _byte_unshuffle(tallies["shingles"], np.uint64)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes, _byte_unshuffle(tallies["holders"], np.uint32)[0])[
        codes
    ]
    is_shared = doc_freqs > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    shared_shingles = {
        "block": tallies["block"],
        "shingles": to_binary_array(hashes[is_shared], offsets),
        "holders": to_binary_array(doc_freqs[is_shared].astype(np.int64), offsets),
    }
    return pa.table(shared_shingles).filter(np.diff(offsets) > 0)


def _sketch_block(
    block: pa.Table, shared_shingles: pa.Table, config: SimilarityConfig, n_texts: int
) -> pa.Table:
    hashes, counts, offsets = shingle_counts(
        block["text"].combine_chunks(), config.shingle_words
    )
    shared_indices = pc.index_in(
        pa.array(hashes), pa.array(flatten(shared_shingles["shingles"], np.uint64)[0])
    )
    doc_freqs = np.append(flatten(shared_shingles["holders"], np.int64)[0], 1)
    shared_indices = shared_indices.fill_null(-1).to_numpy()
    weights = counts * config.idf(doc_freqs, n_texts)[shared_indices]
    is_shared = shared_indices >= 0
    total_weight, shared_weight = (
        np.diff(lengths_to_offsets(values)[offsets])
        for values in (weights, weights * is_shared)
    )
    sketches = []
    for row in np.flatnonzero(
        shared_weight / np.maximum(total_weight, 1) >= config.threshold
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        sketches.append(
            {
                "digest": block["digest"][row].as_py(),
                "shared": shared_weight[row],
                "private": total_weight[row] - shared_weight[row],
                "shingles": hashes[row_slice][is_shared[row_slice]].tobytes(),
                "weights": weights[row_slice][is_shared[row_slice]].tobytes(),
                "holders": doc_freqs[shared_indices[row_slice]][is_shared[row_slice]]
                .astype(np.float32)
                .tobytes(),
                "rarity": np.mean(1 / doc_freqs[shared_indices[row_slice]]),
                "buckets": _compute_band_buckets(
                    hashes[row_slice], weights[row_slice], config
                ),
            }
        )
    return pa.Table.from_pylist(sketches, _SKETCH_SCHEMA)


def _compute_band_buckets(
    shingles: np.ndarray, weights: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    n_samples = config.bands * config.band_rows
    samples = consistent_samples(shingles, weights, n_samples, config.seed)
    salted_hashes = splitmix64(samples + np.arange(n_samples, dtype=np.uint64))
    return salted_hashes.reshape(config.bands, -1).sum(axis=1).view(np.int64)
