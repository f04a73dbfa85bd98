"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_batches_by_size,
)
from tallyhouse.llm.tasks import Batches, doc_id, map_batches, map_groups, text_or_empty
from tallyhouse.llm.tokenizing import BATCH_BYTES, Tokenizer
from tallyhouse.sources.workspace import measure

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_PACKED_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    end_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document, so a null or empty text yields just that token.
    Documents are split into chunks only at multiples of ``capacity``. Chunks are randomly assigned
    to groups of about ``group_bytes`` of text, and each group is packed independently: longest
    chunk first, with ties broken by ``doc_id``, into the first sequence with enough space. Long
    documents and duplicate rows are also spread across groups, which avoids skew.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``token_ids`` as little-endian unsigned 32-bit integers, its
    ``sequence_id``, and its ``offset`` within that sequence.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(doc_id(), text_or_empty())
    # Add a fixed overhead per row so that groups of empty texts are also bounded in size.
    total_bytes = measure(texts, F.sum(octet_length("text").cast("long") + 64))
    chunks = map_batches(
        texts.withColumn("draw", xxhash64(lit(seed), "doc_id", "text")),
        _tokenize_and_chunk,
        f"{_CHUNK_SCHEMA}, draw long, group long",
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        groups=max(math.ceil(total_bytes / group_bytes), 1),
    )
    return map_groups(
        chunks, ["group"], _pack_group, _PACKED_CHUNK_SCHEMA, capacity=capacity
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks' ``token_ids`` by ``sequence_id`` and pad them to ``capacity``.

    ``doc_ids`` and ``lengths`` list the chunks in order, for building attention masks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (capacity - col("n_tokens")).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    content = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        concat(content, padding).alias("token_ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in. Return bin indices and offsets.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding and updating a bin take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free[node])
        free[node] -= length
        while node > 1 and free[node >> 1] != (
            max_free := max(free[node], free[node ^ 1])
        ):
            node >>= 1
            free[node] = max_free
    return bins, offsets


def _tokenize_and_chunk(
    batches: Batches, tokenizer: Tokenizer, capacity: int, end_id: int, groups: int
) -> Batches:
    key_counts: Counter[int] = Counter()
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        token_ids, offsets = tokenizer.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = concat_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
        chunk_hashes = splitmix64(
            _salt_duplicate_keys(batch["draw"].to_numpy(), key_counts)[doc_idx]
            ^ splitmix64(starts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "token_ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                "draw": chunk_hashes.view(np.int64),
                "group": (chunk_hashes % np.uint64(groups)).view(np.int64),
            }
        )


def _salt_duplicate_keys(keys: np.ndarray, key_counts: Counter[int]) -> np.ndarray:
    """Salt repeated keys so each duplicate row gets its own hash, stable across task retries."""
    partition_id = TaskContext.get().partitionId()
    salts = np.zeros(len(keys), np.int64)
    for row, key in enumerate(keys.tolist()):
        if key_counts[key]:
            salts[row] = partition_id << 32 | key_counts[key]
        key_counts[key] += 1
    return splitmix64(keys.view(np.uint64) + splitmix64(salts))


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [(column, "ascending") for column in ("doc_id", "start", "draw")]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    bins, offsets = first_fit(pieces["length"].to_pylist(), capacity)
    sequence_ids = pieces["group"].to_numpy() << 32 | np.array(bins)
    return (
        pieces.drop_columns(["draw", "group"])
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets, pa.int64()))
    )
