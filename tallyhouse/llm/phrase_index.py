"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. A *shard* holds a few megabytes of complete documents, with
word positions numbered consecutively across them. It has one posting list row per term and one
directory row that lists its documents. As a result, no posting list grows with the corpus, even for
the most frequent term, and building the index requires no shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    bounded_slices,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    split_batches_by_size,
    split_words,
)
from tallyhouse.llm.tasks import (
    Batches,
    doc_id,
    map_batches,
    map_groups,
    row_key,
    text_or_empty,
)
from tallyhouse.operators.keyed import union_all
from tallyhouse.sources.workspace import (
    Workspace,
    keep,
    measure,
    workspace,
    write_table,
)

_INDEX_SCHEMA = (
    "shard long, term binary, postings binary,"
    " documents array<struct<key: binary, doc_id: long, n_words: long>>"
)
# Spans are passed between tasks packed into a single long: ``start << 32 | end``.
_MATCH_SCHEMA = "key binary, doc_id long, query_id string, spans array<long>"
# Words are never empty, so the empty term is a safe sentinel for a shard's document directory row.
_DIRECTORY_TERM = b""
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PHRASES_PER_CHUNK = 1024
_MAX_CELLS_PER_BATCH = 1 << 19


class _QueryBlock(NamedTuple):
    """A block of query chunks, with words encoded as 1-based ids in the block's vocabulary."""

    query_ids: pa.Array
    terms: np.ndarray
    offsets: np.ndarray


class PhraseIndex:
    """A Parquet-backed index. Null and empty texts are indexed with zero words and never match."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, shard_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word in ``docs`` and write the index to the new directory ``path``."""
        texts = docs.select(row_key(), doc_id(), text_or_empty())
        write_table(
            map_batches(
                texts, _build_inverted_index, _INDEX_SCHEMA, shard_bytes=shard_bytes
            ),
            path,
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the ``key``, ``doc_id`` and ``n_words`` of each indexed row."""
        return self._rows.select(inline("documents"))

    def search(
        self,
        queries: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Search for the phrases in ``queries``, which has ``query_id`` and ``text`` columns.

        Each run of ``window`` consecutive words in a query is a phrase. A shorter query is a single
        phrase, and a query with no words is ignored. A match is a minimal span that contains the
        phrase's words in order, with at most ``slop`` other words among them. Returns the distinct
        ``spans`` of word positions (0-based, end-exclusive) per matching document and query id.

        Queries are broadcast in blocks of about ``block_bytes``. Each block scans the index once
        and shuffles only the postings for its own terms. The search runs eagerly: a block's matches
        are materialized and its broadcast is destroyed before the next block is collected.
        """
        if window < 1 or slop < 0:
            raise ValueError("a phrase needs a word, and slop can't be negative")
        row_bytes = octet_length(concat_ws(" " * 8, "query_id", "words")).cast("long")
        packed_spans = sort_array(array_distinct(F.flatten(collect_set("spans"))))
        spans = transform(
            packed_spans,
            lambda x: struct(
                shiftright(x, 32).alias("start"), (x % (1 << 32)).alias("end")
            ),
        )
        with workspace(self._rows.sparkSession) as work:
            chunks = work.store(_chunk_queries(queries, window))
            n_blocks = max(
                math.ceil(measure(chunks, F.sum(row_bytes)) / block_bytes), 1
            )
            block_id = pmod(xxhash64("query_id", "words"), lit(n_blocks))
            matches = union_all(
                self._search_block(
                    work, chunks.filter(block_id == i).toArrow(), window, slop
                )
                for i in range(n_blocks)
            )
            return keep(
                matches.groupBy("key", "doc_id", "query_id").agg(spans.alias("spans"))
            )

    def _search_block(
        self, work: Workspace, chunks: pa.Table, window: int, slop: int
    ) -> DataFrame:
        """Materialize one block's matches so they don't depend on its broadcast or vocabulary."""
        spark = self._rows.sparkSession
        word_lists = chunks["words"].combine_chunks()
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        block = _QueryBlock(
            chunks["query_id"].combine_chunks(),
            words.indices.to_numpy() + 1,
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        terms = pa.concat_arrays([pa.array([_DIRECTORY_TERM]), words.dictionary])
        vocabulary = spark.createDataFrame(
            pa.table({"term": terms, "number": np.arange(len(terms))})
        )
        postings = self._rows.join(broadcast(vocabulary), "term").drop("term")
        broadcast_block = spark.sparkContext.broadcast(block)
        try:
            options = {"queries": broadcast_block, "window": window, "slop": slop}
            return work.store(
                map_groups(postings, ["shard"], _search_shard, _MATCH_SCHEMA, **options)
            )
        finally:
            broadcast_block.destroy()


def _chunk_queries(queries: DataFrame, window: int) -> DataFrame:
    """Split each query into chunks of ``words`` that overlap so no phrase is lost at a boundary."""
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = queries.select(
        col("query_id").cast("string"),
        regexp_extract_all(lowercased, lit(_WORD), 0).alias("words"),
    ).filter(size("words") > 0)
    last_start = greatest(size("words") - window + 1, lit(1))
    start = explode(sequence(lit(1), last_start, lit(_PHRASES_PER_CHUNK)))
    chunk = F.slice("words", col("first"), _PHRASES_PER_CHUNK + window - 1)
    return (
        tokenized.withColumn("first", start)
        .select("query_id", chunk.alias("words"))
        .distinct()
    )


def _build_inverted_index(batches: Batches, shard_bytes: int) -> Batches:
    for batch_idx, batch in enumerate(
        split_batches_by_size(batches, "text", shard_bytes)
    ):
        codes, vocabulary, offsets = split_words(pc.ascii_lower(batch["text"]))
        positions = np.sort(
            codes.astype(np.int64) << 32 | np.arange(len(codes))
        ).astype("<u4")
        term_offsets = lengths_to_offsets(np.bincount(codes, minlength=len(vocabulary)))
        # Delta-encode the positions for better compression.
        deltas = np.diff(positions, prepend=positions[:1])
        deltas[term_offsets[:-1]] = positions[term_offsets[:-1]]
        documents = pa.StructArray.from_arrays(
            [batch["key"], batch["doc_id"], np.diff(offsets)],
            ["key", "doc_id", "n_words"],
        )
        n_rows = len(vocabulary) + 1
        yield pa.record_batch(
            {
                "shard": np.full(
                    n_rows, TaskContext.get().partitionId() << 32 | batch_idx
                ),
                "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), vocabulary]),
                "postings": to_binary_array(deltas, np.append(0, term_offsets)),
                "documents": pa.ListArray.from_arrays(
                    [0, *[len(batch)] * n_rows], documents
                ),
            }
        )


class _Postings:
    """A shard's posting lists, stored as a single sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table, vocabulary_size: int):
        deltas, offsets = flatten(rows["postings"], "<u4")
        term_ids = rows["number"].to_numpy()
        lengths = np.diff(offsets)
        prefix_sums = lengths_to_offsets(deltas)
        entries = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[offsets[:-1]], lengths
        )
        # Sentinels at both ends keep lookups in bounds when a search runs past a posting list.
        self._entries = np.concatenate([[-1 << 62], entries, [1 << 62]])
        self.lengths = np.zeros(vocabulary_size + 1, np.int64)
        self.lengths[term_ids] = lengths
        self._starts = lengths_to_offsets(self.lengths) + 1

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return (
            self._entries[concat_ranges(self._starts[terms], self.lengths[terms])]
            & 0xFFFFFFFF
        )

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= the given one, or a very large value if none."""
        indices = np.searchsorted(self._entries, (terms << 32) + positions)
        return self._entries[indices] - (terms << 32)

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position < the given one, or a large negative value if none."""
        indices = np.searchsorted(self._entries, (terms << 32) + positions) - 1
        return self._entries[indices] - (terms << 32)


def _search_shard(
    rows: pa.Table, queries: Broadcast, window: int, slop: int
) -> pa.Table:
    block: _QueryBlock = queries.value
    rows = rows.sort_by("number")
    documents = rows["documents"][0].values
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(rows, int(block.terms.max(initial=0)))
    match_batches = [np.empty((0, 3), np.int64)]
    for phrase_to_chunk, phrases in _iter_phrases(block, window):
        for phrase_idx, first, last in _intersect_postings(postings, phrases, slop):
            doc_idx = np.searchsorted(doc_offsets, first, "right") - 1
            spans = (first - doc_offsets[doc_idx]) << 32 | (
                last + 1 - doc_offsets[doc_idx]
            )
            matches = np.column_stack([doc_idx, phrase_to_chunk[phrase_idx], spans])
            match_batches.append(
                np.unique(matches[last < doc_offsets[doc_idx + 1]], axis=0)
            )
    doc_idx, chunk_idx, spans = np.unique(np.concatenate(match_batches), axis=0).T
    group_offsets = run_offsets(doc_idx, chunk_idx)
    matched_docs = documents.take(doc_idx[group_offsets[:-1]])
    return pa.table(
        {
            "key": matched_docs.field("key"),
            "doc_id": matched_docs.field("doc_id"),
            "query_id": block.query_ids.take(chunk_idx[group_offsets[:-1]]),
            "spans": pa.ListArray.from_arrays(
                group_offsets.astype(np.int32), pa.array(spans)
            ),
        }
    )


def _iter_phrases(
    block: _QueryBlock, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (source chunk indices, phrases as zero-padded rows of term ids)."""
    chunk_sizes = np.diff(block.offsets)
    phrase_counts = np.maximum(chunk_sizes - window + 1, 1)
    for batch in bounded_slices(phrase_counts * window, _MAX_CELLS_PER_BATCH):
        chunk_idx = batch.start + owners(lengths_to_offsets(phrase_counts[batch]))
        word_idx = concat_ranges(block.offsets[batch], phrase_counts[batch])[
            :, None
        ] + np.arange(window)
        in_bounds = np.arange(window) < chunk_sizes[chunk_idx, None]
        yield chunk_idx, block.terms.take(word_idx, mode="clip").astype(
            np.int64
        ) * in_bounds


def _intersect_postings(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as (phrase indices, first word positions, last word positions).

    Candidates come from the posting list of each phrase's rarest term. They are intersected with
    the other posting lists in ascending order of frequency, with each list shifted by its term's
    distance from the rarest term.
    """
    frequency = np.where(phrases > 0, postings.lengths[phrases], np.iinfo(np.int64).max)
    term_order = np.argsort(frequency, axis=1, kind="stable")
    rarest = phrases[np.arange(len(phrases)), term_order[:, 0]]
    for batch in bounded_slices(postings.lengths[rarest], _MAX_CELLS_PER_BATCH):
        phrase_idx = batch.start + owners(
            lengths_to_offsets(postings.lengths[rarest[batch]])
        )
        position = postings.positions(rarest[batch])
        for rank in range(1, phrases.shape[1]):
            column = term_order[phrase_idx, rank]
            terms = phrases[phrase_idx, column]
            distance = column - term_order[phrase_idx, 0]
            earliest = position + distance - slop * (distance < 0)
            matched = (terms == 0) | (
                postings.first_from(terms, earliest) <= earliest + slop
            )
            phrase_idx = phrase_idx[matched]
            position = position[matched]
        first, last = _find_minimal_spans(
            postings, phrases[phrase_idx], term_order[phrase_idx, 0], position
        )
        within_slop = (first >= 0) & (
            last - first < (phrases[phrase_idx] > 0).sum(axis=1) + slop
        )
        yield phrase_idx[within_slop], first[within_slop], last[within_slop]


def _find_minimal_spans(
    postings: _Postings, phrases: np.ndarray, anchor: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a minimal span with each phrase's words in order, given one anchor word's position."""
    not_found, width = 1 << 31, phrases.shape[1]

    def scan_forward(position: np.ndarray, anchor: np.ndarray | int) -> np.ndarray:
        for column in range(1, width):
            following = postings.first_from(phrases[:, column], position + 1).clip(
                max=not_found
            )
            position = np.where(
                (column > anchor) & (phrases[:, column] > 0), following, position
            )
        return position

    first = scan_forward(position, anchor)
    for column in reversed(range(width - 1)):
        preceding = postings.last_before(phrases[:, column], first).clip(min=-1)
        first = np.where(phrases[:, column + 1] > 0, preceding, first)
    return first, scan_forward(first, 0)
