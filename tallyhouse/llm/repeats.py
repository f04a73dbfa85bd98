"""Exact substring deduplication with a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* is its minimizer: the
short substring with the lowest hash. Equal windows have equal anchors, so the suffix array can be
partitioned by anchor, and suffixes with a unique anchor need no sorting. Adjacent windows usually
share an anchor and are shuffled together as one *segment* of text.

To handle skew, the segments of a hot anchor are salted across many tasks. Each task reports its
local repeats and forwards one copy of every distinct window to another pass, which uses the whole
window as the anchor. This bounds each task's share of any passage, however frequent.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    split_batches_by_size,
    true_runs,
)
from tallyhouse.llm.suffix_sort import PrefixHashes, sort_suffixes
from tallyhouse.llm.tasks import (
    Batches,
    digest,
    doc_id,
    wrap_rows_with_key,
    map_batches,
    row_key,
    text_or_empty,
)
from tallyhouse.operators.keyed import lookup, union_all
from tallyhouse.sources.workspace import Workspace, keep, workspace

_BATCH_BYTES = 1 << 19
_MAX_SEGMENT_WINDOWS = 1024
# The anchor search stores positions in 16 bits, which limits both of these values.
_WINDOWS_PER_BATCH = 1 << 15
_MAX_WINDOW_BYTES = 1 << 15

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_bucket: int = 512
) -> DataFrame:
    """Return the maximal byte ``spans`` covered by repeated windows for each document ``key``.

    A window repeats if the same ``min_bytes`` bytes of UTF-8 occur anywhere else: in another
    document, in a duplicate of the same row, or in the same text, including overlaps. Documents
    with no repeated window, such as those shorter than ``min_bytes``, are omitted. Anchors with
    more than ``max_bucket`` segments are salted; this does not affect the result.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES or max_bucket < 4:
        raise ValueError(
            f"min_bytes must be 1 to {_MAX_WINDOW_BYTES}, and max_bucket at least 4"
        )
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    pieces = texts.select(
        col("key").alias("piece"), "key", lit(0).alias("start"), "text"
    )
    anchor_bytes = max(min_bytes // 3, 1)
    span_dfs = []
    with workspace(docs.sparkSession) as work:
        while True:
            result_df = _sort_pass(work, pieces, min_bytes, anchor_bytes, max_bucket)
            span_dfs.append(result_df.filter(col("text").isNull()))
            pending_df = result_df.filter(col("text").isNotNull())
            if pending_df.isEmpty():
                break
            piece_id = digest(concat_ws(":", F.hex("key"), "start", "end")).alias(
                "piece"
            )
            pieces, anchor_bytes = (
                pending_df.select(piece_id, "key", "start", "text"),
                min_bytes,
            )
        spans = collect_set(shiftleft(col("start").cast("long"), 32) + col("end"))
        spans_by_doc = union_all(span_dfs).groupBy("key").agg(spans.alias("spans"))
        return keep(
            map_batches(spans_by_doc, _merge_spans, f"key binary, spans {_SPANS_TYPE}")
        )


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, max_bucket: int = 512
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and ``kept`` bytes."""
    texts = docs.select(row_key(), doc_id(), text_or_empty())
    return texts.join(
        repeated_spans(docs, min_bytes, max_bucket), "key", "left"
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        _remove_spans(col("text"), col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    max_bucket: int = 512,
    length_column: str | None = None,
) -> DataFrame:
    """Remove every occurrence of ``repeated_spans`` from each document's ``text``.

    Partially covered characters are also removed, and documents that lose all text are dropped.
    For modified texts, ``length_column`` is set to the number of remaining code points. Other
    documents, including those with null or empty text, are returned unchanged.
    """
    joined_df = wrap_rows_with_key(docs).join(
        repeated_spans(docs, min_bytes, max_bucket), "key", "left"
    )
    deduped = _remove_spans(
        col("row.text").cast("string"), col("spans"), whole_characters=True
    )
    is_unchanged = col("spans").isNull()
    row = col("row").withField("text", col("kept"))
    if length_column:
        length = when(is_unchanged, col("row")[length_column]).otherwise(
            F.length("kept")
        )
        row = row.withField(quoted(length_column), length)
    return (
        joined_df.withColumn("kept", deduped.cast("string"))
        .filter(is_unchanged | (col("kept") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def _sort_pass(
    work: Workspace,
    pieces: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    max_bucket: int,
) -> DataFrame:
    """Return ``(key, start, end)`` spans: repeats if ``text`` is null, else next-pass input."""
    anchors_df = work.store(
        map_batches(
            pieces.select("piece", "text"),
            _find_anchors,
            "piece binary, anchor long, first int, windows int, occurrences int",
            min_bytes=min_bytes,
            anchor_bytes=anchor_bytes,
        )
    )
    repeated_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("segments"))
        .filter(col("occurrences") > 1)
        .select("anchor", ceil(col("segments") / max_bucket).alias("parts"))
    )
    candidates_df = work.store(
        lookup(anchors_df, repeated_anchors_df, "anchor", "inner")
        .groupBy("piece")
        .agg(
            collect_set(struct("anchor", "parts", "first", "windows")).alias("segments")
        )
    )
    segments_df = map_batches(
        pieces.join(candidates_df, "piece"),
        _split_segments,
        "anchor long, parts long, key binary, start int, text binary",
        min_bytes=min_bytes,
    )
    salt = pmod(xxhash64("key", "start"), col("parts"))
    return work.store(
        map_batches(
            segments_df.repartition("anchor", salt).sortWithinPartitions("anchor"),
            _sort_buckets,
            "key binary, start int, end int, text binary",
            min_bytes=min_bytes,
        )
    )


def _find_anchors(batches: Batches, min_bytes: int, anchor_bytes: int) -> Batches:
    """Group each text's consecutive windows into segments that share an anchor."""
    for batch in split_batches_by_size(batches, "text", 4 * _BATCH_BYTES):
        data, offsets = flatten(batch["text"])
        window_limits = offsets[1:] - min_bytes + 1
        if not (window_limits > offsets[:-1]).any():
            continue
        changes, hashes = _anchor_changes(data, min_bytes, anchor_bytes)
        starts = np.union1d(changes, offsets[:-1])
        rows = np.searchsorted(offsets, starts, "right").clip(max=len(batch)) - 1
        ends = np.minimum(np.append(starts[1:], len(data)), window_limits[rows])
        starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
        anchors = hashes[np.searchsorted(changes, starts, "right") - 1]

        # Periodic text repeats the same anchor, so merge those runs into segments of bounded size.
        runs = run_offsets(anchors, rows)
        chunk_ids = (
            starts - np.repeat(starts[runs[:-1]], np.diff(runs))
        ) // _MAX_SEGMENT_WINDOWS
        segment_offsets = run_offsets(anchors, rows, chunk_ids)
        first_idx = segment_offsets[:-1]
        last_idx = segment_offsets[1:] - 1
        yield pa.record_batch(
            {
                "piece": batch["piece"].take(rows[first_idx]),
                "anchor": anchors[first_idx].view(np.int64),
                "first": (starts[first_idx] - offsets[rows[first_idx]]).astype(
                    np.int32
                ),
                "windows": (ends[last_idx] - starts[first_idx]).astype(np.int32),
                "occurrences": np.diff(segment_offsets).astype(np.int32),
            }
        )


def _anchor_changes(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    candidates_per_window = min_bytes - anchor_bytes + 1
    window_starts = []
    anchor_positions = []
    hashes = []
    for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_bytes - 1]
        candidates = PrefixHashes(chunk).of_all(anchor_bytes)
        # Pack the position into the low bits so the sliding minimum picks the leftmost lowest hash.
        minima = (candidates >> np.uint64(48)).astype(np.uint32) << np.uint32(16)
        minima |= np.arange(len(minima), dtype=np.uint32)
        width = 1
        while step := min(width, candidates_per_window - width):
            minima = np.minimum(minima[step:], minima[:-step])
            width = width + step
        changes = run_offsets(minima)[:-1]
        positions = (minima[changes] & 0xFFFF).astype(np.int64)
        window_starts.append(chunk_start + changes)
        anchor_positions.append(chunk_start + positions)
        hashes.append(candidates[positions])
    change_idx = run_offsets(np.concatenate(anchor_positions))[:-1]
    return np.concatenate(window_starts)[change_idx], np.concatenate(hashes)[change_idx]


def _split_segments(batches: Batches, min_bytes: int) -> Batches:
    piece_counts: Counter[bytes] = Counter()

    def should_keep(piece_id: bytes) -> bool:
        """Keep only the first two copies of a row, which are enough to detect the repeat."""
        piece_counts[piece_id] += 1
        return piece_counts[piece_id] <= 2

    for batch in split_batches_by_size(batches, "text", 4 * _BATCH_BYTES):
        batch = batch.filter(
            [should_keep(piece_id) for piece_id in batch["piece"].to_pylist()]
        )
        data, offsets = flatten(batch["text"])
        rows = batch["segments"].value_parent_indices().to_numpy()
        anchor, parts, first, windows = batch["segments"].flatten().flatten()
        starts = offsets[rows] + first.to_numpy()
        yield pa.record_batch(
            {
                "anchor": anchor,
                "parts": parts,
                "key": batch["key"].take(rows),
                "start": batch["start"].to_numpy()[rows] + first.to_numpy(),
                "text": _slice_bytes(
                    data, starts, starts + windows.to_numpy() + min_bytes - 1
                ),
            }
        )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _sort_buckets(batches: Batches, min_bytes: int) -> Batches:
    """Sort each bucket's suffixes to find repeats. Input segments must be sorted by anchor."""
    buffered: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        batch = pa.concat_batches([*buffered, batch])
        # The last anchor may continue in the next batch. A salted anchor can be flushed at any row.
        flush_end = run_offsets(batch["anchor"].to_numpy())[-2]
        if batch["parts"][-1].as_py() > 1 and batch[flush_end:].nbytes > _BATCH_BYTES:
            flush_end = len(batch)
        buffered = [batch[flush_end:]]
        yield from _find_segment_repeats(batch[:flush_end], min_bytes)
    for batch in buffered:
        yield from _find_segment_repeats(batch, min_bytes)


def _find_segment_repeats(segments: pa.RecordBatch, min_bytes: int) -> Batches:
    if not len(segments):
        return
    # Deduplicate segments before sorting; the result for each suffix applies to all copies.
    encoded = segments["text"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, copy_counts = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = flatten(encoded.dictionary)
    n_windows = np.diff(offsets) - min_bytes + 1
    buckets = owners(run_offsets(segments["anchor"].to_numpy()))[first_rows]
    order, ties = sort_suffixes(
        data,
        concat_ranges(offsets[:-1], n_windows),
        np.repeat(buckets, n_windows),
        min_bytes,
    )

    def get_spans(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return these windows' span starts and ends, and span offsets per distinct segment."""
        mask = np.zeros(len(data), bool)
        mask[suffixes] = True
        starts, ends = true_runs(mask, offsets)
        return starts, ends + min_bytes - 1, np.searchsorted(starts, offsets)

    def build_batch(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: pa.Array
    ):
        shift = segments["start"].to_numpy()[rows] - offsets[codes[rows]]
        start, end = (
            (positions + shift).astype(np.int32) for positions in (starts, ends)
        )
        key = segments["key"].take(rows)
        return pa.record_batch({"key": key, "start": start, "end": end, "text": text})

    def to_suffix_mask(segment_mask: np.ndarray) -> np.ndarray:
        return np.repeat(segment_mask, np.diff(offsets))[order]

    starts, ends, bounds = get_spans(
        order[ties | np.roll(ties, -1) | to_suffix_mask(copy_counts > 1)]
    )
    n_spans = np.diff(bounds)[codes]
    span_idx = concat_ranges(bounds[codes], n_spans)
    rows = owners(lengths_to_offsets(n_spans))
    yield build_batch(
        rows, starts[span_idx], ends[span_idx], pa.nulls(len(rows), pa.binary())
    )

    is_salted = segments["parts"].to_numpy()[first_rows] > 1
    if is_salted.any():
        starts, ends, bounds = get_spans(order[~ties & to_suffix_mask(is_salted)])
        yield build_batch(
            first_rows[owners(bounds)], starts, ends, _slice_bytes(data, starts, ends)
        )


def _merge_spans(batches: Batches) -> Batches:
    """Merge each document's adjacent or overlapping spans, given as ``start << 32 | end``."""
    for batch in batches:
        packed = batch["spans"].flatten().to_numpy()
        rows = batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
        starts = np.sort(rows | packed >> 32)
        ends = np.sort(rows | packed & 0xFFFFFFFF)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = starts[np.append(0, gaps + 1)]
        ends = ends[np.append(gaps, -1)]
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        span_lists = pa.ListArray.from_arrays(
            run_offsets(starts >> 32).astype(np.int32), spans
        )
        yield pa.record_batch({"key": batch["key"], "spans": span_lists})


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the text's bytes outside its spans. Only texts with spans are sent to Python."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = flatten(texts.fill_null(b""))
        rows = spans.value_parent_indices().to_numpy()
        starts, ends = (
            offsets[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        if whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            is_continuation[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
            starts[1:] = np.maximum(starts[1:], ends[:-1])
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
        return to_binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed))

    content = text.cast("binary")
    # Marked non-deterministic only to prevent Spark from re-evaluating the UDF for a filter.
    strip_spans_udf = arrow_udf(strip_spans, "binary").asNondeterministic()
    return when(spans.isNull(), content).otherwise(
        strip_spans_udf(when(spans.isNotNull(), content), spans)
    )
