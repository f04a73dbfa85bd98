"""Text quality filtering using robust outlier detection per language and source."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    greatest,
    log,
    sqrt,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    build_byte_lookup,
    flatten,
    owners,
    splitmix64,
    split_batches_by_size,
    split_words,
    window_hashes,
)
from tallyhouse.llm.covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tallyhouse.llm.tasks import Batches, doc_id, map_batches, text_or_empty
from tallyhouse.sources.workspace import keep, workspace

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_WHITE_SPACE = b" \t\n\v\f\r"
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_COUNTS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_CHARACTERS,
]
# Each feature is count / (total + prior). The prior smooths the ratio so that one URL or duplicate
# line doesn't make a short text an outlier. Variation below the floor is treated as insignificant.
_RATIO_FEATURES = [
    # count, total, prior, floor
    ("n_symbols", "word_chars", 100, 0.03),
    ("n_punctuation", "word_chars", 100, 0.03),
    ("n_capitals", "word_chars", 100, 0.04),
    ("n_digits", "word_chars", 100, 0.08),
    ("n_dup_lines", "n_lines", 5, 0.10),
    ("n_repeat_words", "n_words", 20, 0.10),
]
_WORD_LENGTH_FLOOR = 0.08


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source`` and word, line and character counts.

    All counts are 0 for a null or empty text. Words are split on ASCII whitespace, and
    ``word_chars`` counts their code points. Blank lines are ignored, and ``n_dup_lines`` counts
    lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by an n-gram of
    ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *(f"{name} long" for name in _COUNTS),
        ]
    )
    return map_batches(
        docs.select(doc_id(), *group_cols, text_or_empty()), _count, schema
    )


def evaluate_quality(
    docs: DataFrame,
    false_alarm_rate: float = 1e-6,
    coverage: float = 0.75,
    min_rows: int = 30,
) -> DataFrame:
    """Return ``text_statistics`` plus ``base_failed``, the Mahalanobis ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent repeated words. Every other text gets a feature vector: its log
    mean word length and six arcsine square root transformed ratios. It is rejected if its distance
    from the ``fit_robust_covariance`` estimate for its language and source is above the cutoff that
    normally distributed data would exceed with probability ``false_alarm_rate``.

    A (language, source) group with fewer than ``min_rows`` texts passing the base rules falls back
    to the estimate for the whole language. If that also has too few, the distance is null and the
    text is kept. A null language or source is treated as a regular grouping value.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    group_keys = {
        "own": to_json(array("lang", "source")),
        "wider": to_json(array("lang")),
    }
    floors = [_WORD_LENGTH_FLOOR, *(floor for *_, floor in _RATIO_FEATURES)]
    with workspace(docs.sparkSession) as work:
        stats = text_statistics(docs).withColumn("base_failed", base_failed)
        features = work.store(
            stats.withColumns(
                {**group_keys, "point": when(~base_failed, _feature_vector())}
            )
        )
        points = features.filter(~col("base_failed")).select(
            explode(array(*group_keys)).alias("group"), "point"
        )
        estimates = work.store(
            fit_robust_covariance(work, points, floors, coverage, min_rows)
        )
        for level in group_keys:
            fit = estimates.select("group", struct("location", "precision"))
            features = features.join(fit.toDF(level, f"{level}_fit"), level, "left")
        fitted = features.withColumn("fit", coalesce("own_fit", "wider_fit")).select(
            "*", "fit.*"
        )
        can_score = col("point").isNotNull() & col("fit").isNotNull()
        distance = when(can_score, sqrt(squared_mahalanobis_distance(len(floors))))
        cutoff = chi_squared_quantile(1 - false_alarm_rate, len(floors)) ** 0.5
        passed = ~col("base_failed") & (zeroifnull("distance") <= cutoff)
        return keep(
            fitted.select(*stats.columns, distance.alias("distance")).withColumn(
                "kept", passed
            )
        )


def _feature_vector() -> Column:
    ratios = [
        col(count) / (col(total) + prior) for count, total, prior, _ in _RATIO_FEATURES
    ]
    log_word_length = log(greatest("word_chars", "n_words") / col("n_words"))
    return array(log_word_length, *(asin(sqrt(ratio)) for ratio in ratios))


def _count(batches: Batches) -> Batches:
    word_bytes = build_byte_lookup(set(range(256)) - set(_WHITE_SPACE))
    whitespace_and_continuation_bytes = _WHITE_SPACE + bytes(range(0x80, 0xC0))
    char_classes = [characters.encode() for characters in _COUNTED_CHARACTERS.values()]
    ignored_bytes = bytes(set(range(256)).difference(*char_classes))
    for batch in split_batches_by_size(batches, "text", 1 << 19):
        codes, _, word_offsets = split_words(batch["text"], word_bytes)
        data, offsets = flatten(batch["text"])
        counts = np.zeros((len(batch), len(_COUNTS)), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            text = data[start:end].tobytes()
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            word_chars = len(text.translate(None, whitespace_and_continuation_bytes))
            counts[row, 1:4] = word_chars, len(lines), len(lines) - len(set(lines))
            filtered = text.translate(None, ignored_bytes)
            counts[row, 5:] = [
                len(filtered) - len(filtered.translate(None, chars))
                for chars in char_classes
            ]
        counts[:, 0], counts[:, 4] = np.diff(word_offsets), _count_repeated_words(
            codes, word_offsets
        )
        metadata = batch.drop_columns("text")
        yield pa.record_batch(
            [*metadata.columns, *counts.T], [*metadata.schema.names, *_COUNTS]
        )


def _count_repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes, starts, ngram_offsets = window_hashes(
        splitmix64(codes), offsets, REPEAT_WINDOW
    )
    doc_idx = owners(ngram_offsets)
    ngram_ids = (
        pa.array(hashes + splitmix64(doc_idx)).dictionary_encode().indices.to_numpy()
    )
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    newly_covered = np.diff(starts[is_repeated], prepend=-REPEAT_WINDOW).clip(
        max=REPEAT_WINDOW
    )
    return np.bincount(doc_idx[is_repeated], newly_covered, len(offsets) - 1)
