"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalised text."""

from __future__ import annotations

import functools
import itertools
import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    count_distinct,
    exp,
    explode,
    least,
    left,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import split_batches_by_size
from tallyhouse.llm.tasks import (
    Batches,
    doc_id,
    map_batches,
    row_key,
    ship_library,
    text_or_empty,
)
from tallyhouse.sources.workspace import Workspace, workspace

THRESHOLD = 0.7

# Lower-case Cyrillic, Greek and Latin homoglyphs, keyed by the ASCII letter that they or their
# upper-case forms resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols. Since 1 can mean i or l, both letters normalise to i.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "l": "i",
}
SIGNS = {"@": "a", "$": "s", "!": "i"}

_STEM_LETTERS = 4
_CHARACTERS_AT_ONCE = 1 << 20
# Smoothing added to each word count, so one hit in a very short text doesn't inflate its score.
_PRIOR_WORDS = 25


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases and scoring parameters.

    A term is a word, a phrase, or a stem such as ``idiot*``. If several start at the same word, the
    longest match is used. A text's *density* is the sum of matched weights divided by its word
    count raised to ``length_exponent``. The score is a logistic function of the log density and
    equals 0.5 at ``midpoint``.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    length_exponent: float = 0.5
    midpoint: float = 0.04
    slope: float = 2.0

    def score(self, total_weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        density = total_weight / (n_words + _PRIOR_WORDS) ** self.length_exponent
        odds = (density / self.midpoint) ** self.slope
        return odds / (1 + odds)


# Common English insults and allowlisted phrases. Less ambiguous insults have higher weights.
ENGLISH_INSULTS = Lexicon(
    {
        "asshole*": 1.5,
        "bastard*": 1.0,
        "bitch*": 1.5,
        "clown": 0.5,
        "cretin*": 1.0,
        "disgusting": 0.6,
        "dumb": 0.6,
        "dumbass": 1.5,
        "fool": 0.5,
        "fuck*": 1.5,
        "go to hell": 1.5,
        "hate you": 1.0,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "jerk": 0.6,
        "kill yourself": 3.0,
        "loser*": 0.8,
        "moron*": 1.0,
        "pathetic": 0.7,
        "scum": 1.0,
        "scumbag*": 1.5,
        "shit*": 1.0,
        "shut up": 0.7,
        "stupid": 0.8,
        "trash": 0.5,
        "ugly": 0.4,
        "worthless": 0.7,
    },
    (
        "bastard file",
        "circus clown",
        "class clown",
        "clown fish",
        "dumb luck",
        "dumb waiter",
        "fool's gold",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash bin",
        "trash can",
        "ugly duckling",
    ),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_hits`` and ``n_words`` for each document.

    The score depends only on the text. Texts with no hits, including null or empty ones, score 0.
    """
    return docs.select(
        doc_id(), _toxicity_score_column(docs.sparkSession, lexicon).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    return docs.filter(
        _toxicity_score_column(docs.sparkSession, lexicon)["score"] < threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_INSULTS,
    min_lift: float = 5.0,
    min_significance: float = 12.0,
    max_labels: int = 500_000,
) -> Lexicon:
    """Extend and reweight ``seed`` using documents whose ``toxic`` value in ``labels`` is 0 or 1.

    A word or stem becomes a term if it is at least ``min_lift`` times as frequent in toxic text as
    in clean text, with a p-value below ``exp(-min_significance)``. Occurrences count once per
    document and once per pair of neighbouring words, so duplicates of one toxic text don't mark
    all its rare words as toxic. Every term that still meets both thresholds is kept.
    Null and conflicting labels are ignored. If there are no labels, ``seed`` is returned.

    If there are more than ``max_labels`` labels, a random sample of that size is used. The labels
    are broadcast to avoid shuffling the corpus text for the join.
    """
    with workspace(docs.sparkSession) as work:
        broadcast_labels = broadcast(_get_unanimous_labels(labels, max_labels))
        labelled = docs.select(doc_id(), text_or_empty()).join(
            broadcast_labels, "doc_id"
        )
        examples = work.store(labelled.select(row_key(), "toxic", "text"))
        counts = map_batches(
            examples, _count_terms, "term string, toxic long, clean long"
        )
        counts = work.store(_sum_by_term(counts))
        totals = counts.filter(col("term").isNull()).first()
        if not totals or not (totals.toxic and totals.clean):
            return seed
        prior = totals.toxic / (totals.toxic + totals.clean)
        is_significant = (_log_lift(prior) >= math.log(min_lift)) & (
            _chernoff_exponent(prior) >= min_significance
        )
        candidates = work.store(counts.filter(is_significant))
        pruned_candidates = _optimistic_count_bounds(candidates, examples).filter(
            is_significant
        )
        weights = {
            _normalise_term(term): weight for term, weight in seed.weights.items()
        }
        candidate_lexicon = replace(
            seed,
            weights={row.term: 1.0 for row in pruned_candidates.collect()} | weights,
        )
        hits = _store_hits(work, examples, candidate_lexicon)

        distinct_counts = hits.groupBy("term", "toxic").agg(
            least(count_distinct("key"), count_distinct("context")).alias("uses")
        )
        class_counts = distinct_counts.select(
            "term",
            when(col("toxic"), col("uses")).otherwise(0).alias("toxic"),
            when(col("toxic"), 0).otherwise(col("uses")).alias("clean"),
        )
        # Scale so that a lift of 100 gives a weight of 1, the same as a typical insult.
        weight = when(is_significant, _log_lift(prior) / math.log(100))
        is_benign = (col("clean") >= min_significance) & (
            _log_lift(prior) < math.log(min_lift)
        )
        classified_terms = _sum_by_term(class_counts).filter(is_significant | is_benign)
        weights |= dict(classified_terms.select("term", zeroifnull(weight)).collect())
        learned_lexicon = replace(
            seed,
            weights={term: value for term, value in sorted(weights.items()) if value},
        )
        return _calibrate_lexicon(
            learned_lexicon, _store_hits(work, examples, learned_lexicon)
        )


def _get_unanimous_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return a boolean ``toxic`` label for up to ``max_labels`` documents whose labels agree."""
    valid_labels = labels.select(doc_id(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sample_key = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    label_means = (
        valid_labels.filter(sample_key < max_labels)
        .groupBy("doc_id")
        .agg(avg("toxic").alias("share"))
    )
    sampled_labels = (
        label_means.filter("share IN (0, 1)")
        .orderBy(sample_key, "doc_id")
        .limit(max_labels)
    )
    return sampled_labels.select("doc_id", (col("share") == 1).alias("toxic"))


def normalise_text(text: str) -> str:
    """Normalise text to lower-case words, separated and surrounded by single spaces.

    Accents and invisible characters are removed. Homoglyphs and leetspeak digits are mapped to
    letters, as are leetspeak symbols followed by a letter. Other symbols are word separators.
    """
    char_table, symbol_table = _build_normalisation_tables()
    parts, after_space = [" "], True
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        # Include one character of lookahead to check what follows a symbol.
        chunk = text[start : start + _CHARACTERS_AT_ONCE + 1].encode(
            "utf-32-le", "replace"
        )
        code_points = np.frombuffer(chunk, np.uint32)
        letters = char_table.take(code_points, mode="clip")
        if any(symbol.encode() in chunk for symbol in SIGNS):
            replacements = symbol_table.take(code_points[:-1], mode="clip")
            np.copyto(
                letters[:-1],
                replacements,
                where=(replacements > 0) & (letters[1:] > 32),
            )
        letters = letters[:_CHARACTERS_AT_ONCE]
        letters = letters[letters > 0]
        is_space = np.append(after_space, letters == 32)
        parts.append(
            letters[~(is_space[1:] & is_space[:-1])].tobytes().decode("utf-32-le")
        )
        after_space = is_space[-1]
    return "".join(parts) + ("" if after_space else " ")


@functools.cache
def _build_normalisation_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point.

    The first maps a character to its normalised letter, a space, or 0 to drop it. The second maps
    leetspeak symbols to letters.
    """
    glyph_to_ascii = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def normalise_char(character: str) -> str:
        if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
            return "\0"
        if unicodedata.category(character)[0] not in "LMN":
            return " "
        parts = unicodedata.normalize(
            "NFKD", glyph_to_ascii.get(character, character)
        ).lower()
        base_chars = [part for part in parts if not unicodedata.combining(part)]
        letter = base_chars[0] if len(base_chars) == 1 else character.lower()[0]
        letter = glyph_to_ascii.get(letter, letter)
        return SUBSTITUTES.get(letter, letter)

    # The last entry is an unassigned code point. Lookups in higher Unicode planes are clipped to it.
    char_table = np.array(
        [ord(normalise_char(chr(code_point))) for code_point in range(0x20000)],
        np.uint32,
    )
    return char_table, np.array(
        [ord(SIGNS.get(chr(code_point), "\0")) for code_point in range(128)], np.uint32
    )


def _normalise_term(term: str) -> str:
    return normalise_text(term).strip() + "*" * term.endswith("*")


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term in lexicon.weights:
            self._add(
                (
                    normalise_text(term).rstrip()
                    if term.endswith("*")
                    else normalise_text(term)
                ),
                term,
            )
        for phrase in lexicon.exceptions:
            self._add(normalise_text(phrase), None)
        self._automaton.make_automaton()

    def _add(self, pattern: str, term: str | None) -> None:
        if pattern.strip():
            self._automaton.add_word(pattern, (len(pattern), term))

    def hits(self, normalised: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, term)`` for each match not inside a longer term or exception."""
        if not len(self._automaton):
            return []
        matches = [
            (last + 1 - size, last + 1, term)
            for last, (size, term) in self._automaton.iter(normalised)
        ]
        hits, max_end = [], 0
        for start, end, term in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if end > max_end and term is not None:
                hits.append((start, end, term))
            max_end = max(max_end, end)
        return hits


def _toxicity_score_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in text_batches:
            total_weight, n_hits, n_words = np.zeros((3, len(texts)))
            for row, text in enumerate(texts):
                normalised = normalise_text(_decode_utf8(text))
                weights = [
                    lexicon.weights[term] for _, _, term in matcher.hits(normalised)
                ]
                total_weight[row], n_hits[row] = sum(weights), len(weights)
                n_words[row] = normalised.count(" ") - 1
            yield pa.StructArray.from_arrays(
                [
                    lexicon.score(total_weight, n_words),
                    n_hits.astype(np.int64),
                    n_words.astype(np.int64),
                ],
                ["score", "n_hits", "n_words"],
            )

    ship_library(spark)
    return arrow_udf(score_batches, "score double, n_hits long, n_words long")(
        text_or_empty()
    )


def _decode_utf8(text: pa.Scalar) -> str:
    return str(text.as_buffer(), "utf-8", "replace")


def _count_terms(batches: Batches) -> Batches:
    """Count toxic and clean documents per word and stem. The null term holds total word counts."""
    for batch in split_batches_by_size(batches, "text", 8 << 20):
        counts = {True: Counter(), False: Counter()}
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            words = normalise_text(_decode_utf8(text)).split()
            distinct_words = set(words)
            counts[toxic].update(distinct_words)
            counts[toxic].update(
                {
                    f"{word[:_STEM_LETTERS]}*"
                    for word in distinct_words
                    if word[_STEM_LETTERS:]
                }
            )
            counts[toxic][None] += len(words)
        terms = list(counts[True].keys() | counts[False].keys())
        toxic, clean = (
            [counts[label].get(term, 0) for term in terms] for label in (True, False)
        )
        yield pa.record_batch(
            {"term": pa.array(terms, pa.string()), "toxic": toxic, "clean": clean}
        )


def _sum_by_term(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _optimistic_count_bounds(candidates: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each candidate's maximum toxic count and minimum clean count after deduplication.

    A term that fails the thresholds even at these bounds can't be learned, so it can be pruned
    before collecting to the driver.
    """
    word_contexts = map_batches(
        examples.filter("toxic"), _list_contexts, "word string, context long"
    )
    stem = concat(left("word", lit(_STEM_LETTERS)), lit("*"))
    return (
        word_contexts.select(explode(array("word", stem)).alias("term"), "context")
        .join(candidates, "term")
        .groupBy("term")
        .agg(least(F.max("toxic"), count_distinct("context")).alias("toxic"))
        .withColumn("clean", lit(0))
    )


def _list_contexts(batches: Batches) -> Batches:
    """Emit each word with a checksum of the trigram centred on it."""
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        trigrams = set()
        for text in batch["text"]:
            words = ["", *normalise_text(_decode_utf8(text)).split(), ""]
            trigrams.update(zip(words, words[1:], words[2:]))
        if trigrams:
            contexts = [zlib.crc32(" ".join(trigram).encode()) for trigram in trigrams]
            yield pa.record_batch(
                {"word": [word for _, word, _ in trigrams], "context": contexts}
            )


def _log_lift(prior: float) -> Column:
    return log(
        (col("toxic") + prior) / (col("clean") + 1 - prior) * (1 - prior) / prior
    )


def _chernoff_exponent(prior: float) -> Column:
    """Return the Chernoff exponent, assuming each occurrence is toxic with probability ``prior``."""
    total_count = col("toxic") + col("clean")
    return sum(
        zeroifnull(col(name) * log(try_divide(name, total_count * probability)))
        for name, probability in (("toxic", prior), ("clean", 1 - prior))
    )


def _store_hits(work: Workspace, examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    schema = "key binary, toxic boolean, n_words long, term string, weight double, context long"
    return work.store(map_batches(examples, _list_hits, schema, lexicon=lexicon))


def _list_hits(batches: Batches, lexicon: Lexicon) -> Batches:
    matcher = LexiconMatcher(lexicon)
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        hits = []
        for row, text in enumerate(batch["text"]):
            normalised = normalise_text(_decode_utf8(text))
            n_words = normalised.count(" ") - 1
            for start, end, term in matcher.hits(normalised):
                next_word_end = normalised.find(" ", normalised.find(" ", end - 1) + 1)
                context = normalised[
                    normalised.rfind(" ", 0, start) + 1 : next_word_end
                ]
                weight = float(lexicon.weights[term])
                hits.append((row, n_words, term, weight, zlib.crc32(context.encode())))
        if hits:
            rows, *columns = map(pa.array, zip(*hits))
            names = ["key", "toxic", "n_words", "term", "weight", "context"]
            yield pa.record_batch(
                [batch["key"].take(rows), batch["toxic"].take(rows), *columns], names
            )


def _calibrate_lexicon(lexicon: Lexicon, hits: DataFrame) -> Lexicon:
    """Fit the length exponent, slope and midpoint by grid search.

    Maximises the likelihood, with weak regularisation towards the current values.
    """
    documents = hits.groupBy("key", "toxic", "n_words").agg(
        F.sum("weight").alias("evidence")
    )
    # Log-scale binning limits the collect to a few thousand rows, regardless of document count.
    bin_columns = [
        exp(F.round(4 * log(name)) / 4).alias(name) for name in ("evidence", "n_words")
    ]
    bin_counts = (
        documents.groupBy(*bin_columns, col("toxic").cast("int")).count().collect()
    )
    if not bin_counts:
        return lexicon
    total_weight, n_words, toxic, count = np.array(sorted(bin_counts)).T
    typical_length = np.exp(np.average(np.log(n_words + _PRIOR_WORDS), weights=count))

    def evaluate_params(
        exponent: float, slope: float, shift: float
    ) -> tuple[float, Lexicon]:
        exponent_delta = lexicon.length_exponent - exponent
        midpoint = float(
            lexicon.midpoint * math.exp(shift) * typical_length**exponent_delta
        )
        candidate = replace(
            lexicon, length_exponent=exponent, slope=slope, midpoint=midpoint
        )
        likelihood = np.abs(candidate.score(total_weight, n_words) + toxic - 1).clip(
            min=1e-9
        )
        penalty = (
            shift**2 / 4
            + (4 * exponent_delta) ** 2
            + math.log(slope / lexicon.slope) ** 2
        )
        return count @ np.log(likelihood) - penalty / 2, candidate

    grid = itertools.product(
        (0.25, 0.5, 0.75, 1.0), (1.0, 2.0, 4.0, 8.0), np.linspace(-4, 4, 81)
    )
    return max(itertools.starmap(evaluate_params, grid), key=lambda result: result[0])[
        1
    ]
