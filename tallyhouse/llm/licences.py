"""Detect licences by hashing their normalised text, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import let
from tallyhouse.llm.licence_texts import standard_texts
from tallyhouse.llm.tasks import doc_id, row_key, text_or_empty
from tallyhouse.operators.keyed import lookup

# Spelling variants mapped to their canonical form. Patterns match at the start of a word, so
# inflected forms are normalised too.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    r"copyright\W+owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_COMMENT_PREFIX = r"[ \t#*/;%>!<-]*+"
_COPYRIGHT_LINE = (
    rf"{_COMMENT_PREFIX}(?:copyright[ \t:]*(?:\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\)[ \t]*\d{{4}})[^\n]*"
    rf"(?:\n{_COMMENT_PREFIX}all rights reserved\W*?$)?"
)
_LIST_MARKER = rf"{_COMMENT_PREFIX}\(?(?:\d{{1,2}}|[a-h])[.)](?=[ \t]+\p{{L}})"


def load_known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Load ``(licence, text)`` rows from the built-in texts and each ``<licence>.txt`` in ``folder``."""
    rows = [
        struct(lit(name).alias("licence"), lit(text).alias("text"))
        for name, text in standard_texts()
    ]
    builtin_licences = spark.range(1).select(inline(array(*rows)))
    if folder is None:
        return builtin_licences
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return builtin_licences.union(
        files.select(regexp_replace("_metadata.file_name", r"\.txt$", ""), "value")
    )


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, the sorted detected ``licences`` and ``is_licence_text`` for each document.

    The full text is matched against ``known_licences`` (by default from ``load_known_licences``),
    as is each complete paragraph and line, to find notices in longer documents. Matching ignores
    case, punctuation, whitespace, list markers, copyright lines and the variants in
    ``EQUIVALENT_SPELLINGS``, but is otherwise exact. Null or empty text matches nothing, and text
    listed under several licences matches all of them. A full-text match takes precedence, so sample
    notices embedded in a licence are ignored.
    """
    known_licences = (
        load_known_licences(docs.sparkSession)
        if known_licences is None
        else known_licences
    )
    digests = (
        known_licences.select(
            "licence",
            _remove_newlines(normalise_licence_text(text_or_empty())).alias("unit"),
        )
        .filter(col("unit") != "")
        .select("licence", sha2("unit", 256).alias("digest"))
        .distinct()
    )
    candidates = docs.select(row_key(), text_or_empty()).select(
        "key",
        posexplode(
            let(normalise_licence_text(col("text")), _split_match_candidates)
        ).alias("place", "unit"),
    )
    full_text_licences = collect_set(when(col("place") == 0, col("licence")))
    detected_licences = when(F.min("place") == 0, full_text_licences).otherwise(
        collect_set("licence")
    )
    matches = (
        candidates.select("key", "place", sha2("unit", 256).alias("digest"))
        .join(digests, "digest")
        .groupBy("key")
        .agg(
            sort_array(detected_licences).alias("licences"),
            F.min("place").alias("place"),
        )
    )
    return lookup(docs.select(row_key(), doc_id()), matches, "key").select(
        "doc_id",
        coalesce("licences", array().cast("array<string>")).alias("licences"),
        col("place").eqNullSafe(0).alias("is_licence_text"),
    )


def normalise_licence_text(text: Column) -> Column:
    """Normalise text to lowercase letters and digits with canonical spelling, keeping line breaks."""
    stripped = regexp_replace(
        lower(text), rf"(?md)^(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    normalised = replace(let(stripped, _normalise_spelling), lit("&"), lit("and"))
    return regexp_replace(normalised, r"[^\p{L}\p{N}\n]+", "")


def _normalise_spelling(text: Column) -> Column:
    normalised = text
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = regexp_replace(normalised, f"(?<![a-z]){variant}", canonical)
    # A single regex check lets most texts skip the chain of replacements.
    has_variant = text.rlike(f"(?<![a-z])(?:{'|'.join(EQUIVALENT_SPELLINGS)})")
    return when(has_variant, normalised).otherwise(text)


def _split_match_candidates(lines: Column) -> Column:
    """Return the full text followed by its distinct paragraphs and lines."""
    paragraphs = transform(split(lines, "\n\n"), _remove_newlines)
    return array_distinct(
        concat(array(_remove_newlines(lines)), paragraphs, split(lines, "\n"))
    )


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))
