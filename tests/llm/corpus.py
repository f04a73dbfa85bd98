"""Synthetic text and rows for testing the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row digest spans kept score class group start found count piece host point words draw"
    " n_words payload place"
).split()

_SYLLABLES = "ba be ko ku ma me no nu pa pe ra re sa so ta tu va ve ça né zü".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` synthetic words, split into sentences and lines."""
    remaining, text = words(rng, count), ""
    while remaining:
        length = rng.randint(5, 14)
        sentence = " ".join(remaining[:length])
        remaining = remaining[length:]
        text += f"{sentence.capitalize()}.{rng.choice(['  ', ' ', ' ', chr(10)])}"
    return text.strip()


def generate_edge_case_documents(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Return null/duplicate IDs, duplicate rows, and null, empty, wordless, CJK and long texts."""
    rng = random.Random(seed)
    duplicate_text = prose(rng, 70)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t "),
        (-4, "?!"),
        (-5, "漢字のテキスト、😀 emoji\u00a0and\u2003spaces\0 too\r\n"),
        (None, prose(rng, 60)),
        (None, None),
        (-6, prose(rng, 50)),
        (-6, prose(rng, 55)),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (2**62, " ".join(words(rng, 120_000))),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
