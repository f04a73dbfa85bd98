"""Tests for the phrase index and decontamination against brute-force reference implementations."""

import random
import re

import pytest
from pyspark import SparkContext

from tallyhouse.llm.decontamination import measure_contamination, drop_contaminated
from tallyhouse.llm.phrase_index import PhraseIndex
from tests.comparison import to_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_edge_case_documents,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def extract_ngrams(text, n):
    words = tokenize_words(text)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def brute_force_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in extract_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def brute_force_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return {
        (start, end)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    }


@pytest.fixture(scope="module")
def leaks():
    rng = random.Random(2)
    medium_text = prose(rng, 30)
    short_text = prose(rng, 12)
    long_text = prose(rng, 2500)
    edge_case_docs = generate_edge_case_documents()
    items = [
        (10, medium_text),
        (9, short_text),
        (9, "Short ITEM"),
        (100, short_text),
        (11, long_text),
        (None, "no name"),
        (12, None),
        (13, "..."),
        (14, "la " * 11),
        (15, edge_case_docs[-1][1][-200:]),
        (16, "Émile's"),
    ]
    short_text_words = short_text.split()
    docs = [
        (
            1,
            f"{prose(rng, 40)} {medium_text} {prose(rng, 9)}\n{short_text.replace(' ', ' - ')}",
        ),
        (2, " ".join(medium_text.split()[3:12])),
        (3, " ".join(short_text_words[:6])),
        (4, " ".join(short_text_words[6:])),
        (5, "a short item, short_item; shorter item"),
        (6, " ".join(long_text.split()[1015:1040])),
        (7, "la " * 25),
        (7, "la " * 25),
        (8, "émile's"),
        (None, "It has no name."),
        *edge_case_docs,
    ]
    return docs, items


def test_contamination_matches_brute_force(frame, leaks, tmp_path):
    docs, items = leaks
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, docs)).coalesce(2)
    PhraseIndex.build(docs_df, str(tmp_path / "index"), shard_bytes=2000)
    index = PhraseIndex(docs_df.sparkSession, str(tmp_path / "index"))
    report = measure_contamination(
        index, with_conflicting_columns(frame(ITEMS_SCHEMA, items))
    ).collect()
    expected = to_multiset(brute_force_contamination(docs, items))
    assert to_multiset((*row[:3], tuple(row.item_ids)) for row in report) == expected
    assert (1, 91, 42, ("10", "100", "9")) in expected


def test_only_contaminated_documents_are_dropped(frame, leaks):
    docs, items = leaks
    clean_docs = [
        doc
        for doc, contamination in zip(docs, brute_force_contamination(docs, items))
        if not contamination[2]
    ]
    decontaminated_df = drop_contaminated(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs)), frame(ITEMS_SCHEMA, items)
    )
    assert to_multiset(decontaminated_df) == to_multiset(
        with_conflicting_columns(frame(DOCS_SCHEMA, clean_docs))
    )


@pytest.mark.parametrize("slop", [0, 3])
def test_multi_block_search_finds_all_minimal_spans(frame, tmp_path, slop):
    rng = random.Random(slop)

    def generate_text(max_words):
        return " ".join(rng.choices("aaaabbbcde", k=rng.randint(0, max_words)))

    docs = [(n, generate_text(40)) for n in range(40)]
    queries = [(str(n), generate_text(6)) for n in range(25)]
    index = PhraseIndex.build(
        frame(DOCS_SCHEMA, docs), str(tmp_path / "index"), shard_bytes=400
    )
    matches_df = index.search(
        frame("query_id string, text string", queries), 4, slop, block_bytes=300
    )
    expected = {
        (doc_id, query_id, *span)
        for doc_id, doc_text in docs
        for query_id, query_text in queries
        for phrase in extract_ngrams(query_text, 4)
        for span in brute_force_spans(tokenize_words(doc_text), phrase, slop)
    }
    spans = [
        (row.doc_id, row.query_id, *span)
        for row in matches_df.collect()
        for span in row.spans
    ]
    assert to_multiset(spans) == to_multiset(expected)


def test_each_query_block_broadcast_is_released_before_the_next(
    frame, tmp_path, monkeypatch
):
    original_broadcast = SparkContext.broadcast
    broadcasts = []
    active_counts = []

    def count_active_broadcasts():
        return sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)

    def broadcast_spy(context, value):
        broadcasts.append(original_broadcast(context, value))
        active_counts.append(count_active_broadcasts())
        return broadcasts[-1]

    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    docs_df = frame(DOCS_SCHEMA, [(n, f"phrase number {n}") for n in range(9)])
    index = PhraseIndex.build(docs_df, str(tmp_path / "index"))
    matches_df = index.search(
        docs_df.withColumnRenamed("doc_id", "query_id"), block_bytes=120
    )
    assert to_multiset(matches_df.select("doc_id", "query_id")) == to_multiset(
        (n, str(n)) for n in range(9)
    )
    assert active_counts == [1, 1, 1]
    assert count_active_broadcasts() == 0


def test_empty_tables(frame):
    assert (
        drop_contaminated(
            frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            frame(DOCS_SCHEMA, [(1, "a"), (2, None)]), frame(ITEMS_SCHEMA, [])
        ).count()
        == 2
    )
