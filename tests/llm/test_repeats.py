"""Test suffix sorting and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.repeats import find_repeats, remove_repeats
from tallyhouse.llm.suffix_sort import BASE, PrefixHashes, sort_suffixes
from tests.comparison import to_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_edge_case_documents,
    prose,
    with_conflicting_columns,
)

repetitive_bytes_strategy = st.text("aab", min_size=30, max_size=300).map(str.encode)


def brute_force_repeats(rows, size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + size]
        for _, text in encoded_docs
        for i in range(len(text) - size + 1)
    )
    for doc_id, text in encoded_docs:
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                repeat_mask[i : i + size] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), tuple(zip(boundaries[::2], boundaries[1::2])), retained


def collect_repeats(docs, *args):
    rows = find_repeats(docs, *args).collect()
    return to_multiset(
        (doc_id, size, tuple(map(tuple, spans)), retained)
        for doc_id, size, spans, retained in rows
    )


@given(repetitive_bytes_strategy, st.integers(1, 30))
def test_prefix_hashes_find_longest_common_extension(text, depth):
    starts = np.arange(len(text) - depth + 1)
    lengths = PrefixHashes(np.frombuffer(text, np.uint8)).common_extension(
        starts, starts[::-1], depth
    )
    for a, b, length in zip(starts, starts[::-1], lengths):
        assert text[a : a + length] == text[b : b + length]
        assert length == depth or text[a + length] != text[b + length]


# With base 1 a hash is the sum of the bytes, so anagrams collide.
@pytest.mark.parametrize("base", [BASE, 1])
@settings(deadline=None)
@given(repetitive_bytes_strategy, st.integers(1, 30))
def test_suffixes_sort_lexicographically_despite_hash_collisions(base, text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, ties = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth, base
    )
    keys = [(start % 2, text[start : start + depth]) for start in order]
    assert sorted(order) == starts.tolist() and keys == sorted(keys)
    assert ties.tolist() == [
        key == prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


def test_200_byte_repeats_match_brute_force(frame):
    rng = random.Random(3)
    passage = prose(rng, 90)
    edge_cases = generate_edge_case_documents()
    at_threshold = "".join(rng.choices("xyz", k=200))
    below_threshold = "".join(rng.choices("uvw", k=199))
    texts = [
        *(f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(30)),
        f"1{at_threshold}2{below_threshold}3",
        f"4{at_threshold}5{below_threshold}6",
        at_threshold[:100],
        at_threshold[100:],
        "a" * 201,
        "b" * 200,
        "ha " * 30_000,
        edge_cases[-1][1][300_000:300_400],
    ]
    rows = [*enumerate(texts), *edge_cases]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    assert collect_repeats(docs, 200, 8) == to_multiset(brute_force_repeats(rows, 200))


@pytest.mark.parametrize(("size", "max_bucket"), [(1, 512), (9, 16), (14, 512)])
def test_dense_repeats_match_brute_force(frame, size, max_bucket):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("aabé", k=rng.randint(0, 150)))) for n in range(60)]
    rows += [rows[5]] * 40
    assert collect_repeats(frame(DOCS_SCHEMA, rows), size, max_bucket) == to_multiset(
        brute_force_repeats(rows, size)
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(frame):
    schema = f"{DOCS_SCHEMA}, n_chars long"
    rows = [(1, "1é-repeat-è", 0), (2, "2©-repeat-ê3", 0), (3, "-repeat-", 0)]
    unchanged = [(4, None, None), (5, "", 9), (None, "alone", None)]
    docs = with_conflicting_columns(frame(schema, rows + unchanged))
    expected = with_conflicting_columns(
        frame(schema, [(1, "1", 1), (2, "23", 2), *unchanged])
    )
    deduplicated = remove_repeats(docs, 8, length_column="n_chars")
    assert deduplicated.dtypes == docs.dtypes and to_multiset(
        deduplicated
    ) == to_multiset(expected)
    assert remove_repeats(frame(DOCS_SCHEMA, [])).count() == 0
