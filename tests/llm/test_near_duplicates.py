"""Tests for weighted MinHash and near-duplicate clustering against all-pairs comparison."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.weighted_minhash import (
    WEIGHT_UNIT,
    SimilarityConfig,
    consistent_samples,
)
from tallyhouse.sources.workspace import workspace
from tests.comparison import to_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_edge_case_documents,
    with_conflicting_columns,
    words,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows, smoothing=SimilarityConfig().idf_smoothing):
    vectors = {}
    for text in {text or "" for _, text in rows}:
        tokens = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        vectors[text] = Counter(tuple(tokens[start : start + 5]) for start in starts)
    doc_freq = Counter(shingle for shingles in vectors.values() for shingle in shingles)
    for shingles in vectors.values():
        for shingle in shingles:
            smoothed_freq = doc_freq[shingle] / len(vectors) + smoothing
            shingles[shingle] *= math.ceil(math.log1p(1 / smoothed_freq) * WEIGHT_UNIT)
    totals = {text: weights.total() for text, weights in vectors.items()}

    def is_similar(shorter, longer):
        overlap = (vectors[shorter] & vectors[longer]).total()
        return overlap and overlap / (totals[shorter] + totals[longer] - overlap) >= 0.8

    pairs = itertools.combinations(sorted(vectors, key=len), 2)
    clusters = find_connected_components(
        vectors, (pair for pair in pairs if is_similar(*pair))
    )
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(set(member_ids) - {None}, default=None), len(member_ids)


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        edited[position] = f"edit{rng.random():.6f}".replace(".", "")
    return edited


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**63, size=size, dtype=np.uint64)
    weights_a, weights_b = rng.integers(1000, 9000, (2, size))
    collisions = consistent_samples(shingles, weights_a, 1000) == consistent_samples(
        shingles, weights_b, 1000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.05)


def test_clusters_match_brute_force(frame):
    rng, texts = random.Random(4), []
    for _ in range(6):
        original = words(rng, 160)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(12)
        ]
    chain = [words(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Many similar texts that meet the threshold only in pairs, so no first pivot can find them all.
    base_tokens = words(rng, 240)
    for _ in range(50):
        variant = apply_random_edits(rng, base_tokens, 2)
        texts += [variant, [*variant, "too"]]
    texts += [
        *chain,
        ["Two", "words"],
        ["TWO,", "words!"],
        ["two"],
        ["la"] * 99,
        ["la"] * 9,
    ]
    rows = [
        *enumerate(map(" ".join, rng.sample(texts, len(texts)))),
        *generate_edge_case_documents(),
    ]
    expected = to_multiset(brute_force_clusters(rows))
    assert (
        to_multiset(
            cluster_near_duplicates(with_conflicting_columns(frame(DOCS_SCHEMA, rows)))
        )
        == expected
    )
    assert {1, 2, 13} <= {size for *_, size in expected}


@pytest.mark.parametrize("with_original", [True, False])
def test_clusters_near_threshold_texts_exactly_with_few_comparisons(
    frame, monkeypatch, with_original
):
    rng = random.Random(8)
    original = words(rng, 100)
    texts = [original] * with_original
    for _ in range(300):
        texts.append(list(original))
        for position in rng.sample(range(100), rng.randint(1, 3)):
            texts[-1][position] = rng.choice(
                ["the", "of", f"rare{rng.randrange(9999)}"]
            )
    rows = list(enumerate(map(" ".join, texts)))
    pair_counts = []
    original_with_vectors = near_duplicates._with_vectors

    def with_vectors_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_with_vectors(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_with_vectors", with_vectors_spy)
    expected = to_multiset(brute_force_clusters(rows, smoothing=1))
    assert (
        to_multiset(
            cluster_near_duplicates(
                frame(DOCS_SCHEMA, rows), SimilarityConfig(idf_smoothing=1)
            )
        )
        == expected
    )
    cluster_sizes = [size for *_, size in expected]
    assert cluster_sizes.count(1) > 30 and max(cluster_sizes) > 5
    assert sum(pair_counts) < 20 * len(rows)


def test_keeps_one_row_per_cluster(frame):
    text, other_text = (" ".join(words(random.Random(seed), 200)) for seed in (5, 6))
    expected_rows = [
        (3, f"{text} more"),
        (5, other_text),
        (None, "nameless"),
        (1, None),
        (1, "same id"),
    ]
    duplicate_rows = [
        (4, text),
        (None, text),
        (5, other_text),
        (None, "nameless"),
        (2, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame(DOCS_SCHEMA, duplicate_rows + expected_rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        with_conflicting_columns(frame(DOCS_SCHEMA, expected_rows))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(frame, rows):
    assert to_multiset(drop_near_duplicates(frame(DOCS_SCHEMA, rows))) == to_multiset(
        rows
    )


def test_connected_components_on_random_graph(spark, frame):
    rng = random.Random(7)
    edges = [sorted(rng.sample(range(150), 2), reverse=True) for _ in range(110)]
    expected_roots = {
        node: min(members)
        for node, members in find_connected_components(range(150), edges).items()
    }
    with workspace(spark) as ws:
        actual = to_multiset(
            connected_components(ws, frame("node long, root long", edges))
        )
    assert actual == to_multiset(
        (node, root) for node, root in expected_roots.items() if node != root
    )
