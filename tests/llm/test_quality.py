"""Test text statistics against reference counts and robust estimates on known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import queries
from tallyhouse.llm.covariance import chi_squared_quantile, fit_robust_covariance
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.sources.workspace import workspace
from tests.comparison import to_multiset
from tests.llm.corpus import (
    LABELLED_DOCS_SCHEMA,
    generate_edge_case_documents,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def test_statistics_match_reference_and_small_groups_use_base_rules(frame):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é#\n", "\n", " \x0b", "<\x1c "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(0, 90, 5)
    ] + generate_edge_case_documents()
    docs = with_conflicting_columns(
        frame(LABELLED_DOCS_SCHEMA, [(*row, None, None) for row in rows])
    )
    expected = [(doc_id, *counted(text or "")) for doc_id, text in rows]
    results = evaluate_quality(docs).select("doc_id", *BASE_COLUMNS, "kept", "distance")
    assert to_multiset(results) == to_multiset(
        (*row, not row[-1], None) for row in expected
    )
    assert evaluate_quality(frame(LABELLED_DOCS_SCHEMA, [])).count() == 0


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-3)
    assert chi_squared_quantile(0.999, 7) == pytest.approx(24.3219, abs=1e-3)


def test_robust_covariance_ignores_outlier_cluster(spark, frame):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1.0, 0.9], [0.9, 1.0]])
    clean = rng.multivariate_normal([5, -5], true_cov, 4000)
    # Multivariate outliers: each coordinate is in range, but together they violate the correlation.
    contaminated = np.vstack([clean, rng.normal([6.5, -6.5], 0.1, (600, 2))])
    groups = {
        "clean": clean,
        "spoiled": contaminated,
        "flat": np.ones((50, 2)),
        "few": clean[:5],
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    with workspace(spark) as scratch:
        points = frame("group string, point array<double>", rows)
        estimates = {
            row.group: row
            for row in fit_robust_covariance(scratch, points, [0.01, 0.01]).collect()
        }
    covariances = {
        name: np.linalg.inv(np.reshape(row.precision, (2, 2)))
        for name, row in estimates.items()
    }
    assert set(estimates) == {"clean", "spoiled", "flat"}
    assert covariances["clean"] == pytest.approx(true_cov, abs=0.1)
    assert covariances["flat"] == pytest.approx(np.eye(2) * 1e-4)
    assert estimates["spoiled"].location == pytest.approx([5, -5], abs=0.1)
    assert covariances["spoiled"] / covariances["spoiled"][0, 0] == pytest.approx(
        true_cov, abs=0.05
    )


def test_quality_is_evaluated_per_language_and_source(frame):
    rng = random.Random(1)
    rows = [(n, prose(rng, 200), "xx", "web") for n in range(150)]
    rows += [(n, prose(rng, 200).upper(), "xx", "telegrams") for n in range(150, 185)]
    rows += [
        (-1, prose(rng, 200).upper(), "xx", "web"),
        (-2, prose(rng, 200), "xx", "telegrams"),
    ]
    rows += [
        (-3, prose(rng, 200).replace(" ", " | "), "xx", None),
        (185, prose(rng, 99), "xx", None),
    ]
    rejected = evaluate_quality(frame(LABELLED_DOCS_SCHEMA, rows)).filter("NOT kept")
    assert {row.doc_id for row in rejected.collect()} == {-1, -2, -3}


def test_quality_results_agree_with_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labelled_results = queries.quality_results(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    passing_by_label = labelled_results.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(passing_by_label.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] >= 0.99
    assert retention_rates[0] <= 0.2
