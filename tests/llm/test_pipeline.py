"""End-to-end corpus pipeline tests on documents with injected defects. Insults are synthetic."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.sources import workspace
from tests.comparison import to_multiset
from tests.llm.corpus import (
    LABELLED_DOCS_SCHEMA,
    generate_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def write_tables(frame, folder, documents, benchmark_items):
    docs = frame(
        f"{LABELLED_DOCS_SCHEMA}, n_chars long",
        [(*row, None, None, None) for row in documents],
    )
    tables = {
        "documents": with_conflicting_columns(docs),
        "labels": frame("doc_id long, toxic int", []),
        "benchmark": frame("item_id long, text string", enumerate(benchmark_items)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_packs_clean_documents_intact(
    spark, frame, tmp_path
):
    rng = random.Random(8)
    original = prose(rng, 300)
    shared_passage = prose(rng, 60)
    benchmark_item = prose(rng, 14)
    first_prefix = prose(rng, 100) + "<"
    second_prefix = prose(rng, 100) + ">"
    edge_cases = generate_edge_case_documents()
    documents = [
        (1, f"You stupid idiot, you m0r0n. {original}"),
        (2, original),
        (3, f"{original} And more."),
        (4, first_prefix + shared_passage),
        (5, second_prefix + shared_passage),
        (6, f"{prose(rng, 80)} {benchmark_item}"),
        *edge_cases,
    ]
    retained = [
        (2, original),
        (4, first_prefix),
        (5, second_prefix),
        *{row for row in edge_cases if row[1] is not None},
    ]
    chunks = corpus_pipeline.run(
        spark, write_tables(frame, tmp_path, documents, [benchmark_item])
    )
    tokenizer, expected = Tokenizer.load(spark), []
    for doc_id, text in retained:
        ids = np.append(tokenizer.encode(pa.array([text]))[0], 0).astype("<u4")
        expected += [
            (doc_id, start, ids[start : start + 1024].tobytes())
            for start in range(0, len(ids), 1024)
        ]
    assert to_multiset(chunks.select("doc_id", "start", "token_ids")) == to_multiset(
        expected
    )


def test_empty_corpus_produces_no_chunks_or_temp_files(
    spark, frame, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    assert (
        corpus_pipeline.run(spark, write_tables(frame, tmp_path, [], [])).count() == 0
    )
    assert not list(shared_dir.iterdir())
