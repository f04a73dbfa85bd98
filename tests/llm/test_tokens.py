"""Test tokenization, packing and token totals against per-text encoding with ``tokenizers``."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyhouse.llm import queries
from tallyhouse.llm.packing import first_fit, pack_documents, build_padded_sequences
from tallyhouse.llm.token_counts import (
    InconsistentBatchError,
    TokenRollup,
    count_tokens,
    build_deletes,
    build_inserts,
    build_updates,
)
from tallyhouse.llm.tokenizing import DEFAULT_FILE, Tokenizer
from tests.comparison import to_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELLED_DOCS_SCHEMA,
    generate_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def make_reference_encoder(filename):
    reference = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], filename))
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(DEFAULT_FILE)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


fragment_strategy = st.sampled_from(
    [
        *"    \n\t\r\x1c\x85\xa0\u2003ab1é×ß’.'\0漢😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(fragment_strategy | st.text(max_size=2), max_size=14).map("".join),
        max_size=4,
    )
)
def test_distinct_word_encoding_matches_reference(tokenizer, ids_of, texts):
    assert encode_texts(tokenizer, texts) == [ids_of(text) for text in texts]


def test_non_default_tokenizer_matches_reference(spark):
    word_tokenizer = Tokenizer.load(
        spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["Two  Words", ""]
    assert encode_texts(word_tokenizer, texts) == list(
        map(make_reference_encoder("word_bpe_49k.json"), texts)
    )


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


def test_every_token_is_packed_once_without_gaps(frame, tokenizer, ids_of):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, rng.randint(1, 90))) for n in range(200)
    ] + generate_edge_case_documents()
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    packed = pack_documents(docs, tokenizer, capacity=64, group_bytes=100_000).cache()
    chunks = packed.collect()
    expected = []
    chunks_by_sequence = defaultdict(list)
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        expected += [
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert to_multiset(
        (row.doc_id, row.start, row.doc_tokens, row.token_ids) for row in chunks
    ) == to_multiset(expected)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for sequence in build_padded_sequences(packed, 64, pad_id=7).collect():
        sequence_chunks = chunks_by_sequence.pop(sequence.sequence_id)
        assert [0, *accumulate(sequence.lengths)] == [
            *(row.offset for row in sequence_chunks),
            sequence.n_tokens,
        ]
        padding = b"\7\0\0\0" * (64 - sequence.n_tokens)
        assert (
            sequence.token_ids
            == b"".join(row.token_ids for row in sequence_chunks) + padding
        )
        assert len(sequence.token_ids) == 4 * 64
    assert not chunks_by_sequence
    assert pack_documents(frame(DOCS_SCHEMA, []), tokenizer).count() == 0


def test_duplicate_rows_do_not_skew_packing_groups(frame, tokenizer):
    chunks = pack_documents(
        frame(DOCS_SCHEMA, [(1, "same")] * 2000), tokenizer, group_bytes=14_000
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in chunks.collect()).values()) < 300
    )


def test_packing_efficiency_is_high_on_sample_documents(spark, folders):
    chunks = queries.packed_chunks(spark, folders["medium"])
    n_tokens, n_sequences = chunks.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert n_tokens / (1024 * n_sequences) > 0.98


def test_incremental_totals_match_full_recompute(frame, warehouse, tokenizer, ids_of):
    group_keys = [("en", "web"), (None, "web"), ("de", None)]
    unchanged = [
        (*row, *group_keys[n % 3])
        for n, row in enumerate(generate_edge_case_documents())
    ]
    deleted = [(1, "gone", "fr", "x")]
    old_rows = [(2, "old", "en", "web")]
    new_rows = [(2, "new text", "en", "y")]

    def get_counts(rows):
        return count_tokens(
            with_conflicting_columns(frame(LABELLED_DOCS_SCHEMA, rows)), tokenizer
        )

    rollup = TokenRollup(warehouse)
    assert rollup.totals().count() == 0
    assert rollup.commit("a", build_inserts(get_counts(unchanged + deleted + old_rows)))
    assert rollup.commit(
        "b",
        build_deletes(get_counts(deleted)).union(
            build_updates(get_counts(old_rows), get_counts(new_rows))
        ),
    )
    assert rollup.commit("nothing", build_inserts(get_counts([])))
    assert not TokenRollup(warehouse).commit("b", build_deletes(get_counts(deleted)))
    expected = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in unchanged + new_rows:
        expected[source, lang, tokenizer.version] += [
            1,
            len(ids_of(text)),
            len((text or "").encode()),
        ]
    assert to_multiset(rollup.totals()) == to_multiset(
        (*group, *sums) for group, sums in expected.items()
    )
    assert to_multiset(
        rollup.deltas().filter("source = 'x'").select("batch_id", "n_docs")
    ) == to_multiset([("a", 1), ("b", -1)])


def test_interrupted_or_inconsistent_batch_leaves_totals_unchanged(
    frame, warehouse, stop_at_commit
):
    schema = "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
    counts = frame(schema, [("s", "l", "v1", 5, 20), ("s", "l", "v2", None, 20)])
    rollup = TokenRollup(warehouse)
    with stop_at_commit(1):
        rollup.commit("a", build_inserts(counts))
    with pytest.raises(InconsistentBatchError):
        rollup.commit("b", build_deletes(counts))
    assert rollup.commit("a", build_inserts(counts))
    assert to_multiset(rollup.totals()) == to_multiset(
        [("s", "l", "v1", 1, 5, 20), ("s", "l", "v2", 1, 0, 20)]
    )
