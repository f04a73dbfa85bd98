"""Test toxicity text normalisation, matching, scoring and learning. All insults are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    normalise_text,
)
from tests.comparison import to_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_edge_case_documents,
    prose,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def match_terms(text, lexicon=ENGLISH_INSULTS):
    return [term for *_, term in LexiconMatcher(lexicon).hits(normalise_text(text))]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ïdiót",
        "id\u200biot",
        "ｉｄｉｏｔ",
        "id!ot",
        "𝐢𝐝𝐢𝐨𝐭$$$",
    ],
)
def test_normalises_obfuscated_spellings(disguise):
    assert normalise_text(f"you {disguise}.") == " you idiot "


def test_normalisation_is_independent_of_chunk_size(monkeypatch):
    text = "a$$et  -- $o \u200b\u200b\u200b\u200b w@$te!! 漢字 "
    expected = normalise_text(text)
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 3)
    assert normalise_text(text) == expected


def test_terms_match_whole_words_stems_and_phrases():
    assert match_terms("an oxymoron, trashed") == []
    assert match_terms("Morons! scum scum, shut\nup") == [
        "moron*",
        "scum",
        "scum",
        "shut up",
    ]
    assert match_terms("dolts dolt", Lexicon({"dolt*": 1, "dolts": 2})) == [
        "dolts",
        "dolt*",
    ]
    assert match_terms("idiot", Lexicon({})) == []


def test_allowlisted_phrase_suppresses_only_contained_match():
    assert match_terms("put it in the trash can, you trash") == ["trash"]


def test_scores_increase_with_weight_and_decrease_with_length(frame):
    filler = prose(random.Random(0), 20_000)
    rows = [
        (1, "you idiot"),
        (2, "you stupid idiot"),
        (3, f"{filler} you idiot"),
        (4, "you"),
    ]
    scores = dict(
        toxicity.score_toxicity(frame(DOCS_SCHEMA, rows))
        .select("doc_id", "score")
        .collect()
    )
    assert 1 > scores[2] > scores[1] > toxicity.THRESHOLD > scores[3] > scores[4] == 0


def test_edge_case_rows_score_zero_and_pass_filter_unchanged(frame):
    clean = with_conflicting_columns(frame(DOCS_SCHEMA, generate_edge_case_documents()))
    docs = clean.union(
        with_conflicting_columns(frame(DOCS_SCHEMA, [(None, "stupid idiot")] * 2))
    )
    assert to_multiset(toxicity.drop_toxic(docs)) == to_multiset(clean)
    scores = toxicity.score_toxicity(clean).select("doc_id", "score")
    assert to_multiset(scores) == to_multiset(
        (doc_id, 0.0) for doc_id, _ in generate_edge_case_documents()
    )
    assert toxicity.score_toxicity(frame(DOCS_SCHEMA, [])).count() == 0


def test_learn_lexicon_finds_new_terms_and_ignores_words_from_near_duplicates(frame):
    rng = random.Random(1)

    def make_text(*extra_words):
        return " ".join(
            rng.sample([*words(rng, 60), *extra_words], 60 + len(extra_words))
        )

    duplicate_text = make_text("grobnik", "bystander")
    toxic = [make_text("grobnik", "grobnik") for _ in range(20)] + [
        f"{duplicate_text} {n}" for n in range(15)
    ]
    clean = [make_text("trash") for _ in range(300)]
    docs = frame(
        DOCS_SCHEMA, [*enumerate(toxic + clean), *generate_edge_case_documents()[:-1]]
    )
    label_rows = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    labels = frame(
        LABELS_SCHEMA,
        [
            *label_rows,
            *label_rows[:3],
            (-1, 1),
            (-6, None),
            (None, 1),
            (-7, 0),
            (-7, 1),
        ],
    )
    lexicon = toxicity.learn_lexicon(with_conflicting_columns(docs), labels)
    assert match_terms("trash gr0bn1k bystander idiot", lexicon) == [
        "grobnik",
        "idiot*",
    ]


def test_rare_words_in_duplicate_documents_do_not_displace_toxic_terms(frame):
    rng = random.Random(3)
    duplicate_text = " ".join(map("".join, itertools.product("cdfhjqwxyzgm", repeat=4)))
    insults = [" ".join([*words(rng, 5), "grobnik", *words(rng, 5)]) for _ in range(20)]
    toxic = [duplicate_text] * 25 + insults
    texts = toxic + ["so be it " * 20_000] * 20
    labels = frame(
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
    )
    lexicon = toxicity.learn_lexicon(frame(DOCS_SCHEMA, list(enumerate(texts))), labels)
    assert match_terms(f"grobnik {duplicate_text}", lexicon) == ["grobnik"]


def test_max_labels_limits_training_sample(frame):
    rng = random.Random(2)
    texts = [
        " ".join([*words(rng, 30), *["grobnik"] * (doc_id % 10 == 0)])
        for doc_id in range(1_000)
    ]
    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    labels = frame(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1_000)]
    )
    assert match_terms("grobnik", toxicity.learn_lexicon(docs, labels, max_labels=400))
    assert not match_terms(
        "grobnik", toxicity.learn_lexicon(docs, labels, max_labels=1)
    )


def test_empty_labels_return_seed_lexicon(frame):
    docs = frame(DOCS_SCHEMA, [(1, "idiot")])
    assert toxicity.learn_lexicon(docs, frame(LABELS_SCHEMA, [])) == ENGLISH_INSULTS


def test_precision_and_recall_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_scores = scores.join(queries.read_table(spark, folder, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labelled_scores.agg(
        F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_positives / predicted_positives >= 0.95
    assert true_positives / actual_positives >= 0.9
