"""Test that results are unchanged when tasks fail after processing their input and are retried."""

import random
from datetime import datetime

import pytest

from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.repeats import find_repeats
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.llm.warc import read_warc, write_warc
from tests.comparison import to_multiset
from tests.llm.corpus import DOCS_SCHEMA, PAGES_SCHEMA, prose
from tests.test_retries import fail_first_attempt

_RNG = random.Random(9)
TEXTS = [prose(_RNG, 80) for _ in range(8)]
ROWS = [*enumerate(TEXTS), *[(8, TEXTS[0] + TEXTS[1])] * 2]


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: find_repeats(docs).drop("spans"),
        lambda docs: pack_documents(
            docs, Tokenizer.load(docs.sparkSession), group_bytes=2_000
        ),
    ],
    ids=["repeats", "packing"],
)
def test_task_retries_do_not_change_results(frame, operator):
    docs = frame(DOCS_SCHEMA, ROWS).coalesce(2)
    assert to_multiset(operator(fail_first_attempt(docs))) == to_multiset(
        operator(docs)
    )


def test_retried_warc_write_stores_each_page_exactly_once(spark, frame, tmp_path):
    pages = frame(
        PAGES_SCHEMA, [(page_id, None, text) for page_id, text in enumerate(TEXTS)]
    ).coalesce(2)
    write_warc(fail_first_attempt(pages), str(tmp_path / "out"), datetime(2025, 1, 1))
    payloads = read_warc(spark, str(tmp_path / "out")).select("payload")
    assert to_multiset(payloads) == to_multiset((text.encode(),) for text in TEXTS)
