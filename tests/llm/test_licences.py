"""Tests for licence detection. The copyright holders and the custom licence are fictional."""

import re
import textwrap
from importlib import resources

from tallyhouse.llm.licence_texts import standard_texts
from tallyhouse.llm.licences import load_known_licences, scan_licences
from tests.comparison import to_multiset
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_edge_case_documents,
    with_conflicting_columns,
)

LICENCE_TEXTS = dict(reversed(list(standard_texts())))


def collect_licence_matches(docs_df, known_licences=None):
    return [
        (doc_id, tuple(licences), is_full_match)
        for doc_id, licences, is_full_match in scan_licences(
            docs_df, known_licences
        ).collect()
    ]


def test_each_standard_text_matches_only_its_own_licence(frame):
    known_licences = list(enumerate(standard_texts()))
    docs_df = frame(
        DOCS_SCHEMA, [(doc_id, text) for doc_id, (_, text) in known_licences]
    )
    assert to_multiset(collect_licence_matches(docs_df)) == to_multiset(
        (doc_id, (licence,), True) for doc_id, (licence, _) in known_licences
    )


def test_matching_depends_on_wording_not_formatting(frame):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    commented_mit = textwrap.indent(
        textwrap.fill(mit.upper().replace('"', "“"), 50), " * "
    )
    bsd_variant = (
        re.sub(r"\d\. ", "* ", bsd)
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
    )
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2031 A. Nobody\r\n{commented_mit}",
            ("MIT",),
            True,
        ),
        (mit.replace("sublicense", "sub-licence"), ("MIT",), True),
        (f"© Nobody Ltd\nAll rights reserved.\n{bsd_variant}", ("BSD-3-Clause",), True),
        (LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"), ("Apache-2.0",), True),
        (mit.replace("free of charge", "for a fee"), (), False),
        (mit + "Except on Sundays.", (), False),
        (f"Intro.\n{LICENCE_TEXTS['MPL-2.0']}\nmore", ("MPL-2.0",), False),
        (
            "x\nLICENCED UNDER CC-BY-NC 4.0\ny\nReleased under the MIT License.",
            ("CC-BY-NC-4.0", "MIT"),
            False,
        ),
        ("Not released under the MIT License.", (), False),
    ]
    docs_df = frame(
        DOCS_SCHEMA, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    assert sorted(collect_licence_matches(docs_df)) == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_detects_full_text_of_long_licences(frame):
    licence_dir = resources.files("tallyhouse.llm") / "licence_files"
    names = (
        "Apache-2.0 MPL-2.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only CC0-1.0 CC-BY-3.0"
        " CC-BY-SA-3.0 CC-BY-SA-4.0"
    ).split()
    texts = {
        name: (licence_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in names
    }
    apache = texts["Apache-2.0"]
    cases = [
        *[
            (text.upper().replace("\n", "\r\n"), (name,), True)
            for name, text in texts.items()
        ],
        (apache.partition("APPENDIX")[0], ("Apache-2.0",), True),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
            ("Apache-2.0",),
            True,
        ),
        (texts["LGPL-3.0-only"] + "Except on Sundays.", (), False),
    ]
    docs_df = frame(
        DOCS_SCHEMA, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    assert sorted(collect_licence_matches(docs_df)) == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_loads_custom_licences_from_directory(spark, frame, tmp_path):
    for name in ("Own-1.0", "Own-alias", "Blank"):
        (tmp_path / f"{name}.txt").write_text(
            "--" if name == "Blank" else "Do as you\nplease."
        )
    docs_df = frame(
        DOCS_SCHEMA, [(1, "do as you please"), (1, "do as you please"), (2, "")]
    )
    assert sorted(
        collect_licence_matches(docs_df, load_known_licences(spark, str(tmp_path)))
    ) == [
        *[(1, ("Own-1.0", "Own-alias"), True)] * 2,
        (2, (), False),
    ]


def test_edge_cases_match_no_licence_and_plan_has_no_python_udfs(frame):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, generate_edge_case_documents())
    )
    assert to_multiset(collect_licence_matches(docs_df)) == to_multiset(
        (doc_id, (), False) for doc_id, _ in generate_edge_case_documents()
    )
    assert collect_licence_matches(frame(DOCS_SCHEMA, [])) == []
    plan = scan_licences(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
