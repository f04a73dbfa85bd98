"""Generate small source tables of edge-case rows. All values, valid or not, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import COUNTRY_CODES, RETAIL_SCHEMAS, SOURCE_SCHEMAS

TEXTS = [
    *(
        "Ann",
        "ann",
        " Ann ",
        "",
        "NULL",
        "N/A",
        "NaN",
        "é",
        "e\u0301",
        "自転車",
        "🚲",
        "\uffff",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "007",
        "\t",
    ),
]
VALUES_BY_TYPE = {
    "bigint": [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -1, 2**63 - 1],
    "int": [1, 2, 3, 0, -2, 2023, 2024, 2**31 - 1],
    "decimal(18,2)": [
        Decimal(value) for value in "0 0.15 1 9.99 20 -3.5 9999999999999999.99".split()
    ],
    "boolean": [True, False],
    "date": [
        *(date(2024, 12, day) for day in (1, 5, 30, 31)),
        *(date(2024, 10, 2), date(2024, 10, 3), date(2024, 11, 3), date(2023, 3, 12)),
        *(date(1970, 1, 1), date(2099, 12, 31), date(1, 1, 1), date(9999, 12, 31)),
    ],
    "string": TEXTS,
    "email": [
        *(
            "a@example.com",
            " A@Example.com\t",
            "é+x@example.org",
            "a@example.museum",
            "b@example",
        ),
        *("a@example.com\n", "", "NA", "none"),
    ],
    "phone": [
        "(555) 010-0100",
        "555.010.0100",
        "555-0100",
        "555\v0100",
        "555-010",
        "",
        "N/A",
    ],
}
VALID_FIELDS = {
    "bigint": ["1", "2", "3", "4", '"5"', "-1", "006", "9223372036854775807"],
    "int": ["1", "-2", '"3"', "0", "2147483647"],
    "decimal(18,2)": [
        "9.99",
        "1",
        "0.005",
        "-0.005",
        '"2.344"',
        "9999999999999999.994",
    ],
    "boolean": ["1", "0", "TRUE", "false"],
    "date": [
        "2024-2-29",
        "20240301",
        "3/2/2024",
        '"2024-03-03"',
        "1582-10-10",
        "0001-1-1",
    ],
    "string": [
        "Ann",
        " ann ",
        '""',
        '"a,b"',
        '"""q"""',
        "N/A",
        "b\\",
        "a@example.com",
        "555-0100",
    ],
}
INVALID_FIELDS = [
    *(
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "１",
        '""',
        "yes",
        "null",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "9999999999999999.995",
        "2023-2-29",
        "24-1-1",
        "1\n",
    ),
]
DAYS = [date(2025, 1, day) for day in (1, 2, 3, 6)]
EXPORT_TIMESTAMPS = [
    datetime(2025, 3, 8, 15),
    datetime(2025, 3, 9, 2, 30, 0, 250_000),
    datetime(2025, 3, 9, 2, 30, 0, 750_001),
    datetime(2025, 3, 10, 23, 59, 59, 999_999),
]
ABSENT = object()
JSON_VALUES = [
    None,
    0,
    -7,
    2.5,
    True,
    "",
    "7",
    "{}",
    "|x",
    "x" * 499 + "🚲🚲",
    [],
    ["🚲", 1],
    {"k": [None]},
]
EDGE_CASE_KEYS = ["sla.hours", "a `b`", "check_id", "Muted", "position"]
RESULTS = [*JSON_VALUES, 1, 2, ABSENT]
NAMES = [
    "brands",
    "Brands",
    "stores",
    "stocks ",
    "a b.c",
    "a-b c",
    "Été²",
    None,
    ABSENT,
    5,
]


def write_table(folder: Path, name: str, rows: list[tuple], filename: str = "") -> None:
    """Write a source table as one Parquet file, or as part file ``filename`` in its directory."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    path = folder / f"{name}.parquet" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    chance = random.Random(seed)
    return {
        **{
            name: _generate_retail_rows(chance, schema)
            for name, schema in RETAIL_SCHEMAS.items()
        },
        "landing_lines": _generate_landing_lines(chance),
        "dataset_pages": _pages(chance, _generate_dataset_record),
        "check_pages": _pages(chance, _generate_check_record),
    }


def _generate_retail_rows(chance, schema):
    choices = [
        VALUES_BY_TYPE.get(column.name)
        or VALUES_BY_TYPE[column.dataType.simpleString()]
        for column in schema
    ]
    rows = [
        tuple(
            None if chance.random() < 0.15 else chance.choice(values)
            for values in choices
        )
        for _ in range(chance.choice([6, 12, 40]))
    ]
    return rows + chance.choices(rows, k=3) + [(None,) * len(schema)]


def _generate_landing_lines(chance):
    rows = []
    schemas = {**RETAIL_SCHEMAS, "country_codes": COUNTRY_CODES}
    files = [
        (day, name)
        for day in DAYS
        for name in schemas
        for _ in range(chance.randrange(3))
    ]
    for file_id, (day, name) in enumerate(files):
        schema = schemas[name]
        error_rate = chance.choice([0, 0.1]) if day != DAYS[0] else 0
        csv_lines = [_generate_csv_header(chance, schema.names)]
        csv_lines += [
            _generate_csv_record(chance, schema, error_rate)
            for _ in range(chance.choice([0, 2, 8]))
        ]
        numbered_lines = list(enumerate(csv_lines, 1))[chance.random() < 0.05 :]
        rows += [
            (file_id, line_number, name, day, text)
            for line_number, text in numbered_lines
        ]
    chance.shuffle(rows)
    return rows + [(len(files), 1, "unheard_of", date(2025, 1, 9), "a,b")]


def _generate_csv_header(chance, columns):
    header = ",".join(columns)
    return chance.choice(
        [
            *(
                header,
                "\ufeff" + header.upper(),
                " , ".join(reversed(columns)),
                header + ",x,,x",
            ),
            *(
                f'\ufeff"{columns[0]}",' + header,
                columns[0],
                '"' + header,
                "",
                "\ufeff",
            ),
        ]
    )


def _generate_csv_record(chance, schema, error_rate):
    fields = [
        (
            chance.choice(INVALID_FIELDS)
            if chance.random() < error_rate
            else (
                chance.choice(["", "", "NULL", '"NULL"'])
                if chance.random() < 0.08
                else chance.choice(VALID_FIELDS[column.dataType.simpleString()])
            )
        )
        for column in schema
    ]
    if chance.random() < 0.1:
        fields = fields[: chance.randrange(len(fields))]
    return ",".join(fields) + ("," if chance.random() < error_rate else "")


def _pages(chance, make_record):
    pages = []
    for page_id in chance.sample(range(100), 40):
        content = [
            make_record(chance) if chance.random() < 0.9 else chance.choice(JSON_VALUES)
            for _ in range(chance.choice([0, 2, 6]))
        ]
        payload = _generate_json_object(
            chance,
            totalPages=[0, 1, 2, 3, -1, 9.5, "9", None, ABSENT],
            content=[content],
        )
        body = json.dumps(
            payload, indent=chance.choice([None, 1]), ensure_ascii=chance.random() < 0.5
        )
        if chance.random() < 0.2:
            truncated = body[:-2]
            trailing_garbage = body + " x"
            single_quoted = body.replace('"', "'")
            body = chance.choice(
                [
                    truncated,
                    trailing_garbage,
                    single_quoted,
                    f"[{body}]",
                    '{"content":{}}',
                    "",
                    None,
                ]
            )
        page_metadata = (
            page_id,
            chance.randrange(2),
            chance.choice(EXPORT_TIMESTAMPS),
            chance.randrange(-1, 3),
        )
        pages.append((*page_metadata, 200 if chance.random() < 0.9 else 429, body))
    return pages


def _generate_json_object(chance, **choices):
    sampled = {key: chance.choice(values) for key, values in choices.items()}
    return {key: value for key, value in sampled.items() if value is not ABSENT}


def _generate_dataset_record(chance):
    landing = {"name": "landing", "type": "files"}
    return _generate_json_object(
        chance,
        id=["d1", "d2", "d3", 4, None, ABSENT],
        name=NAMES,
        label=JSON_VALUES,
        cloudUrl=[f"https://quality.example/{chance.random()}", None],
        tags=[*JSON_VALUES, ABSENT],
        datasource=[landing, landing, landing, {"name": "Landing"}, "landing", None],
        owners=[[], [{}, None], "[1]", None, ABSENT],
        **{"retentionDays": [30, ABSENT], "new.field": [1, ABSENT, ABSENT]},
    )


def _generate_check_record(chance):
    attributes = _generate_json_object(
        chance,
        stage=JSON_VALUES,
        data_quality_dimension=[
            "Validity",
            " Validity ,,validity,Validity",
            " ",
            None,
            ABSENT,
        ],
        data_domain=["Product", ABSENT],
        weight=[0, 3, "2", "1234567890", -1, 1.5, ABSENT],
        WEIGHT=[None, 7, ABSENT, ABSENT],
        **dict.fromkeys(EDGE_CASE_KEYS, ["x", None, ABSENT]),
    )
    return _generate_json_object(
        chance,
        id=["c1", "c2", "c3", 4, "4", None, ABSENT],
        name=NAMES,
        evaluationStatus=["pass", "pass", "fail", "fail", "fail", "warn", "FAIL", None],
        definition=[
            "row_count > 0\n  on: x",
            "min(a) >= -2.5",
            "n = 0",
            "n <= 2",
            "n  < 1",
            "n",
            3,
        ],
        group=[*JSON_VALUES, ABSENT],
        datasets=[[_generate_dataset_record(chance) for _ in range(3)]] * 4
        + [[], [None], ["d1"], {}, None],
        owner=[
            {"firstName": "Al", "email": "al@example.com"},
            {"lastName": None},
            {},
            "{}",
            None,
        ],
        lastCheckResultValue=[
            *JSON_VALUES,
            *[
                _generate_json_object(
                    chance, value=RESULTS, valueLabel=["a", None, ABSENT]
                )
            ]
            * 20,
        ],
        attributes=[attributes] * 6 + [None, [1], ABSENT],
        muted=[True, ABSENT],
    )
