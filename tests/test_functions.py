"""Tests for text format, CSV field and JSON expressions. The malformed inputs are synthetic."""

import csv
import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, transform
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType

from tallyhouse.functions import csv_fields, json_values, records, text

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
edge_case_text_strategy = st.text('a1-|{}[]",:\\/ \n\té🚲u', max_size=8)
json_strategy = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | edge_case_text_strategy,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text_strategy, children, max_size=3),
    max_leaves=6,
)


@pytest.fixture(scope="session")
def apply(frame):
    """Return a helper that applies a column function to strings and collects the results."""

    def evaluate(function, inputs):
        df = frame("text string", [(value,) for value in inputs]).select(
            function(F.col("text"))
        )
        return [row[0] for row in df.collect()]

    return evaluate


def from_json(function):
    """Wrap a function of parsed JSON values so that it accepts raw JSON text."""

    def wrapper(column):
        body = concat(lit('{"it":'), column, lit("}"))
        return function(json_values.parse_document(body, "it string")["it"])

    return wrapper


@pytest.mark.parametrize(
    "function, valid, invalid",
    [
        (
            text.is_email,
            ["a@example.com", "é+x@example.org"],
            ["a@example.museum", "a@example", "a b@example.com", "", "a@example.com\n"],
        ),
        (
            text.is_phone,
            ["(555) 010-0100", "555-0100", "+1 555.010.0100", "(555 010-0100"],
            ["5550100100", "", "555-0100\n", "５５５-0100"],
        ),
    ],
)
def test_format_validation(apply, function, valid, invalid):
    expected = [True] * len(valid) + [False] * len(invalid) + [None]
    assert apply(function, [*valid, *invalid, None]) == expected


def test_slug_preserves_unicode_letters(apply):
    slugs = apply(
        lambda name: text.check_slug(lit("load"), name, lit("a.b")), ["Été - 在庫!"]
    )
    assert slugs == ["load_Été_在庫_for_checks_for_a_b"]


@hypothesis_settings
@given(
    st.lists(
        st.lists(edge_case_text_strategy, min_size=2, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_fields_round_trip_through_stdlib_csv_writer(apply, rows):
    class Lines(list):
        write = list.append

    lines = Lines()
    csv.writer(lines, lineterminator="").writerows(rows)
    parsed = apply(
        lambda line: transform(csv_fields.split_fields(line), csv_fields.unquote), lines
    )
    assert parsed == rows


def test_split_fields_returns_null_for_malformed_quoting(apply):
    malformed = ['a"b', '"a', '"a"b', ' "a"', '"a""', '1,"']
    assert apply(csv_fields.split_fields, malformed) == [None] * len(malformed)


def test_long_values_are_not_truncated(apply):
    value = 'a,"\\' * 200_000
    line = '"' + value.replace('"', '""') + '"'
    assert apply(
        lambda col: csv_fields.unquote(csv_fields.split_fields(col)[0]), [line]
    ) == [value]
    assert apply(from_json(json_values.as_text), [json.dumps([value])]) == [
        json.dumps([value])
    ]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (IntegerType(), {"-007": -7}, ["+1", " 1", "1.0", "2147483648", "", "1\n"]),
        (
            DecimalType(18, 2),
            {"-1.005": Decimal("-1.01")},
            ["1.", ".5", "1e2", "9" * 17],
        ),
        (BooleanType(), {"TRUE": True, "0": False}, ["yes", "t", "01"]),
        (
            DateType(),
            dict.fromkeys(["2024-2-29", "20240229", "2/29/2024"], date(2024, 2, 29)),
            [
                "2023-2-29",
                "2024-1",
                "2024-01-01T00",
                "29/2/2024",
                "2024229",
                "0000-1-1",
            ],
        ),
    ],
)
def test_parse_value_enforces_format_of_each_type(apply, kind, good, bad):
    parsed = apply(lambda col: csv_fields.parse_value(col, kind), [*good, *bad])
    assert parsed == [*good.values(), *[None] * len(bad)]


def test_date_formats_are_configurable(apply):
    dates = apply(
        lambda col: csv_fields.parse_date_auto(col, ["d.M.yyyy"]),
        ["3.2.2024", "2024-2-3"],
    )
    assert dates == [date(2024, 2, 3), None]
    with pytest.raises(ValueError, match="unsupported"):
        csv_fields.parse_date_auto(F.col("text"), ["yy-M-d"])


@hypothesis_settings
@given(
    st.lists(json_strategy, min_size=30, max_size=30),
    st.booleans(),
    st.sampled_from([None, 1]),
)
def test_as_text_returns_compact_text_for_any_json_value(
    apply, values, ensure_ascii, indent
):
    serialized = [
        json.dumps(value, ensure_ascii=ensure_ascii, indent=indent) for value in values
    ]
    expected = [
        (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )
        for value in values
    ]
    assert apply(from_json(json_values.as_text), serialized) == expected


def test_json_numbers_keep_formatting_and_are_distinct_from_strings(apply):
    numbers = ["12345678.90", "1E3", "-0", "0.0005"]
    assert apply(from_json(json_values.as_text), [*numbers, "[1.50]"]) == [
        *numbers,
        "[1.50]",
    ]
    assert apply(from_json(json_values.as_number), ["5", '"5"', "true"]) == [
        "5",
        None,
        None,
    ]


def test_parse_document_rejects_partially_valid_json(apply):
    malformed = [
        '{"a":1} x',
        '{"a":1',
        "{'a':1}",
        '{"a":01}',
        '{"a":NaN}',
        '{"a":1,2:3}',
        "",
        None,
    ]
    malformed += ['[{"a":1}]', '{"a":1},{"_end":0}]', '{"a":1,"b":"\\q"}']
    parsed = apply(
        lambda body: json_values.parse_document(body, "a string")["a"], malformed
    )
    assert parsed == [None] * len(malformed)


def test_result_value_prefers_value_field_even_when_null(apply):
    cases = {
        '{"value":1,"valueLabel":"a"}': "1",
        '{"value":null,"valueLabel":"a"}': None,
        '{"valueLabel":"a"}': "a",
        '{"series": [1, 2]}': '{"series":[1,2]}',
        '"{\\"value\\":1}"': '{"value":1}',
        "7": "7",
    }
    assert apply(from_json(records.result_value), cases) == list(cases.values())


def test_owner_fields_are_never_null(apply):
    owners = apply(
        from_json(records.owner_fields),
        ["null", "{}", '{"firstName":"Al","email":"e"}'],
    )
    assert owners == [("", ""), (" ", ""), ("Al ", "e")]


def test_first_dataset_handles_empty_and_multi_element_arrays(apply):
    get_first = from_json(lambda col: records.first_dataset(col, "id", "name"))
    assert apply(get_first, ["[]", '[{"id":1},{"name":"b"}]']) == [
        (None, None),
        ("1", None),
    ]


def test_attribute_lookup_uses_last_case_insensitive_match(apply):
    get_weight = from_json(
        lambda col: records.lookup_entry(records.dictionary(col), "weight")
    )
    attributes = ['{"weight":1,"WEIGHT":2}', '{"Weight":1,"weight":null}', "{}", "null"]
    assert apply(get_weight, attributes) == ["2", None, None, None]
