"""Parse JSON with an unknown schema while preserving types and number formatting.

For a string field, ``from_json`` accepts any JSON value, but it renders 12345678.90 as 1.23456789E7
and returns the same result for ``5`` and ``"5"``. To avoid this, type markers are added before
parsing: every number becomes the string ``"<digits>|"``, and every ambiguous string is prefixed
with ``|``. The first character of an extracted value then identifies its type.

The functions here accept and return these *marked values*. ``as_text`` converts one to plain text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    when,
)

from tallyhouse.functions.columns import let

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for JSON string contents and number literals.
_CHARS = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_AMBIGUOUS_START = r"[-0-9\[{|\\]"
_COMMON_CASE = r'[,:{}\[\]]*"[a-zA-Z][^"]*"(?<!\\")'
# Consecutive tokens that need no marker: unambiguous strings, punctuation, literals and keys.
_UNCHANGED = (
    rf'(?:{_COMMON_CASE}|"(?!{_AMBIGUOUS_START}){_CHARS}"|[^-0-9"]+|"{_CHARS}"\s*:)*+'
)
# Each match starts where the last one ended, so it never begins inside a string.
_TO_MARK = rf'\G({_UNCHANGED})(?:({_NUMBER})(?!\s*:)|"({_CHARS})")'
_MARKED = rf'(?<=[:,\[])(?:"({_NUMBER})\|"|(")\|({_CHARS}"))(?!:)'


def parse_document(body: Column, fields_ddl: str) -> Column:
    """Parse a JSON object using ``fields_ddl``. Return null unless the whole document is valid.

    ``from_json`` ignores trailing content after the first value, so the body is wrapped in an array
    with a trailing sentinel element and accepted only if the parser reaches the sentinel.
    """
    marked = regexp_replace(body, _TO_MARK, '$1"$2|$3"')
    with_sentinel = concat(lit("["), marked, lit(',{"_end":0}]'))
    parsed = from_json(
        with_sentinel, f"array<struct<{fields_ddl}, _end string>>", _STRICT
    )
    return let(
        parsed,
        lambda arr: when((size(arr) == 2) & (get(arr, 1)["_end"] == "0"), get(arr, 0)),
    )


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return value.startswith("{")


def is_list(value: Column) -> Column:
    """Check whether the value is a JSON array."""
    return value.startswith("[")


def extract_fields(value: Column, *names: str) -> Column:
    """Extract an object's named members into a struct. The fields are null for non-objects."""
    schema = ", ".join(f"`{name}` string" for name in names)
    return from_json(when(is_object(value), value), schema, _STRICT)


def member(value: Column, name: str) -> Column:
    """Return one member of an object, or null for non-objects."""
    return extract_fields(value, name)[name]


def members(value: Column) -> Column:
    """Return all ``(key, value)`` members of an object in source order, or null for non-objects."""
    return map_entries(from_json(when(is_object(value), value), "map<string,string>"))


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for non-arrays."""
    return from_json(when(is_list(value), value), "array<string>")


def as_number(value: Column) -> Column:
    """Return a JSON number's original text, or null for other values, including numeric strings."""
    return when(
        value.endswith("|") & value.rlike(r"\A[-0-9]"), substring_index(value, "|", 1)
    )


def as_text(value: Column) -> Column:
    """Return a string's content, null for null, or compact JSON for any other value."""
    compact_json = _unescape_emoji(regexp_replace(value, _MARKED, "$1$2$3"))
    return (
        when(value.startswith("|"), substr(value, lit(2)))
        .when(is_object(value) | is_list(value), compact_json)
        .otherwise(coalesce(as_number(value), value))
    )


def _unescape_emoji(json: Column) -> Column:
    """Decode the surrogate pair escapes that Spark writes, leaving all other text unchanged."""
    escaped = regexp_replace(
        replace(json, lit(r"\\"), lit(r"\u005C\u005C")),
        r'\\(?!u005C|uD[89A-F])|"',
        r"\\$0",
    )
    return get_json_object(concat(lit('["'), escaped, lit('"]')), "$[0]")
