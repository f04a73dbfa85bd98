"""Strict CSV line splitting and field type conversion.

Spark's built-in CSV functions tolerate stray quotes, trim numbers and can't distinguish too few
fields from too many. Loads must reject such records with a reason, which requires strict parsing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    transform,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

from tallyhouse.functions.text import matches

NULL_TOKEN = "NULL"
ISO_DATE = "yyyy-M-d"
DATE_FORMATS = (ISO_DATE, "yyyyMMdd", "M/d/yyyy")
INTEGER = r"-?[0-9]+"
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'
# One bit for each type that a value can rule out, narrowest first.
_TYPE_EXCLUSION_BITS = {"bigint": 1, "double": 2, "boolean": 4}
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        matches(line, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+"), quoted_fields
    )


def opens_quoted_field(line: Column) -> Column:
    """Check whether a line starting outside quotes leaves a field's opening quote unclosed."""
    return matches(
        line, rf'(?:[^"]*+"{_QUOTED_TEXT}")*+[^"]*+(?<![^,\r])"{_QUOTED_TEXT}'
    )


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line starting inside a quoted value closes it at the end of a field."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?![^,\r])')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def field_value(field: Column, null_token: str | None = NULL_TOKEN) -> Column:
    """Return a field's text, or null for an unquoted empty field or the null token."""
    null_values = [""] if null_token is None else ["", null_token, f'"{null_token}"']
    return when(~field.isin(null_values), unquote(field))


def parse_header(line: Column) -> Column:
    """Parse header names, ignoring a byte order mark. Return null if the quoting is malformed."""
    return transform(split_fields(strip_bom(line)), unquote)


def column_names(line: Column) -> Column:
    """Return the names from ``parse_header``, trimmed and lowercased."""
    return transform(parse_header(line), lambda name: lower(trim(name)))


def header_status(actual: Column, expected: Column) -> Column:
    """Compare ``column_names`` with the expected columns: ok, reordered, changed or unreadable."""
    expected = transform(expected, lower)
    return (
        when(actual.isNull(), "unreadable")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("changed")
    )


def strip_bom(line: Column) -> Column:
    """Remove a single leading byte order mark."""
    return regexp_replace(line, "\\A\ufeff", "")


def parse_date_auto(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text with the first of ``formats`` that yields a valid date, or return null.

    A format is tried only if the text matches its regex, because each failed parse throws an
    expensive exception internally.
    """

    def parse(fmt: str) -> Column:
        # Casting ISO dates is twenty times faster than using a formatter.
        return text.try_cast("date") if fmt == ISO_DATE else try_to_date(text, fmt)

    return coalesce(
        *[
            when(matches(text, _date_format_to_regex(fmt)), parse(fmt))
            for fmt in formats
        ]
    )


def parse_value(
    text: Column, dtype: DataType, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse text as ``dtype``, returning null if it is malformed or out of range."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, IntegralType):
        return when(matches(text, INTEGER), text.try_cast(dtype))
    if isinstance(dtype, FractionalType):
        return when(matches(text, DECIMAL), text.try_cast(dtype))
    if isinstance(dtype, BooleanType):
        return when(matches(text, "(?i)0|1|true|false"), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return parse_date_auto(text, formats)
    return text.try_cast(dtype)


def excluded_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a value rules out, or null for null. Merge with ``bit_or``."""
    bigint, double, boolean = _TYPE_EXCLUSION_BITS.values()
    return (
        when(parse_value(text, LongType()).isNotNull(), boolean)
        .when(matches(text, DECIMAL), bigint | boolean)
        .when(matches(text, "(?i)true|false"), bigint | double)
        .when(text.isNotNull(), bigint | double | boolean)
    )


def narrowest_type(exclusion_mask: Column) -> Column:
    """Return the narrowest type a column's ``excluded_type_mask`` allows, or ``empty`` if null."""
    inferred_type = when(exclusion_mask.isNull(), "empty")
    for type_name, bit in _TYPE_EXCLUSION_BITS.items():
        inferred_type = inferred_type.when(
            exclusion_mask.bitwiseAND(bit) == 0, type_name
        )
    return inferred_type.otherwise("string")


def _date_format_to_regex(date_format: str) -> str:
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _DATE_PARTS
    ]
    if unsupported:
        raise ValueError(
            f"date format {date_format!r} has unsupported parts {unsupported}"
        )
    return "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
