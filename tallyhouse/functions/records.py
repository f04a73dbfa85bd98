"""Extract values from the nested fields of dataset and check records.

Inputs are marked JSON values as described in ``json_values``; outputs contain plain text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat_ws,
    exists,
    get,
    lit,
    lower,
    reverse,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import let
from tallyhouse.functions.json_values import (
    as_text,
    array_elements,
    extract_fields,
    is_object,
    members,
)


def extract_text_fields(value: Column, *names: str) -> Column:
    """Extract an object's named members into a struct of strings, all null for non-objects."""
    return let(
        extract_fields(value, *names),
        lambda fields: struct(*[as_text(fields[name]).alias(name) for name in names]),
    )


def extract_text_field(value: Column, name: str) -> Column:
    """Return one member of an object as text, or null for non-objects."""
    return extract_text_fields(value, name)[name]


def datasource_type(datasource: Column) -> Column:
    """Return the type of a dataset's data source, or null if it has none."""
    return extract_text_field(datasource, "type")


def first_dataset(datasets: Column, *names: str) -> Column:
    """Extract the named members of a check's first dataset into a struct, all null if absent."""
    return extract_text_fields(get(array_elements(datasets), 0), *names)


def result_value(result: Column) -> Column:
    """Return ``value`` if present (even if null), else ``valueLabel``, else the result itself."""

    def select_value(entries: Column) -> Column:
        has_value, has_label = (
            array_contains(entries["key"], key) for key in ("value", "valueLabel")
        )
        selected = when(has_value, get_last_member(entries, "value"))
        return selected.when(
            has_label, get_last_member(entries, "valueLabel")
        ).otherwise(result)

    return let(let(reversed_members(result), select_value), as_text)


def owner_fields(owner: Column) -> Column:
    """Return a struct of ``check_owner`` (first and last name) and ``owner_email``; never null."""

    def build_owner_struct(fields: Column) -> Column:
        first, last, email = (
            coalesce(fields[name], lit(""))
            for name in ("firstName", "lastName", "email")
        )
        full_name = when(is_object(owner), concat_ws(" ", first, last)).otherwise("")
        return struct(full_name.alias("check_owner"), email.alias("owner_email"))

    return let(
        extract_text_fields(owner, "firstName", "lastName", "email"), build_owner_struct
    )


def reversed_members(value: Column) -> Column:
    """Return an object's ``members`` in reverse source order."""
    return reverse(members(value))


def get_last_member(entries: Column, key: str) -> Column:
    """Look up a case-sensitive key in ``reversed_members`` output and return its value."""
    return get(entries["value"], (array_position(entries["key"], key) - 1).cast("int"))


def dictionary(value: Column, fold: Callable[[Column], Column] = lower) -> Column:
    """Convert a free-form object to a struct of case-folded ``keys`` and ``texts``, last first.

    A map can't be used because case folding can produce duplicate keys.
    """
    return let(
        reversed_members(value),
        lambda entries: _key_value_struct(transform(entries["key"], fold), entries),
    )


def collect_unknown_members(entries: Column, known_keys: Sequence[str]) -> Column:
    """Build a ``dictionary`` of the ``reversed_members`` with no exact match in ``known_keys``.

    Keys are lowercased, except that those differing only by case are kept as is to avoid data loss.
    """

    def normalize_keys(keys: Column) -> Column:
        def has_case_variant(key: Column) -> Column:
            return exists(
                keys, lambda other: (other != key) & (lower(other) == lower(key))
            )

        lowercased = transform(keys, lower)
        disambiguated = transform(
            keys, lambda key: when(has_case_variant(key), key).otherwise(lower(key))
        )
        return when(
            size(array_distinct(lowercased)) == size(keys), lowercased
        ).otherwise(disambiguated)

    unknown_entries = F.filter(
        entries, lambda entry: ~entry["key"].isin(list(known_keys))
    )
    return let(
        unknown_entries,
        lambda unknown: _key_value_struct(normalize_keys(unknown["key"]), unknown),
    )


def lookup_entry(entries: Column, key: str) -> Column:
    """Look up a case-folded key in a ``dictionary``, using its last occurrence in the source."""
    return get(entries["texts"], (array_position(entries["keys"], key) - 1).cast("int"))


def _key_value_struct(keys: Column, entries: Column) -> Column:
    return struct(
        keys.alias("keys"), transform(entries["value"], as_text).alias("texts")
    )
