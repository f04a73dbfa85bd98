"""Flatten nested dataset and check records into report rows with only string columns.

A report's schema depends on the data. Records are first flattened to fixed columns plus
dictionaries of dynamic keys. The keys are then discovered and expanded into columns.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    substring,
    to_json,
    transform,
    upper,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tallyhouse.functions.columns import let, named, format_timestamp, unpack_once
from tallyhouse.functions.json_values import as_text, array_elements
from tallyhouse.functions.records import (
    datasource_type,
    dictionary,
    lookup_entry,
    first_dataset,
    get_last_member,
    reversed_members,
    collect_unknown_members,
    owner_fields,
    result_value,
    extract_text_field,
)
from tallyhouse.session import cut_lineage
from tallyhouse.sources.pages import (
    PAGE_COLUMNS,
    RECORD_POSITION_COLUMNS,
    parse_pages,
    read_pages,
)

MAX_TEXT_LENGTH = 500

# A struct of the ``PAGE_COLUMNS``, ``usable`` and ``is_record``.
ORIGIN_COLUMN = "_origin"
FIELDS, ATTRIBUTES = "_fields", "_attributes"
# Prefixes applied when a dynamic key collides with an existing column name.
_COLLISION_PREFIXES = {FIELDS: "field_", ATTRIBUTES: "attr_"}

# Maps check record fields to report column names.
CHECK_COLUMNS = {
    "id": "check_id",
    "name": "check_name",
    "evaluationStatus": "check_status",
    "definition": "check_definition",
    "cloudUrl": "check_url",
    "column": "check_column",
    "group": "check_group",
}
DATASET_COLUMNS = {
    "id": "dataset_id",
    "name": "dataset_name",
    "cloudUrl": "dataset_url",
}
# Standard dataset record fields; their names are lowercased in the report.
DATASET_FIELDS = (
    "id name label qualifiedName cloudUrl lastUpdated tags retentionDays".split()
)


class DynamicKey(NamedTuple):
    """A key found in one of the dictionary columns ``FIELDS`` and ``ATTRIBUTES``."""

    dictionary: str
    key: str


def flatten_datasets(dataset_pages: DataFrame) -> DataFrame:
    """Flatten dataset records into ``ORIGIN_COLUMN``, fixed report columns and dynamic ``FIELDS``.

    Every page produces at least one row, even if it contains no records.
    """
    return _parse_members(parse_pages(_repartition_pages(dataset_pages))).select(
        _origin(),
        snapshot_timestamp(),
        *[_get_member_text(name).alias(name.lower()) for name in DATASET_FIELDS],
        datasource_type(_get_member("datasource")).alias("datasource_type"),
        collect_unknown_members(
            col("members"), [*DATASET_FIELDS, "owners", "datasource"]
        ).alias(FIELDS),
    )


def flatten_checks(check_pages: DataFrame) -> DataFrame:
    """Flatten check records as in ``flatten_datasets``, adding their dynamic ``ATTRIBUTES``."""
    known_fields = [
        *CHECK_COLUMNS,
        "datasets",
        "lastCheckResultValue",
        "owner",
        "attributes",
    ]
    nested_fields = struct(
        first_dataset(_get_member("datasets"), *DATASET_COLUMNS).alias("_dataset"),
        owner_fields(_get_member("owner")).alias("_owner"),
    )
    records = _parse_members(parse_pages(_repartition_pages(check_pages))).select(
        "*", unpack_once(nested_fields)
    )
    return records.select(
        _origin(),
        snapshot_timestamp(),
        *[
            _get_member_text(source).alias(name)
            for source, name in CHECK_COLUMNS.items()
        ],
        *[
            col("_dataset")[source].alias(name)
            for source, name in DATASET_COLUMNS.items()
        ],
        result_value(_get_member("lastCheckResultValue")).alias("lastcheckresultvalue"),
        "_owner.*",
        collect_unknown_members(col("members"), known_fields).alias(FIELDS),
        dictionary(_get_member("attributes")).alias(ATTRIBUTES),
    )


def dataset_records(parsed_pages: DataFrame) -> DataFrame:
    """Return each record's position, standard fields, data source, owner count and other ``FIELDS``."""
    return (
        _parse_members(parsed_pages)
        .dropna(subset="members")
        .select(
            *RECORD_POSITION_COLUMNS,
            *[_get_member_text(name).alias(name.lower()) for name in DATASET_FIELDS],
            extract_text_field(_get_member("datasource"), "name").alias(
                "datasource_name"
            ),
            array_size(array_elements(_get_member("owners"))).alias("owner_count"),
            collect_unknown_members(col("members"), DATASET_FIELDS).alias(FIELDS),
        )
    )


def snapshot_timestamp() -> Column:
    """Format the export timestamp as ``record_created``, which is the same in both reports."""
    return format_timestamp(col("exported_at")).alias("record_created")


def discover_keys(
    flat_df: DataFrame, order_by: Column | None = None
) -> dict[DynamicKey, object]:
    """Map each dynamic key to the minimum value of ``order_by`` among the rows that contain it."""
    key_arrays = [
        transform(
            coalesce(f"{name}.keys", array()),
            lambda key: struct(lit(name).alias("dictionary"), key.alias("key")),
        )
        for name in _COLLISION_PREFIXES
        if name in flat_df.columns
    ]
    rank = (lit(0) if order_by is None else order_by).alias("rank")
    grouped = flat_df.select(rank, inline(concat(*key_arrays))).groupBy(
        "dictionary", "key"
    )
    return {
        DynamicKey(dict_name, key): min_rank
        for dict_name, key, min_rank in grouped.agg(F.min("rank")).collect()
    }


def assign_column_names(
    keys: Iterable[DynamicKey], existing_columns: Collection[str]
) -> dict[DynamicKey, str]:
    """Assign each key a column name, prefixing the key until the name is unique.

    ``existing_columns`` take precedence, followed by fields (lowercased) and then attributes.
    """
    used_names = {"", *(name.lower() for name in existing_columns)}
    column_names = {}
    keys = list(keys)
    for dict_name, prefix in _COLLISION_PREFIXES.items():
        dict_keys = [key for key in keys if key.dictionary == dict_name]
        for key in sorted(
            dict_keys, key=lambda k: (k.key.lower() in used_names, k.key.swapcase())
        ):
            name = key.key.lower() if dict_name == FIELDS else key.key
            while name.lower() in used_names:
                name = prefix + name
            column_names[key] = name
            used_names.add(name.lower())
    return column_names


def expand_dynamic_keys(
    flat_df: DataFrame, column_names: Mapping[DynamicKey, str] | None = None
) -> DataFrame:
    """Replace the dictionaries with one string column per dynamic key, defaulting to all keys."""
    fixed_names = fixed_columns(flat_df)
    if column_names is None:
        column_names = assign_column_names(discover_keys(flat_df), fixed_names)
    dynamic_columns = [
        lookup_entry(col(key.dictionary), key.key).alias(name)
        for key, name in column_names.items()
    ]
    return flat_df.select(*fixed_names, *dynamic_columns)


def expand_attributes(check_pages: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return check records with a column per uppercased attribute key, and a column-to-key map."""
    attributes = dictionary(col("attributes"), fold=upper).alias(ATTRIBUTES)
    records = read_pages(check_pages, "attributes")
    flat_df = cut_lineage(records.select("page_id", "position", attributes))
    column_names = assign_column_names(discover_keys(flat_df), fixed_columns(flat_df))
    return expand_dynamic_keys(flat_df, column_names), {
        name: key.key for key, name in column_names.items()
    }


def fixed_columns(flat_df: DataFrame) -> list[str]:
    """Return the names of the non-dictionary columns of a flattened DataFrame."""
    return [name for name in flat_df.columns if name not in _COLLISION_PREFIXES]


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to string, serialising nested values as JSON and preserving nulls."""
    nested_types = (StructType, ArrayType, MapType)
    return df.select(
        *[
            (
                to_json(named(field.name))
                if isinstance(field.dataType, nested_types)
                else named(field.name)
            )
            .cast("string")
            .alias(field.name)
            for field in df.schema
        ]
    )


def truncate_strings(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Truncate every string column to ``max_length``, the limit for a report cell."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: substring(named(name), 1, max_length) for name in string_columns}
    )


def _repartition_pages(pages: DataFrame) -> DataFrame:
    """Balance pages across tasks. JSON compresses so well that split size is a poor proxy for work.

    Shuffling a page costs far less than flattening it. The partition count is explicit so that
    adaptive query execution, which also uses compressed size, doesn't coalesce the partitions.
    """
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(num_partitions, "page_id")


def _parse_members(parsed_pages: DataFrame) -> DataFrame:
    """Parse each record's top-level members once; ``members`` is null where there is no record."""
    exploded = parsed_pages.select(
        *PAGE_COLUMNS,
        isnotnull("content").alias("usable"),
        posexplode_outer("content").alias("position", "record"),
    )
    members = struct(reversed_members(col("record")).alias("members"))
    return exploded.select(*PAGE_COLUMNS, "usable", "position", unpack_once(members))


def _origin() -> Column:
    return struct(
        *PAGE_COLUMNS, "usable", isnotnull("members").alias("is_record")
    ).alias(ORIGIN_COLUMN)


def _get_member(name: str) -> Column:
    return get_last_member(col("members"), name)


def _get_member_text(name: str) -> Column:
    return let(_get_member(name), as_text)
