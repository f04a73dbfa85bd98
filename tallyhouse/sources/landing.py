"""Parse the raw lines of delivered CSV files into typed records.

Line 1 of a file is its header, and every other non-empty line is a *record*. Fields map to a
table's columns by position, regardless of the header. A record is *bad* if it can't be loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.functions.columns import let, named, quoted, unpack_once
from tallyhouse.functions.csv_fields import (
    DATE_FORMATS,
    NULL_TOKEN,
    field_value,
    parse_value,
    split_fields,
)
from tallyhouse.schemas import LANDING_LINES, RETAIL_SCHEMAS, TEXT, table_schema

FILE_COLUMNS = ["file_id", "dataset", "delivered_on"]
ARRIVAL_ORDER = ["delivered_on", "file_id", "line_no"]
REJECTED_RECORDS = StructType(
    [*LANDING_LINES, *table_schema(reason=TEXT, column_name=TEXT)]
)


@dataclass(frozen=True)
class CsvDialect:
    """CSV parsing options that control which input a load accepts."""

    null_token: str | None = NULL_TOKEN
    fill_short_rows: bool = True
    date_formats: tuple[str, ...] = DATE_FORMATS
    line_breaks_in_text: bool = True


LENIENT = CsvDialect()
STRICT = CsvDialect(null_token=None, fill_short_rows=False)


def is_record() -> Column:
    """Return whether a line is a record rather than a header or an empty line."""
    return (col("line_no") != 1) & (col("line") != "")


def is_valid_record() -> Column:
    """Return whether a parsed line is a record that can be loaded."""
    return is_record() & col("reason").isNull()


def lookup_by_dataset(constants: Mapping[str, object]) -> Column:
    """Look up the constant for a line's dataset, or null if there is none."""
    dataset = col("dataset")
    return coalesce(
        *[when(dataset == name, lit(value)) for name, value in constants.items()]
    )


def parse_lines(
    lines_df: DataFrame,
    schemas: Mapping[str, StructType] = RETAIL_SCHEMAS,
    dialect: CsvDialect = LENIENT,
) -> DataFrame:
    """Parse and validate the lines of all datasets in ``schemas`` in one pass, without a shuffle.

    Every line is retained and gets the columns of all schemas, null for those of other datasets.
    A bad record has a ``reason``: ``broken_quoting``, ``extra_fields``, ``missing_fields`` or
    ``bad_value``. For ``bad_value``, ``column_name`` is the leftmost invalid column.
    """
    fields = when(is_record(), split_fields(col("line")))
    tokenized_df = lines_df.filter(col("dataset").isin(list(schemas))).withColumns(
        {
            "_table": (array_position(lit(list(schemas)), col("dataset")) - 1).cast(
                "int"
            ),
            "_values": transform(
                fields, lambda field: field_value(field, dialect.null_token)
            ),
        }
    )
    values = {}
    invalid_positions = [lit(None).cast("int")]
    for name, data_type in _column_types(schemas).items():
        position = _lookup_by_table(
            [
                schema.names.index(name) if name in schema.names else "NULL"
                for schema in schemas.values()
            ]
        )
        raw_value = get("_values", position)
        values[name] = parse_value(raw_value, data_type, dialect.date_formats)
        if not isinstance(data_type, StringType):
            invalid_positions.append(
                when(values[name].isNull() & raw_value.isNotNull(), position)
            )

    # The higher-order function in ``let`` keeps this projection out of whole-stage code generation,
    # which would emit a single method too large for the JVM to compile and run several times slower.
    expected_count = _lookup_by_table([len(schema) for schema in schemas.values()])
    field_count_diff = let(
        array_size("_values"), lambda actual_count: actual_count - expected_count
    )
    typed_df = tokenized_df.withColumns(
        {
            **values,
            "_surplus": field_count_diff,
            "_misfit": array_min(array(*invalid_positions)),
        }
    )

    reason = (
        when(isnull("_surplus"), when(is_record(), "broken_quoting"))
        .when(col("_surplus") > 0, "extra_fields")
        .when(
            (col("_surplus") < 0) & lit(not dialect.fill_short_rows), "missing_fields"
        )
        .when(isnotnull("_misfit"), "bad_value")
    )
    column_names = lookup_by_dataset(
        {dataset: schema.names for dataset, schema in schemas.items()}
    )
    invalid_column = when(reason == "bad_value", get(column_names, "_misfit"))
    validation_result = struct(
        reason.alias("reason"), invalid_column.alias("column_name")
    )
    return typed_df.select(
        *LANDING_LINES.names, *map(quoted, values), unpack_once(validation_result)
    )


def parse_records(
    lines_df: DataFrame, dataset: str, schema: StructType, dialect: CsvDialect = LENIENT
) -> DataFrame:
    """Run ``parse_lines`` for one dataset, nesting its columns in ``record`` to allow any names."""
    prefix = "record_"
    prefixed_schema = StructType(
        [StructField(prefix + field.name, field.dataType) for field in schema]
    )
    record = struct(*[named(prefix + name).alias(name) for name in schema.names])
    return (
        parse_lines(lines_df, {dataset: prefixed_schema}, dialect)
        .withColumn("column_name", substr("column_name", lit(len(prefix) + 1)))
        .select(*REJECTED_RECORDS.names, record.alias("record"))
    )


def parse_dataset(
    lines_df: DataFrame, dataset: str, dialect: CsvDialect = LENIENT
) -> DataFrame:
    """Run ``parse_lines`` for one retail dataset."""
    return parse_lines(lines_df, {dataset: RETAIL_SCHEMAS[dataset]}, dialect)


def good_records(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Return a retail dataset's valid records: ``ARRIVAL_ORDER``, then the table's columns."""
    values = unpack_once(struct(*RETAIL_SCHEMAS[dataset].names))
    return (
        parse_dataset(lines_df, dataset)
        .filter(is_valid_record())
        .select(*ARRIVAL_ORDER, values)
    )


def bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records with their source location and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(*REJECTED_RECORDS.names)


def _column_types(schemas: Mapping[str, StructType]) -> dict[str, DataType]:
    data_types: dict[str, DataType] = {}
    for dataset, schema in schemas.items():
        for column in schema:
            if column.name in REJECTED_RECORDS.names:
                raise ValueError(
                    f"{dataset}.{column.name}: the name is reserved for line details"
                )
            if data_types.setdefault(column.name, column.dataType) != column.dataType:
                raise ValueError(
                    f"{column.name} has two types; load {dataset} separately"
                )
    return data_types


def _lookup_by_table(values: list) -> Column:
    """Look up the number in ``values`` at a line's ``_table`` index."""
    values_sql = ", ".join(map(str, values))
    return expr(f"get(array({values_sql}), _table)" if len(values) > 1 else values_sql)
