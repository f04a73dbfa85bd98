"""Compute exact column profiles for multiple tables, scanning each table once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.keyed import union_all
from tallyhouse.schemas import MONEY
from tallyhouse.session import create_literal_df

# Each unpivoted value goes in the column (slot) for its type; other types are compared as strings.
_TYPE_SLOTS = {
    "whole": (IntegralType, "bigint"),
    "fraction": (FractionalType, "decimal(1,0)"),
    "day": (DateType, "date"),
    "text": (StringType, "string"),
    "other": (DataType, "string"),
}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row, null, distinct and duplicate counts and the value range of each column.

    Values are pre-aggregated map-side, so a frequent value is shuffled only once per task.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    column_ids = {column: column_id for column_id, column in enumerate(columns)}
    cells = union_all(
        _unpivot_cells(df, [column_ids[name, column] for column in df.columns])
        for name, df in tables.items()
    )
    column_metadata = create_literal_df(
        cells.sparkSession,
        [(column_id, *column) for column, column_id in column_ids.items()],
        "number int, dataset string, column_name string",
    )
    row_count = col("count")
    is_missing = F.expr(" AND ".join(f"{slot} IS NULL" for slot in _TYPE_SLOTS))
    value_counts = cells.groupBy("number", *_TYPE_SLOTS).count()
    profile = (
        union_all(
            [value_counts, column_metadata.select("number", lit(0).alias("count"))]
        )
        .groupBy("number")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_missing, row_count)).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
            count_if(~is_missing & (row_count > 1)).alias("duplicate_count"),
            coalesce(F.min("whole"), F.min("fraction"))
            .try_cast(MONEY)
            .alias("min_number"),
            coalesce(F.max("whole"), F.max("fraction"))
            .try_cast(MONEY)
            .alias("max_number"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
            F.max(length("text")).alias("max_length"),
        )
    )
    return column_metadata.join(profile, "number").drop("number")


def _unpivot_cells(df: DataFrame, column_ids: list[int]) -> DataFrame:
    """Unpivot to one row per cell, with its column id in ``number`` and its value in a type slot."""
    cell_exprs = []
    for column_id, field in zip(column_ids, df.schema):
        target_slot = next(
            slot
            for slot, (dtype, _) in _TYPE_SLOTS.items()
            if isinstance(field.dataType, dtype)
        )
        slot_exprs = {
            slot: f"CAST(NULL AS {narrowest_type})"
            for slot, (_, narrowest_type) in _TYPE_SLOTS.items()
        }
        slot_exprs[target_slot] = (
            f"string({quoted(field.name)})"
            if target_slot == "other"
            else quoted(field.name)
        )
        fields_sql = ", ".join(f"{expr} AS {slot}" for slot, expr in slot_exprs.items())
        cell_exprs.append(f"struct({column_id} AS number, {fields_sql})")
    return df.selectExpr(f"inline(array({', '.join(cell_exprs)}))")
