"""General column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    substring_index,
    timestamp_diff,
    transform,
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, regardless of the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` column as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(timestamp.cast("string"), ".", 1)


def age_in_seconds(timestamp: Column, as_of: datetime) -> Column:
    """Return the seconds from a date or timestamp to ``as_of``. Dates are treated as midnight."""
    return timestamp_diff(
        "SECOND", timestamp.cast("timestamp_ntz"), timestamp_ntz_literal(as_of)
    )


def unpack_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Spark inlines a projected expression into every downstream filter that references it, which
    would repeat the parsing. Generator output is not inlined.
    """
    return inline(array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), body), 0)
