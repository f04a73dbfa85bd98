"""Text formats, missing-value tokens and identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_replace, when

# Validation patterns. Each must match the entire value.
FORMATS = {
    "email": r"[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%+]+@[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%]+\.[A-Za-z]{2,4}",
    "phone": r"((\+[0-9]{1,2}\s)?\(?[0-9]{3}\)?[\s.-])?[0-9]{3}[\s.-][0-9]{4}",
}

# Strings that represent a missing value in a raw dataset.
MISSING_TOKENS = ("", "NULL", "NA", "N/A", "NaN")

# Template for a check's identifier, filled in with its job, name and dataset.
SLUG_TEMPLATE = "%s_%s for checks for %s"


def matches(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_email(text: Column) -> Column:
    """Check whether the text is a well-formed email address. Return null for null input."""
    return matches(text, FORMATS["email"])


def is_phone(text: Column) -> Column:
    """Check whether the text is a well-formed phone number. Return null for null input."""
    return matches(text, FORMATS["phone"])


def is_invalid(text: Column, format_name: str) -> Column:
    """Check whether the text fails the named pattern in ``FORMATS``. Null is never invalid."""
    return text.isNotNull() & ~matches(text, FORMATS[format_name])


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def check_slug(job: Column, name: Column, dataset: Column) -> Column:
    """Build a check identifier containing only Unicode letters, numbers and underscores."""
    raw_slug = format_string(SLUG_TEMPLATE, job, name, dataset)
    return regexp_replace(raw_slug, r"[^\p{L}\p{N}_]+", "_")
