"""Text column functions: blank checks, surrogate keys and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    get,
    length,
    lit,
    sha2,
    split,
    trim,
    try_validate_utf8,
    when,
)

from millrace.functions import ColumnOrName, column


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~column(text).rlike(r"\S")


def utf8_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(column(data).cast("string"))


def surrogate_key(*values: ColumnOrName, nulls_as_empty: bool = False) -> Column:
    """Return a deterministic SHA-256 surrogate key for the given values.

    Values are length-prefixed before hashing to prevent delimiter collisions. Nulls and empty strings hash differently
    unless ``nulls_as_empty`` is set.
    """
    texts = [column(value).cast("string") for value in values]
    null_marker = lit("0:" if nulls_as_empty else "-")
    parts = [
        coalesce(concat(length(text), lit(":"), text), null_marker) for text in texts
    ]
    return sha2(concat(*parts), 256)


def state_code(location: ColumnOrName) -> Column:
    """Extract the state from "Town, ST": the trimmed second comma-separated field, or null if it is missing."""
    return trim(get(split(location, ","), 1))


def trend_label(change: ColumnOrName, scale: int = 1) -> Column:
    """Format a change as ``↑ 0.25%`` or ``↓ 0.25%``, or ``-`` if zero or null. Use ``scale=100`` for ratios."""
    change = column(change)
    magnitude = call_function("format_number", F.abs(change) * scale, lit("0.00"))
    arrow = when(change > 0, "↑ ").when(change < 0, "↓ ")
    return coalesce(concat(arrow, magnitude, lit("%")), lit("-"))


def trend_color(change: ColumnOrName) -> Column:
    change = column(change)
    return when(change > 0, "green").when(change < 0, "red").otherwise("white")
