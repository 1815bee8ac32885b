"""Column expressions built entirely from native Spark functions, with no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(*exprs: ColumnOrName) -> Column:
    """Project expensive named expressions so that each is evaluated once per row. Use at most once per ``select``.

    Predicate pushdown inlines projected expressions into filters, so every downstream filter on a parsed field would
    parse the text again. Spark can't push those filters through a generator, so a single-row generator prevents this.
    """
    return inline(array(struct(*exprs)))
