"""Column expressions that the operators without Python tasks share."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    from_json,
    lit,
    split,
    transform,
)


def split_words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once. Used inside a lambda, it would be computed for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """A nested literal in one call, however many parts it has. The optimizer parses it once."""
    return from_json(lit(json.dumps(value)), data_type)
