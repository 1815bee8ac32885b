"""JSON parsing helpers that preserve each value's type and original number formatting.

Spark's JSON reader is too lenient for strict ingestion: read as strings, ``12`` and ``"12"`` are indistinguishable, and
``12.50`` is normalized to ``12.5``. Before a line is parsed, :func:`mark_values` therefore prefixes each string value
with a colon and quotes each number. Parsing the result as a map of strings yields a *marked value* for every field:

    JSON            "12"    12.50    true    {"a": 1}    [1.0, "b"]      null
    marked value    :12     12.50    true    {"a":"1"}   ["1.0",":b"]    null

The other functions in this module operate on marked values. The parsing itself is done by ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, substr, substring, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from millrace.functions import ColumnOrName, column
from millrace.functions.numbers import parse_float, parse_integer
from millrace.functions.timestamps import parse_date, parse_time

_SPACE = r"[ \t\r\n]*"
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches from the previous match up to the next colon that precedes a string or number, skipping over string literals.
_UP_TO_VALUE = rf'\G((?:[^":]+|"{_STRING_BODY}"|:(?!{_SPACE}["\d-]))*+)'
_PLAIN_VALUE = rf'{_UP_TO_VALUE}(?:(:){_SPACE}"({_STRING_BODY})"|:{_SPACE}({_NUMBER}))'
# Likewise, matches up to the next array element. Unlike an object key, an element is followed by a comma or a bracket.
_ELEMENT = (
    r'\G((?:[^"\[,]+|"{body}"|[\[,](?!{space}{value}{space}[,\]]))*+[\[,]){space}'
)
_STRING_ELEMENT = (
    _ELEMENT.format(body=_STRING_BODY, space=_SPACE, value=f'"{_STRING_BODY}"')
    + f'"({_STRING_BODY})"'
)
_NUMBER_ELEMENT = (
    _ELEMENT.format(body=_STRING_BODY, space=_SPACE, value=_NUMBER) + f"({_NUMBER})"
)
# Matches the next string in compact JSON that is not an object key.
_MARKED_VALUE = (
    rf'\G((?:[^"]+|"{_STRING_BODY}":)*+)(?:("):({_STRING_BODY}")|"({_NUMBER})")'
)


def mark_values(text: ColumnOrName) -> Column:
    """Prefix string values with a colon and quote numbers. Valid JSON stays valid, and invalid JSON stays invalid."""
    text = column(text)
    arrays_marked = regexp_replace(
        regexp_replace(text, _STRING_ELEMENT, '$1":$2"'), _NUMBER_ELEMENT, '$1"$2"'
    )
    return regexp_replace(
        when(text.contains("["), arrays_marked).otherwise(text),
        _PLAIN_VALUE,
        '$1:"$2$3$4"',
    )


def json_type_of(value: Column) -> Column:
    """Return a marked value's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char == ":", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other JSON type."""
    return when(value.startswith(":"), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """Return the content of a string or the JSON text of any other value, preserving number formatting."""
    return coalesce(as_string(value), regexp_replace(value, _MARKED_VALUE, "$1$2$3$4"))


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a marked value to a Spark type, returning null on a JSON type mismatch or if the value doesn't fit.

    Numeric types reject quoted numbers, and integral types also reject fractions and exponents.
    """
    match data_type:
        case StringType():
            return as_text(value)
        case TimestampNTZType():
            return parse_time(as_string(value))
        case DateType():
            return parse_date(as_string(value))
        case BooleanType():
            return when(value.isin("true", "false"), value == "true")
        case IntegralType():
            return parse_integer(value, data_type)
        case NumericType():
            return parse_float(value, data_type)
    raise TypeError(f"A JSON field can't be read as {data_type.simpleString()}.")
