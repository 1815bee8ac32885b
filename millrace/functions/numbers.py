"""Numeric parsing, and arithmetic that handles nulls, division by zero and very large totals."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    nullifzero,
    signum,
    substring_index,
    trim,
    try_divide,
    when,
    width_bucket,
    zeroifnull,
)
from pyspark.sql.types import DataType

from millrace.functions import ColumnOrName, column

_PLAIN_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def parse_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer with no surrounding whitespace. Return null on invalid input or overflow."""
    text = column(text)
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Parse a plain decimal, rounding half away from zero to the type's scale. Return null on invalid input or overflow."""
    text = column(text)
    return when(text.rlike(rf"\A{_PLAIN_DECIMAL}\z"), text.try_cast(data_type))


def parse_truncated_integer(
    text: ColumnOrName, data_type: DataType | str = "int"
) -> Column:
    """Parse a plain decimal and truncate it to an integer, ignoring surrounding spaces. Return null on invalid input."""
    text = trim(text)
    integer_part = substring_index(text, ".", 1)
    digits = when(integer_part.isin("", "+", "-"), "0").otherwise(integer_part)
    return when(text.rlike(rf"\A{_PLAIN_DECIMAL}\z"), digits.try_cast(data_type))


def parse_float(text: ColumnOrName, data_type: DataType | str = "float") -> Column:
    """Parse a decimal with an optional exponent, ignoring surrounding spaces. Return null for literals such as NaN."""
    text = column(text)
    return when(
        text.rlike(rf"\A *{_PLAIN_DECIMAL}(?:[eE][+-]?\d+)? *\z"),
        text.try_cast(data_type),
    )


def safe_add(*values: ColumnOrName) -> Column:
    """Sum the values, treating nulls as 0."""
    return reduce(operator.add, map(zeroifnull, values))


def safe_subtract(*values: ColumnOrName) -> Column:
    """Subtract the remaining values from the first, treating nulls as 0."""
    return reduce(operator.sub, map(zeroifnull, values))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(column(dividend).cast("double"), divisor)


def bucket_number(
    value: ColumnOrName, low: float, high: float, num_buckets: int
) -> Column:
    """Return the value's equal-width bucket number between ``low`` and ``high``, or null for null and NaN.

    Buckets are numbered from 1 and include their lower bound. Values below ``low`` go to bucket 0, and values at or
    above ``high`` go to bucket ``num_buckets + 1``.
    """
    value = column(value).cast("double")
    return width_bucket(
        value, lit(float(low)), lit(float(high)), lit(num_buckets)
    ).cast("int")


def divide_half_even(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer ``total`` by a positive ``count``, rounding half to even. Return null if ``count`` is 0.

    Uses integer arithmetic because a floating-point mean over many rows can't distinguish an exact tie from a near tie.
    """
    total, count = column(total), nullifzero(count)
    quotient = call_function("div", total, count)
    twice_remainder = F.abs(total % count) * 2
    round_away_from_zero = (twice_remainder > count) | (
        (twice_remainder == count) & (quotient % 2 != 0)
    )
    return quotient + when(
        round_away_from_zero, signum(total).cast("bigint")
    ).otherwise(0)
