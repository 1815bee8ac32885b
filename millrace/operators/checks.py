"""Data quality checks. Each returns the rows or groups that fail it, so an empty result is a pass.

Checks that take ``by`` are evaluated per group of those columns, with null treated as a regular grouping value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from millrace.functions.numbers import safe_divide
from millrace.functions.timestamps import shift_time, time_literal
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import ROW_POSITION, SlicedWindow, lead, previous
from millrace.operators.reshape import union_all

Condition = Column | str


def recency(
    df: DataFrame,
    time_col: str,
    now: datetime,
    max_age: int,
    unit: str,
    by: Sequence[str] = (),
    whole_days: bool = False,
) -> DataFrame:
    """Return groups whose latest timestamp is more than ``max_age`` units old. Groups with no timestamps pass."""
    most_recent = F.max(time_col)
    threshold = shift_time(time_literal(now), -max_age, unit)
    if whole_days:
        most_recent = most_recent.cast("date")
        threshold = threshold.cast("date")
    latest_df = df.groupBy(*by).agg(most_recent.alias("most_recent"))
    return latest_df.withColumn("threshold", threshold).where("most_recent < threshold")


def compare_row_counts(
    dfs: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group across all inputs, with one count column per input name. Uses one shuffle and no join."""
    tagged_df = union_all(
        df.select(*by, lit(i).alias("_side")) for i, df in enumerate(dfs.values())
    )
    return tagged_df.groupBy(*by).agg(
        *(count_if(col("_side") == i).alias(name) for i, name in enumerate(dfs))
    )


def equal_rowcount(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups where ``left_rows`` and ``right_rows`` differ."""
    return compare_row_counts({"left_rows": left_df, "right_rows": right_df}, by).where(
        "left_rows != right_rows"
    )


def fewer_rows_than(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups where ``left_rows`` is greater than or equal to ``right_rows``."""
    return compare_row_counts({"left_rows": left_df, "right_rows": right_df}, by).where(
        "left_rows >= right_rows"
    )


def equality(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows whose counts differ between the two tables, comparing ``columns`` (all columns by default)."""
    return equal_rowcount(
        left_df, right_df, left_df.columns if columns is None else columns
    )


def cardinality_equality(
    left_df: DataFrame, left_col: str, right_df: DataFrame, right_col: str
) -> DataFrame:
    """Return values whose counts differ between the two columns."""
    return equal_rowcount(
        left_df, right_df.select(col(right_col).alias(left_col)), [left_col]
    )


def expression_is_true(
    df: DataFrame, predicate: Condition, where: Condition | None = None
) -> DataFrame:
    """Return rows where the predicate is false. Rows where it evaluates to null pass."""
    return _apply_filter(df, where).where(
        ~(expr(predicate) if isinstance(predicate, str) else predicate)
    )


def null_or_constant_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Find the columns that fail ``at_least_one`` or ``not_constant`` in each group, in a single pass."""
    failed_checks = [
        when(isnull(F.min(name)), "at_least_one")
        .when(F.min(name) == F.max(name), "not_constant")
        .alias(name)
        for name in columns
    ]
    grouped_df = df.groupBy(*by).agg(count("*").alias("group_rows"), *failed_checks)
    unpivoted_df = grouped_df.unpivot(
        [*by, "group_rows"], list(columns), "column_name", "test_name"
    )
    return unpivoted_df.where("test_name IS NOT NULL").select(
        *by, "column_name", "test_name", "group_rows"
    )


def at_least_one(df: DataFrame, col_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return groups where the column is entirely null."""
    return null_or_constant_columns(df, [col_name], by).where(
        "test_name = 'at_least_one'"
    )


def not_constant(df: DataFrame, col_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return groups where the column has exactly one distinct non-null value."""
    return null_or_constant_columns(df, [col_name], by).where(
        "test_name = 'not_constant'"
    )


def not_empty_string(df: DataFrame, col_name: str, trim: bool = True) -> DataFrame:
    """Return rows where the column is an empty string, after trimming spaces by default. Nulls pass."""
    return df.where((F.trim(col_name) if trim else col(col_name)) == "")


def not_null_proportion(
    df: DataFrame,
    col_name: str,
    at_least: float,
    at_most: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose proportion of non-null values is outside the inclusive range."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("group_rows"), count(col_name).alias("filled_rows")
    )
    proportions_df = counts_df.withColumn(
        "filled_share", safe_divide("filled_rows", "group_rows")
    )
    return proportions_df.where(~col("filled_share").between(at_least, at_most))


def not_accepted_values(
    df: DataFrame, col_name: str, values: Sequence[Any]
) -> DataFrame:
    """Return rows where the column matches one of the disallowed ``values``."""
    return df.where(col(col_name).isin(list(values)))


def relationships_where(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    where: Condition | None = None,
    parent_where: Condition | None = None,
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent. Either table can be filtered first."""
    keys_df = (
        _apply_filter(parent_df, parent_where)
        .select(col(parent_key).alias(foreign_key))
        .distinct()
    )
    return lookup_join(
        _apply_filter(child_df, where).where(isnotnull(foreign_key)),
        keys_df,
        [foreign_key],
        "left_anti",
    )


def mutually_exclusive_ranges(
    df: DataFrame,
    start: str,
    end: str,
    by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length: bool = False,
    tie_breakers: Sequence[str] = (),
    guide: DataFrame | None = None,
) -> DataFrame:
    """Return ranges that are invalid or conflict with the next in their group, adding ``next_start`` and ``problem``.

    ``problem`` is the first match among ``missing_bound``, ``not_positive``, ``overlap``, and then ``gap`` if gaps are
    ``not_allowed`` or ``no_gap`` if they are ``required``. See :class:`SlicedWindow` for ``guide``.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    window = SlicedWindow(
        df if guide is None else guide, by, [start, end, *tie_breakers]
    )
    lower = col(start)
    upper = col(end)
    next_start = col("next_start")
    violation = (
        when(lower.isNull() | upper.isNull(), "missing_bound")
        .when(upper < lower if zero_length else upper <= lower, "not_positive")
        .when(upper > next_start, "overlap")
        .when((upper < next_start) & (gaps == "not_allowed"), "gap")
        .when((upper == next_start) & (gaps == "required"), "no_gap")
    )
    return (
        window.add(df, next_start=lead(start))
        .withColumn("problem", violation)
        .where("problem IS NOT NULL")
    )


def sequential_values(
    df: DataFrame,
    col_name: str,
    step: int = 1,
    unit: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return values that are not exactly one ``step`` after ``previous_value``. Pass ``unit`` for timestamps.

    Add a row position first (see ``with_row_position``) if a single value may be heavily duplicated.
    """
    order_by = [col_name, ROW_POSITION] if ROW_POSITION in df.columns else [col_name]
    values_df = df.where(isnotnull(col_name)).select(*by, *order_by)
    lagged_df = SlicedWindow(values_df, by, order_by).add(
        values_df, previous_value=previous(col_name)
    )
    expected = (
        col("previous_value") + step
        if unit is None
        else shift_time("previous_value", step, unit)
    )
    return lagged_df.where(col(col_name) != expected).select(
        *by, col_name, "previous_value"
    )


def unique_combination(
    df: DataFrame, columns: Sequence[str], count_versions: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and, optionally, their distinct row count as ``version_count``."""
    if not count_versions:
        return (
            df.groupBy(*columns)
            .agg(count("*").alias("row_count"))
            .where("row_count > 1")
        )
    versions_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    counts_df = versions_df.groupBy(*columns).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("version_count")
    )
    return counts_df.where("row_count > 1")


def accepted_range(
    df: DataFrame,
    col_name: str,
    low: Any = None,
    high: Any = None,
    inclusive: bool = True,
    where: Condition | None = None,
) -> DataFrame:
    """Return rows whose value is outside the bounds (literals or columns). Null values and bounds are ignored."""
    value = col(col_name)
    low = lit(low)
    high = lit(high)
    out_of_range = (
        (value < low) | (value > high)
        if inclusive
        else (value <= low) | (value >= high)
    )
    return _apply_filter(df, where).where(out_of_range)


def accepted_ranges(
    df: DataFrame,
    bounds: Mapping[str, tuple[Any, Any]],
    keep: Sequence[str],
    cast_to: str = "double",
) -> DataFrame:
    """Run :func:`accepted_range` on several columns in one pass, returning one row per out-of-range value."""
    aliases = ("found_value", "min_value", "max_value")
    checks = [
        struct(
            lit(name).alias("column_name"),
            *(
                lit(value).cast(cast_to).alias(alias)
                for value, alias in zip((col(name), low, high), aliases)
            ),
        )
        for name, (low, high) in bounds.items()
    ]
    values_df = df.select(*keep, inline(array(*checks)))
    return accepted_range(values_df, "found_value", col("min_value"), col("max_value"))


def _apply_filter(df: DataFrame, where: Condition | None) -> DataFrame:
    return df if where is None else df.where(where)
