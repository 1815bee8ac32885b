"""Data profiling: most frequent values, high-water marks and event lateness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.timestamps import time_literal
from millrace.operators.ordering import SlicedWindow, running_max

# Starting point for an incremental extract that has no cursor yet.
INITIAL_CURSOR = datetime(1900, 1, 1)
MAX_LISTED_VALUES = 10_000


def top_values(
    df: DataFrame,
    col_name: str,
    limit: int,
    where: Column | str | None = None,
    score: Column | None = None,
) -> DataFrame:
    """Return a column's top ``limit`` values by ``score`` (row count by default), with their ``value_rank``.

    Null counts as a value. Ties are broken by ascending value, with nulls last.
    """
    grouped = (df if where is None else df.where(where)).groupBy(col_name)
    order_by = [desc_nulls_last("score"), asc_nulls_last(col_name)]
    top_df = (
        grouped.agg((count("*") if score is None else score).alias("score"))
        .orderBy(*order_by)
        .limit(limit)
    )
    # The window is unpartitioned, but processes at most `limit` rows.
    return top_df.withColumn("value_rank", row_number().over(Window.orderBy(*order_by)))


def column_values(
    df: DataFrame,
    col_name: str,
    limit: int | None = None,
    where: Column | str | None = None,
    score: Column | None = None,
    default: Sequence[Any] = (),
    max_values: int = MAX_LISTED_VALUES,
) -> list[Any]:
    """Collect :func:`top_values` into a list, e.g. for a pivot, or return ``default`` if there are none.

    Without a ``limit``, more than ``max_values`` distinct values raises ``ValueError`` instead of truncating the list.
    """
    top_df = top_values(
        df, col_name, max_values + 1 if limit is None else limit, where, score
    )
    values = [row[0] for row in top_df.orderBy("value_rank").collect()]
    if limit is None and len(values) > max_values:
        raise ValueError(f"{col_name} has more than {max_values} values.")
    return values or list(default)


def single_value(df: DataFrame, default: Any = None) -> Any:
    """Return the first column of the first row, or ``default`` if the DataFrame is empty."""
    first_row = df.first()
    return default if first_row is None else first_row[0]


def high_water_mark(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row: the high-water mark, next cursor, rows at the mark, and undated rows that any cursor misses."""
    return (
        df.groupBy(time_col)
        .count()
        .agg(
            F.max(time_col).alias("high_water_mark"),
            coalesce(F.max(time_col), time_literal(INITIAL_CURSOR)).alias(
                "next_cursor"
            ),
            zeroifnull(max_by("count", time_col)).alias("rows_at_mark"),
            zeroifnull(F.sum(when(isnull(time_col), col("count")))).alias(
                "undated_rows"
            ),
        )
    )


def lateness_profile(
    events_df: DataFrame,
    by: Sequence[str],
    arrival_col: str,
    time_col: str,
    lateness_seconds: Sequence[int],
) -> DataFrame:
    """Count the timestamped events each stream could drop as late, for each allowed ``lateness_seconds``.

    This is the worst case, where every event arrives in its own micro-batch. Larger batches drop fewer events.
    """
    dated_df = events_df.select(*by, arrival_col, time_col).where(isnotnull(time_col))
    # Ties go to the first arrival, so an event is the running max only if all earlier arrivals have older timestamps.
    sort_key = struct(
        col(time_col).alias("time"), bitwise_not(arrival_col).alias("seniority")
    )
    running_max_df = SlicedWindow(dated_df, by, [arrival_col]).add(
        dated_df, _newest=running_max(sort_key)
    )
    lateness = when(col("_newest") != sort_key, col("_newest.time") - col(time_col))
    late_counts = [
        struct(
            lit(delay).alias("lateness_seconds"),
            count_if(lateness >= timedelta(0, delay)).alias("late_rows"),
        )
        for delay in lateness_seconds
    ]
    counts_df = running_max_df.groupBy(*by).agg(
        count("*").alias("dated_rows"), array(*late_counts).alias("_choices")
    )
    profile_df = counts_df.select(*by, "dated_rows", inline("_choices"))
    return profile_df.withColumn("late_share", col("late_rows") / col("dated_rows"))
