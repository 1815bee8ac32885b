"""Number series, date spines and zero-filling of gaps in sparse data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from millrace.functions import ColumnOrName
from millrace.functions.numbers import bucket_number
from millrace.functions.timestamps import shift_time, time_literal

_FIXED_PERIODS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound <= 0:
        raise ValueError("A series needs a positive length.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(spark: SparkSession, period: str, start: date, end: date) -> DataFrame:
    """Generate ``date_<period>`` in one-period steps from ``start``, with one row per period boundary up to ``end``.

    ``start`` is inclusive and ``end`` is exclusive. Weeks begin on Monday. Values are dates, or timestamps if ``start``
    is a datetime or the period is shorter than a day.
    """
    num_periods = max(_period_number(end, period) - _period_number(start, period), 0)
    numbers = number_series(spark, max(num_periods, 1)).where(lit(num_periods > 0))
    timestamp = shift_time(time_literal(start), col("generated_number") - 1, period)
    is_date_grain = not isinstance(start, datetime) and period not in (
        "second",
        "minute",
        "hour",
    )
    return numbers.select(
        (timestamp.cast("date") if is_date_grain else timestamp).alias(f"date_{period}")
    )


def densify(
    df: DataFrame, groups: DataFrame, axis_col: str, axis_values: Column
) -> DataFrame:
    """Sum the measures for each combination of ``groups`` and the ``axis_values`` array, filling gaps with 0.

    ``df`` contains the columns of ``groups``, ``axis_col`` and the measure columns. Rows outside the grid are dropped.
    """
    key_cols = [*groups.columns, axis_col]
    measure_cols = [name for name in df.columns if name not in key_cols]
    grid = (
        groups.distinct()
        .withColumn(axis_col, explode(axis_values))
        .withColumn("_on_grid", lit(True))
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in measure_cols]
    grouped = grid.unionByName(df, allowMissingColumns=True).groupBy(*key_cols)
    return (
        grouped.agg(bool_or("_on_grid").alias("_on_grid"), *totals)
        .where("_on_grid")
        .drop("_on_grid")
    )


def histogram(
    df: DataFrame,
    value_col: ColumnOrName,
    low: float,
    high: float,
    num_buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each group's values by :func:`bucket_number`, as ``bucket_no`` and ``rows``, including empty buckets."""
    bucketed = df.select(
        *by, bucket_number(value_col, low, high, num_buckets).alias("_bucket")
    ).where("_bucket IS NOT NULL")
    counts = array(
        *(expr(f"count_if(_bucket = {bucket})") for bucket in range(num_buckets + 2))
    )
    group_counts = bucketed.groupBy(*by).agg(counts.alias("_counts"))
    return group_counts.select(*by, posexplode("_counts").alias("bucket_no", "rows"))


def _period_number(value: date, period: str) -> int:
    if period in _MONTHS_PER_PERIOD:
        return (12 * value.year + value.month - 1) // _MONTHS_PER_PERIOD[period]
    if period not in _FIXED_PERIODS:
        raise ValueError(
            f"period must be one of {[*_FIXED_PERIODS, *_MONTHS_PER_PERIOD]}, not {period!r}"
        )
    # datetime.min is a Monday, so week boundaries fall on Mondays.
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time.min)
    )
    return (timestamp - datetime.min) // _FIXED_PERIODS[period]
