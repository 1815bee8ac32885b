"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number

from millrace.functions import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given sort order. Null keys are treated as equal.

    Spark picks a candidate per key in each task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).where("_place = 1").drop("_place")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values. Nulls rank lowest."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in order_by])
