"""Build SCD Type 2 validity periods from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.operators.ordering import SlicedWindow, lead, previous, row_number


def build_validity_periods(
    versions_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into one row with ``valid_from``, ``valid_to`` and ``version_no``.

    Each period ends where the next begins, and the current one has a null ``valid_to``. Timestamp ties resolve to the
    maximum value. Rows with a null key, timestamp or value are ignored.
    """
    non_null_df = versions_df.select(
        *keys, col(time_col).alias("valid_from"), value_col
    ).dropna()
    window = SlicedWindow(non_null_df, keys, ["valid_from"])
    deduped_df = non_null_df.groupBy(*keys, "valid_from").agg(
        F.max(value_col).alias(value_col)
    )
    changes_df = window.add(deduped_df, _before=previous(value_col)).where(
        ~col(value_col).eqNullSafe(col("_before"))
    )
    periods_df = window.add(
        changes_df, valid_to=lead("valid_from"), version_no=row_number()
    )
    return periods_df.select(*keys, "valid_from", "valid_to", value_col, "version_no")
