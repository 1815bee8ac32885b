"""Window functions that stay parallel over skewed partitions or a global ordering.

Spark sorts each window partition in a single task. :class:`SlicedWindow` range-partitions the large ones into slices at
sampled boundaries and evaluates the window per slice. State that crosses a boundary, such as the last value or running
total, comes from a summary with one row per slice. Sampling only affects load balancing, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from millrace.functions import ColumnOrName, column
from millrace.session import materialize, get_shuffle_partitions

ROW_POSITION = "_row_position"

# Slice boundaries are literals in the query plan, and too many slow down planning. The target task count is therefore
# scaled to the row count, within these bounds.
ROWS_PER_TASK = 1_000_000
MIN_TASKS, MAX_TASKS = 8, 2048
# Slices are hash-partitioned across tasks, which is only balanced if there are many more slices than tasks.
SLICES_PER_TASK = 16
SAMPLE_PER_SLICE = 16


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's index in its Parquet file, as a final sort key that lets duplicate rows be split across tasks.

    Unlike a random or generated ID, it is stable across task retries.
    """
    return scan_df.withColumn(ROW_POSITION, col("_metadata.row_index"))


def ensure_row_position(rows: DataFrame) -> DataFrame:
    """Materialize any DataFrame and apply :func:`with_row_position`, unless it already has a row position."""
    return (
        rows
        if ROW_POSITION in rows.columns
        else with_row_position(materialize(rows, "positions"))
    )


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> WindowFunction:
    """Return the previous row's value (``lag``). Rows with equal sort keys must have the same value."""
    return _offset_function(value, lag, max_by)


def lead(value: ColumnOrName) -> WindowFunction:
    """Return the next row's value (``lead``). Rows with equal sort keys must have the same value."""
    return _offset_function(value, F.lead, min_by)


def running_sum(value: ColumnOrName) -> WindowFunction:
    """Return the cumulative sum up to and including the current row, treating null as 0."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def running_min(value: ColumnOrName) -> WindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return _running_aggregate(F.min, value, least)


def running_max(value: ColumnOrName) -> WindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return _running_aggregate(F.max, value, greatest)


def row_number() -> WindowFunction:
    """Return the 1-based row number as a 64-bit integer."""
    return running_sum(lit(1))


class SlicedWindow:
    """A window partitioned by ``partition_by`` and sorted by ``order_by``, ascending with nulls first.

    Slice boundaries come from ``guide``, which is counted and sampled eagerly. It need not be the window's input:
    any cheaper DataFrame with the same distribution works, and it may omit trailing ``order_by`` columns.
    """

    def __init__(
        self, guide: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        self.partition_by = list(partition_by)
        self.order_by = list(order_by)
        in_guide = [name in guide.columns for name in order_by] + [False]
        guide = guide.select(*partition_by, *order_by[: in_guide.index(False)])
        self._cut_schema = guide.schema
        self._large, self._cuts = self._draw_cuts(guide)

    def add(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column to ``rows`` for each named window function."""
        if not self._cuts:
            window = Window.partitionBy(*self.partition_by).orderBy(*self.order_by)
            return rows.withColumns(
                {
                    name: f.combine(f.within(window), lit(None))
                    for name, f in functions.items()
                }
            )

        sliced_df = self._sliced(rows)
        if not self.partition_by and set(rows.columns) <= set(self.order_by):
            # Here the summaries need the same rows and columns as the window, so they can share one scan and shuffle.
            sliced_df = sliced_df.repartition("_slice")
        window = Window.partitionBy(*self.partition_by, "_slice").orderBy(
            *self.order_by
        )
        partial_df = sliced_df.withColumns(
            {f"_within_{name}": f.within(window) for name, f in functions.items()}
        )
        carry_df = self._carried(sliced_df.where(self._is_large()), functions)
        same_slice = [
            col(name).eqNullSafe(col("_of")[name])
            for name in (*self.partition_by, "_slice")
        ]
        results = [
            f.combine(col(f"_within_{n}"), col(f"_carried_{n}")).alias(n)
            for n, f in functions.items()
        ]
        # Safe to broadcast: there is one row per boundary and per large partition, and MAX_TASKS bounds both counts.
        return partial_df.join(broadcast(carry_df), same_slice, "left").select(
            *rows.columns, *results
        )

    def _carried(
        self, skewed_df: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute the state carried into each slice from the other slices of its partition."""
        sort_key = struct(*self.order_by)
        summary_df = skewed_df.groupBy(*self.partition_by, "_slice").agg(
            *(
                f.summary(sort_key).alias(f"_summary_{name}")
                for name, f in functions.items()
            )
        )
        window = Window.partitionBy(*self.partition_by).orderBy("_slice")
        return summary_df.select(
            struct(*self.partition_by, "_slice").alias("_of"),
            *(
                f.across(col(f"_summary_{name}"), window).alias(f"_carried_{name}")
                for name, f in functions.items()
            ),
        )

    def _draw_cuts(self, guide: DataFrame) -> tuple[list[int], list[str]]:
        """Return hashes of partitions at or above the average task size, and their evenly spaced boundaries as JSON."""
        row_count = guide.count()
        num_tasks = min(
            get_shuffle_partitions(guide.sparkSession),
            max(row_count // ROWS_PER_TASK, MIN_TASKS),
            MAX_TASKS,
        )
        num_slices = SLICES_PER_TASK * num_tasks
        target_sample_size = SAMPLE_PER_SLICE * num_slices
        sample = (
            guide.sample(min(1.0, target_sample_size / max(row_count, 1)), seed=0)
            .orderBy(*guide.columns)
            .limit(2 * target_sample_size)
            .select(self._partition_hash(), to_json(struct(*guide.columns)))
            .collect()
        )
        sizes = Counter(partition for partition, _ in sample)
        large_partitions = [
            partition
            for partition, size in sizes.items()
            if size * num_tasks >= len(sample)
        ]
        boundary_candidates = [
            key
            for partition, key in sample
            if sizes[partition] * num_tasks >= len(sample)
        ]
        return large_partitions, list(
            dict.fromkeys(boundary_candidates[:: len(sample) // num_slices + 1])
        )

    def _partition_hash(self) -> Column:
        return xxhash64(struct(*self.partition_by))

    def _is_large(self) -> Column:
        return self._partition_hash().isin(self._large)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or null outside large partitions.

        The binary search is unrolled into one projection per step. Unlike an array loop, it gets whole-stage codegen.
        """
        search_df = rows.withColumns(
            {
                "_slice": when(self._is_large(), 0),
                "_point": struct(*self._cut_schema.names),
                "_cuts": _struct_array_literal(self._cuts, self._cut_schema),
            }
        )
        for power in reversed(range(len(self._cuts).bit_length())):
            step_expr = f"_slice + IF(get(_cuts, _slice + {2**power - 1}) <= _point, {2**power}, 0)"
            search_df = search_df.withColumn("_slice", expr(step_expr))
        return search_df.drop("_point", "_cuts")


def _struct_array_literal(json_objects: Sequence[str], schema: StructType) -> Column:
    return from_json(lit(f"[{','.join(json_objects)}]"), ArrayType(schema.toNullable()))


def _offset_function(
    value: ColumnOrName,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row in the slice.
    wrapped = struct(column(value).alias("value"))
    return WindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def _running_aggregate(
    aggregate: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    combine: Callable[[Column, Column], Column],
) -> WindowFunction:
    return WindowFunction(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: aggregate(value),
        across=lambda partial, window: aggregate(partial).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )
