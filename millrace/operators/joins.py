"""Joins structured so that adaptive query execution (AQE) can broadcast a small side or else split skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from millrace.functions.timestamps import MICROSECOND, epoch_micros
from millrace.operators.ordering import SlicedWindow, row_number, running_min

# Width of an interval join's time slots, in intervals. Wider slots replicate fewer rows but compare more pairs.
INTERVALS_PER_SLOT = 8
MAX_BROADCAST_CANDIDATES = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that was just grouped by ``keys``. Null keys never match.

    Spark only splits a skewed key if both sides come directly from a shuffle, but a plain join would reuse the
    aggregation's partitioning. A null-safe comparison on one key changes the join keys, which forces a new shuffle.
    A small lookup table is still broadcast, at no extra cost.
    """
    aliases = {key: f"_their_{key}" for key in keys}
    right_df = lookup_df.where(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    ).withColumnsRenamed(aliases)
    first, *rest = keys
    conditions = [
        col(first).eqNullSafe(col(aliases[first])),
        *(col(key) == col(aliases[key]) for key in rest),
    ]
    return df.join(right_df, conditions, how).drop(*aliases.values())


def lookup_with_default(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value_col: str,
    default: Column,
    found: str = "found",
) -> DataFrame:
    """Look up the maximum ``value_col`` per key, falling back to ``default``, and flag matches in ``found``."""
    max_df = lookup_df.groupBy(key).agg(F.max(value_col).alias(value_col))
    return lookup_join(df, max_df, [key]).withColumns(
        {value_col: coalesce(value_col, default), found: isnotnull(value_col)}
    )


def join_after(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    earlier_time: str,
    later_time: str,
    later_key: str,
) -> DataFrame:
    """Join on ``key`` where ``later_time >= earlier_time``, keeping the later side's key as ``later_key``.

    Batch only: without an upper time bound, a streaming join could never evict rows from its state.
    """
    condition = (col(key) == col(later_key)) & (col(later_time) >= col(earlier_time))
    return earlier_df.join(later_df.withColumnRenamed(key, later_key), condition)


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    earlier_time: str,
    later_time: str,
    within: timedelta,
    how: str = "inner",
    num_salts: int = 1,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` where ``later_time`` is between ``earlier_time`` and ``earlier_time + within``, inclusive.

    Supports ``inner`` and ``left`` joins, in batch or streaming. Rows are joined by key and time slot, so a hot key
    is spread over many tasks and only rows close in time are compared. Spark can't split any remaining skew in a
    streaming join: use ``num_salts`` to spread the later side over that many salt values, at the cost of replicating
    the earlier side once per salt. ``extra_condition`` is an additional join condition.
    """
    if how not in ("inner", "left") or (how == "left" and num_salts > 1):
        raise ValueError("An interval join is either inner, or left and unsalted.")
    interval_micros = within // MICROSECOND
    slot_width = lit(max(INTERVALS_PER_SLOT * interval_micros, 1))

    def get_slot(micros: Column) -> Column:
        return call_function("div", micros, slot_width)

    later_micros = epoch_micros(later_time)
    left_df = earlier_df.withColumn("_slot", get_slot(epoch_micros(earlier_time)))
    right_df = later_df.withColumnRenamed(key, "_later_key").withColumn(
        "_later_slot",
        explode(
            sequence(get_slot(later_micros - interval_micros), get_slot(later_micros))
        ),
    )
    in_range = col(later_time).between(
        col(earlier_time), col(earlier_time) + lit(within)
    )
    # A streaming join would inspect a bare comparison for watermark columns and log a stack trace on finding none.
    conditions = [
        col(key) == col("_later_key"),
        expr("_slot = _later_slot"),
        coalesce(in_range, lit(False)),
    ]
    if num_salts > 1:
        left_df = left_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        # Including the partition ID spreads even identical rows across salts, and is stable across task retries.
        right_df = right_df.withColumn(
            "_later_salt", pmod(F.hash("*", spark_partition_id()), lit(num_salts))
        )
        conditions.append(col("_salt") == col("_later_salt"))
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left_df.join(right_df, conditions, how).drop(
        "_later_key", "_slot", "_later_slot", "_salt", "_later_salt"
    )


def interval_anti_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    earlier_time: str,
    later_time: str,
    within: timedelta,
) -> DataFrame:
    """Return the rows of ``earlier_df`` that have no match in :func:`interval_join`.

    The later side is grouped into time buckets of length ``within``. An interval that contains any row must contain
    the first or last row of some bucket, so only those two per bucket are joined, however many rows a key has.
    """
    micros = epoch_micros(later_time)
    bucket = micros - pmod(micros, lit(max(within // MICROSECOND, 1)))
    endpoints = array_distinct(array(F.min(later_time), F.max(later_time))).alias(
        "_ends"
    )
    endpoints_df = (
        later_df.groupBy(key, bucket)
        .agg(endpoints)
        .select(key, explode("_ends").alias(later_time))
    )
    joined_df = interval_join(
        earlier_df, endpoints_df, key, earlier_time, later_time, within, "left"
    )
    return joined_df.where(isnull(later_time)).drop(later_time)


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    conditions: Mapping[str, Column],
    within: timedelta | None = None,
    forward: bool = False,
    strict: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Match each left row to the nearest rows of ``right_df`` with equal keys, at or before its timestamp.

    Each entry in ``conditions`` adds a struct column of that name, holding the nearest row that meets the condition,
    or null if there is none within the tolerance ``within``. ``forward`` searches at or after the timestamp instead,
    and ``strict`` excludes exact timestamp matches. Ties are broken by the remaining columns in ascending order.

    Both sides are unioned and sorted, so there is no join fan-out however many rows share a key. ``distinct`` first
    deduplicates both sides, which is only needed to preserve parallelism when there are very many exact duplicates.
    """

    def to_sort_key(time_col: str) -> Column:
        return -epoch_micros(time_col) if forward else epoch_micros(time_col)

    def apply_tolerance(nearest: Column) -> Column:
        distance = col("_moment") + nearest["age"]
        return (
            nearest["row"]
            if within is None
            else when(distance <= within // MICROSECOND, nearest["row"])
        )

    candidates_df = right_df.dropna(subset=[*keys, right_time]).select(
        *keys,
        to_sort_key(right_time).alias("_moment"),
        lit(strict).alias("_goes_last"),
        struct(*(name for name in right_df.columns if name not in keys)).alias(
            "_other"
        ),
        *(condition.alias(f"_{name}") for name, condition in conditions.items()),
    )
    probe_df = left_df.withColumns(
        {"_moment": to_sort_key(left_time), "_goes_last": lit(not strict)}
    )
    # The hash allows a slice boundary between rows with the same key and timestamp.
    union_df = probe_df.unionByName(candidates_df, allowMissingColumns=True).withColumn(
        "_hash", F.hash("*")
    )
    window = SlicedWindow(union_df, keys, ["_moment", "_goes_last", "_hash"])
    candidate = struct((-col("_moment")).alias("age"), col("_other").alias("row"))
    nearest_matches = {
        name: running_min(when(col(f"_{name}"), candidate)) for name in conditions
    }
    matched_df = window.add(
        union_df.distinct() if distinct else union_df, **nearest_matches
    ).where("_other IS NULL")
    return matched_df.select(
        *left_df.columns,
        *(apply_tolerance(col(name)).alias(name) for name in conditions),
    )


def assign_random_candidate(
    df: DataFrame, candidates_df: DataFrame, id_column: str, seed: int
) -> DataFrame:
    """Sample one of the distinct candidates for each row, uniformly with replacement, and add ``candidate_count``.

    The assignment is deterministic given the seed, the row's ID and the set of candidates.
    """
    distinct_df = candidates_df.distinct()
    candidate_count = distinct_df.count()
    indexed_df = SlicedWindow(candidates_df, [], candidates_df.columns).add(
        distinct_df, _ticket=row_number()
    )
    if candidate_count <= MAX_BROADCAST_CANDIDATES:
        indexed_df = broadcast(indexed_df)
    candidate_index = (
        pmod(xxhash64(lit(seed), id_column), lit(max(candidate_count, 1))) + 1
    )
    assigned_df = (
        df.withColumn("_ticket", candidate_index)
        .join(indexed_df, "_ticket", "left")
        .drop("_ticket")
    )
    return assigned_df.withColumn(
        "candidate_count", lit(candidate_count).cast("bigint")
    )
