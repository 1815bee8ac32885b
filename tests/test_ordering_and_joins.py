"""Tests for window, join and graph operators, using brute-force reference results and skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from millrace.functions.timestamps import MICROSECOND
from millrace.operators import joins, ordering
from millrace.operators.dedup import greatest_per_key
from millrace.operators.graphs import shortest_path_lengths, find_roots
from millrace.operators.history import build_validity_periods
from millrace.operators.ordering import ROW_POSITION, SlicedWindow
from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    get_physical_plan,
    settings,
)

START = parse_ts("1969-12-31 12:00")
HOUR = timedelta(hours=1)
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_events(seed, count, minutes=1500):
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None, *"abcdefghij"]
    times = [
        None,
        *(START + timedelta(minutes=minute) for minute in range(0, minutes, 10)),
    ]
    return [
        (rng.choice(keys), rng.choice(times), event_id) for event_id in range(count)
    ]


def get_max_partition_fraction(df, *computed_cols):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), *computed_cols).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("partition_by", [[], ["key"]])
@pytest.mark.parametrize(
    "guide_rows",
    [None, generate_events(9, 40, minutes=4000), []],
    ids=["own", "misleading", "empty"],
)
def test_sliced_window_matches_native_window(spark, partition_by, guide_rows):
    df = create_df(
        spark, "key string, time timestamp_ntz, id int", generate_events(1, 1500)
    )
    df = df.withColumn("value", expr("nullif(id * 7 % 5, 0) - 3"))
    sample_df = (
        df
        if guide_rows is None
        else create_df(spark, "key string, time timestamp_ntz, other int", guide_rows)
    )
    sliced_df = SlicedWindow(sample_df, partition_by, ["time", "id"]).add(
        df,
        before=ordering.previous("value"),
        after=ordering.lead("value"),
        total=ordering.running_sum("value"),
        least=ordering.running_min("id"),
        place=ordering.row_number(),
    )
    window = Window.partitionBy(*partition_by).orderBy("time", "id")
    native_functions = (
        lag("value"),
        lead("value"),
        F.sum(zeroifnull("value")),
        F.min("id"),
        row_number(),
    )
    assert_rows_equal(
        sliced_df,
        df.select(
            "*", *(function.over(window) for function in native_functions)
        ).collect(),
    )


def test_sliced_window_splits_identical_rows_across_partitions(spark):
    df = ordering.ensure_row_position(
        spark.range(30_000).selectExpr("'hot' AS key", "1 AS value")
    )
    with settings(spark, NO_COALESCING):
        numbered_df = SlicedWindow(df, ["key"], ["value", ROW_POSITION]).add(
            df, place=ordering.row_number()
        )
        assert get_max_partition_fraction(numbered_df, "place") < 0.3
        assert_rows_equal(numbered_df.select("place"), zip(range(1, 30_001)))


def test_greatest_per_key_keeps_entire_row_and_reduces_before_shuffle(spark):
    df = create_df(
        spark,
        "k int, a int, b string",
        [(1, 2, None), (1, 1, "x"), (None, None, "y"), (None, 0, "z")],
    )
    deduplicated_df = greatest_per_key(df, ["k"], ["a", "b"])
    assert_rows_equal(deduplicated_df, [(1, 2, None), (None, 0, "z")])
    assert "Partial" in get_physical_plan(deduplicated_df)


@pytest.mark.parametrize("how, salts", [("inner", 1), ("inner", 3), ("left", 1)])
def test_interval_join_matches_brute_force(spark, how, salts):
    left_rows = generate_events(2, 200)
    right_rows = generate_events(3, 300)
    expected = []
    for key, time, event_id in left_rows:
        matches = [
            (t, n)
            for k, t, n in right_rows
            if key and time and t and k == key and time <= t <= time + HOUR
        ]
        expected += [
            (key, time, event_id, *match)
            for match in matches or [(None, None)] * (how == "left")
        ]
    left_df = create_df(spark, "key string, begun timestamp_ntz, a int", left_rows)
    right_df = create_df(spark, "key string, ended timestamp_ntz, b int", right_rows)
    assert_rows_equal(
        joins.interval_join(
            left_df, right_df, "key", "begun", "ended", HOUR, how, salts
        ),
        expected,
    )


def test_interval_anti_join_matches_brute_force(spark):
    left_rows = generate_events(6, 400)
    right_rows = generate_events(7, 150)
    left_df = create_df(spark, "key string, begun timestamp_ntz, a int", left_rows)
    right_df = create_df(spark, "key string, ended timestamp_ntz, b int", right_rows)

    def has_match(key, time, _):
        return any(
            key and time and t and k == key and time <= t <= time + HOUR
            for k, t, _ in right_rows
        )

    unmatched_df = joins.interval_anti_join(
        left_df, right_df, "key", "begun", "ended", HOUR
    )
    assert_rows_equal(unmatched_df, [row for row in left_rows if not has_match(*row)])


def test_interval_bounds_are_exact_to_the_microsecond(spark):
    offsets = [-MICROSECOND, timedelta(0), HOUR, HOUR + MICROSECOND]
    left_df = create_df(spark, "key int, begun timestamp_ntz", [(1, START)])
    right_df = create_df(
        spark,
        "key int, ended timestamp_ntz",
        [(1, START + offset) for offset in offsets],
    )
    matched_df = joins.interval_join(left_df, right_df, "key", "begun", "ended", HOUR)
    assert_rows_equal(matched_df, [(1, START, START), (1, START, START + HOUR)])
    assert (
        joins.join_after(
            left_df, right_df, "key", "begun", "ended", "their_key"
        ).count()
        == 3
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force(spark, forward, strict):
    left_rows = generate_events(4, 300)
    right_rows = generate_events(5, 300)

    def find_nearest_id(key, time, candidates):
        gaps = [
            (t - time if forward else time - t, n)
            for k, t, n in candidates
            if key and time and t and k == key
        ]
        within_tolerance = [
            (gap, n) for gap, n in gaps if MICROSECOND * strict <= gap <= HOUR
        ]
        return min(within_tolerance)[1] if within_tolerance else None

    joined_df = joins.as_of_join(
        create_df(spark, "key string, time timestamp_ntz, id int", left_rows),
        create_df(spark, "key string, time timestamp_ntz, id int", right_rows),
        ["key"],
        "time",
        "time",
        {"any": lit(True), "low": col("id") < 100},
        within=HOUR,
        forward=forward,
        strict=strict,
    )
    expected = [
        (
            n,
            find_nearest_id(key, time, right_rows),
            find_nearest_id(key, time, right_rows[:100]),
        )
        for key, time, n in left_rows
    ]
    assert_rows_equal(joined_df.select("id", "any.id", "low.id"), expected)


def test_lookup_ignores_nulls_and_falls_back_to_default(spark):
    df = create_df(spark, "key string", [("a",), ("a",), ("b",), ("c",), (None,)])
    lookup_df = create_df(
        spark, "key string, value int", [("a", 1), ("a", 2), ("b", None), (None, 9)]
    )
    joined_df = joins.lookup_with_default(df, lookup_df, "key", "value", lit(-1))
    assert_rows_equal(
        joined_df,
        [("a", 2, True)] * 2 + [("b", -1, False), ("c", -1, False), (None, -1, False)],
    )


def test_lookup_join_supports_aqe_skew_handling(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS pad"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id DIV 2").alias("key")).count()
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, NO_BROADCAST | low_thresholds):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_random_assignment_is_uniform_and_depends_only_on_seed_id_and_candidates(spark):
    def assign_candidates(ids_df, candidates, seed=1):
        assigned_df = joins.assign_random_candidate(
            ids_df, create_df(spark, "pick string", zip(candidates)), "id", seed
        )
        return {
            row.id: (row.pick, row.candidate_count) for row in assigned_df.collect()
        }

    baseline = assign_candidates(spark.range(5000), "abcde")
    assert all(abs(count - 1000) < 150 for count in Counter(baseline.values()).values())
    assert (
        assign_candidates(spark.range(100).repartition(3), "edcbaab").items()
        <= baseline.items()
    )
    assert assign_candidates(spark.range(5000), "abcde", seed=2) != baseline
    assert assign_candidates(spark.range(1), "") == {0: (None, 0)}


def test_shortest_path_lengths_on_long_directed_cycle_with_shortcut(spark):
    cycle_length = 20
    edges = [(node, (node + 1) % cycle_length) for node in range(cycle_length)] + [
        (0, 7),
        (0, 7),
        (3, 3),
        (50, 51),
    ]
    expected = []
    for source in {source for source, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while (
            frontier := {target for node, target in edges if node in frontier} - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(source, target, hops) for target in frontier]
    assert_rows_equal(
        shortest_path_lengths(create_df(spark, "source int, target int", edges)),
        expected,
    )


def test_find_roots_handles_deep_and_branching_trees(spark):
    edges = [(node, node - 1) for node in range(1, 70)] + [
        (101, 100),
        (102, 100),
        (103, 102),
    ]
    expected = [(node, 0, node) for node in range(1, 70)] + [
        (101, 100, 1),
        (102, 100, 1),
        (103, 100, 2),
    ]
    assert_rows_equal(
        find_roots(create_df(spark, "node int, parent int", edges)), expected
    )
    with pytest.raises(ValueError, match="circle"):
        find_roots(
            create_df(spark, "node int, parent int", [(1, 2), (2, 1)]), max_passes=2
        )


def test_reverted_value_starts_new_validity_period(spark):
    versions = [
        (1, 1, 5),
        (1, 2, 5),
        (1, 3, 4),
        (1, 3, 6),
        (1, 4, None),
        (1, 5, 5),
        (2, 1, 5),
        (None, 1, 5),
    ]
    periods_df = build_validity_periods(
        create_df(spark, "id int, time int, price int", versions),
        ["id"],
        "time",
        "price",
    )
    assert_rows_equal(
        periods_df,
        [(1, 1, 3, 5, 1), (1, 3, 5, 6, 2), (1, 5, None, 5, 3), (2, 1, None, 5, 1)],
    )
