from __future__ import annotations

import math
import operator
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length
from pyspark.sql.types import StructType

from millrace.operators import checks, profile, reshape, series
from tests.support import assert_rows_equal, parse_ts, create_df


@pytest.fixture
def orders(spark):
    return create_df(
        spark,
        "shop string, state string, n int",
        [("a", "On hold", 2), ("a", "2-way", 3), ("b", None, 5)],
    )


def test_pivot_fills_empty_cells_with_zero_and_avg_returns_proportions(orders):
    pivoted_df = reshape.pivot(
        orders, ["shop"], "state", ["On hold", "2-way"], suffix="_n"
    )
    assert pivoted_df.columns == ["shop", "on_hold_n", "_2_way_n"]
    assert_rows_equal(pivoted_df, [("a", 1, 1), ("b", 0, 0)])
    assert_rows_equal(
        reshape.pivot(orders, ["shop"], "state", ["On hold"], aggregate=avg),
        [("a", 0.5), ("b", 0.0)],
    )
    threshold_df = reshape.pivot(
        orders,
        [],
        "n",
        [3, 9],
        compare=operator.ge,
        then=col("n"),
        otherwise=None,
        slug=False,
    )
    assert threshold_df.first().asDict() == {"3": 8, "9": None}


def test_unpivot_keeps_nulls_and_casts(spark):
    wide_df = create_df(
        spark, "id int, flag boolean, note string, secret int", [(1, True, None, 0)]
    )
    assert_rows_equal(
        reshape.unpivot(wide_df, ["id"], remove=["SECRET"]),
        [(1, "flag", "true"), (1, "note", None)],
    )


def test_column_selection_and_cleaning(spark, orders):
    assert reshape.select_except(orders, ["STATE"], "x_", "_y").columns == [
        "x_shop_y",
        "x_n_y",
    ]
    assert_rows_equal(
        reshape.group_by_first_columns(orders, 1, F.sum("n")), [("a", 5), ("b", 5)]
    )
    df = create_df(spark, "a string, b string, c string, n int", [("", " ", "", 0)])
    assert_rows_equal(reshape.empty_to_null(df), [(None, " ", None, 0)])
    assert_rows_equal(reshape.empty_to_null(df, ["c", "n"]), [("", " ", None, 0)])
    assert_rows_equal(
        reshape.conform_to_schema(df, StructType.fromDDL("n string, a int")),
        [("0", None)],
    )


def test_union_aligns_by_name_and_keeps_the_first_type(spark):
    tables = {
        "old": create_df(spark, "id int, note string", [(1, "x"), (-1, "y")]),
        "new": create_df(spark, "extra boolean, ID bigint", [(True, 2)]),
    }
    union_df = reshape.union_tables(tables, where="id > 0")
    assert union_df.dtypes == [
        ("source_relation", "string"),
        ("id", "int"),
        ("note", "string"),
        ("extra", "boolean"),
    ]
    assert_rows_equal(union_df, [("old", 1, "x", None), ("new", 2, None, True)])
    ids_df = reshape.union_tables(
        tables, {"id": "string"}, include=["Id"], source_column=None
    )
    assert_rows_equal(ids_df, zip(["1", "-1", "2"]))
    assert reshape.union_tables(tables, exclude=["NOTE"]).columns == [
        "source_relation",
        "id",
        "extra",
    ]
    with pytest.raises(ValueError):
        reshape.union_tables(tables, include=["id"], exclude=["note"])


def test_number_series_and_date_spine(spark):
    assert_rows_equal(series.number_series(spark, 3), zip([1, 2, 3]))
    with pytest.raises(ValueError):
        series.number_series(spark, 0)
    days_df = series.date_spine(spark, "day", date(2024, 1, 1), date(2024, 1, 4))
    assert days_df.columns == ["date_day"]
    assert_rows_equal(days_df, [(date(2024, 1, day),) for day in (1, 2, 3)])
    months_df = series.date_spine(spark, "month", date(2024, 1, 31), date(2024, 3, 1))
    assert_rows_equal(months_df, zip([date(2024, 1, 31), date(2024, 2, 29)]))
    hours_df = series.date_spine(
        spark, "hour", parse_ts("2024-03-10 01:59"), parse_ts("2024-03-10 03:00")
    )
    assert_rows_equal(
        hours_df, zip([parse_ts("2024-03-10 01:59"), parse_ts("2024-03-10 02:59")])
    )
    assert series.date_spine(
        spark, "week", date(2024, 1, 8), date(2024, 1, 1)
    ).isEmpty()


def test_histogram_buckets_include_lower_bound(spark):
    values = [-0.01, *map(float, range(0, 4901, 100)), math.inf, math.nan, None]
    counts_df = series.histogram(
        create_df(spark, "x double", zip(values)), "x", 0, 4900, 49
    )
    assert_rows_equal(counts_df, [*((bucket, 1) for bucket in range(50)), (50, 2)])


def test_column_values_and_single_value(orders):
    assert profile.column_values(orders, "state") == ["2-way", "On hold", None]
    assert profile.column_values(orders, "shop", limit=1, score=F.max("n")) == ["b"]
    assert profile.column_values(orders, "shop", where="n > 9", default=["none"]) == [
        "none"
    ]
    assert profile.single_value(orders.agg(F.sum("n"))) == 10
    assert profile.single_value(orders.where("false"), default="none") == "none"


def test_column_values_raises_above_cardinality_limit(spark):
    with pytest.raises(ValueError, match="more than"):
        profile.column_values(spark.range(profile.MAX_LISTED_VALUES + 1), "id")


def test_high_water_mark_is_null_when_all_timestamps_are_null(spark):
    null_time_df = create_df(spark, "time timestamp_ntz", [(None,)])
    assert_rows_equal(
        profile.high_water_mark(null_time_df, "time"),
        [(None, parse_ts("1900-01-01"), 0, 1)],
    )


def test_recency(spark):
    rows = [
        ("edge", parse_ts("2024-01-09 12:00")),
        ("old", parse_ts("2024-01-09 11:59:59")),
        ("undated", None),
    ]
    df = create_df(spark, "shop string, time timestamp_ntz", rows)
    now = parse_ts("2024-01-10 12:00")
    assert_rows_equal(
        checks.recency(df, "time", now, 1, "day", ["shop"]).select("shop"), [("old",)]
    )
    assert checks.recency(
        df, "time", now, 1, "day", ["shop"], whole_days=True
    ).isEmpty()
    assert checks.recency(df.where("false"), "time", now, 1, "day").isEmpty()


def test_table_comparisons_count_duplicates_and_nulls(spark):
    left = create_df(spark, "k int", zip([1, 1, 2, None]))
    right = create_df(spark, "k int", zip([1, 2, 3, None]))
    assert checks.equal_rowcount(left, right).isEmpty()
    assert_rows_equal(checks.fewer_rows_than(left, right), [(4, 4)])
    assert_rows_equal(
        checks.fewer_rows_than(left, right, ["k"]), [(1, 2, 1), (2, 1, 1), (None, 1, 1)]
    )
    assert_rows_equal(checks.equality(left, right), [(1, 2, 1), (3, 0, 1)])
    assert_rows_equal(
        checks.cardinality_equality(left, "k", right.toDF("other"), "other"),
        [(1, 2, 1), (3, 0, 1)],
    )
    assert_rows_equal(
        checks.relationships_where(left, "k", right, "k", parent_where="k > 1"),
        [(1,), (1,)],
    )
    assert_rows_equal(
        checks.unique_combination(left.union(left.where("k IS NULL")), ["k"]),
        [(1, 2), (None, 2)],
    )


def test_group_level_checks(orders):
    assert_rows_equal(
        checks.at_least_one(orders, "state", ["shop"]).select("shop"), [("b",)]
    )
    assert_rows_equal(
        checks.not_constant(orders, "n", ["shop"]).select("shop"), [("b",)]
    )
    assert checks.not_null_proportion(orders, "state", 2 / 3).isEmpty()
    assert_rows_equal(
        checks.not_null_proportion(orders, "state", 0, 0.5, ["shop"]),
        [("a", 2, 2, 1.0)],
    )


def test_row_level_checks_ignore_nulls(spark):
    df = create_df(
        spark, "n int, text string", [(1, ""), (2, "  "), (3, "\t"), (None, None)]
    )

    def collect_failures(result_df):
        return sorted(row.n for row in result_df.collect())

    assert collect_failures(
        checks.expression_is_true(df, "n > 2", where="text != ''")
    ) == [2]
    assert collect_failures(checks.not_empty_string(df, "text")) == [1, 2]
    assert collect_failures(checks.not_empty_string(df, "text", trim=False)) == [1]
    assert collect_failures(checks.not_accepted_values(df, "n", [3, 4])) == [3]
    assert collect_failures(checks.accepted_range(df, "n", 1, 3)) == []
    assert collect_failures(checks.accepted_range(df, "n", 1, 3, inclusive=False)) == [
        1,
        3,
    ]
    assert collect_failures(checks.accepted_range(df, "n", high=length("text"))) == [
        1,
        3,
    ]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {4: "overlap", 9: "not_positive"}),
        ({"zero_length": True}, {4: "overlap"}),
        (
            {"gaps": "not_allowed"},
            {1: "gap", 4: "overlap", 5: "gap", 9: "not_positive"},
        ),
        ({"gaps": "required"}, {0: "no_gap", 4: "overlap", 9: "not_positive"}),
    ],
)
def test_mutually_exclusive_ranges(spark, options, expected):
    ranges_df = create_df(
        spark, "low int, high int", [(0, 1), (1, 2), (4, 6), (5, 7), (9, 9), (None, 3)]
    )
    violations_df = checks.mutually_exclusive_ranges(
        ranges_df, "low", "high", **options
    ).select("low", "problem")
    assert dict(violations_df.collect()) == expected | {None: "missing_bound"}


def test_sequential_numbers_and_timestamps(spark):
    numbers_df = create_df(
        spark,
        "shop string, n int",
        [("a", 2), ("a", 4), ("a", 4), ("a", 8), ("b", 1), ("b", None)],
    )
    assert_rows_equal(
        checks.sequential_values(numbers_df, "n", step=2, by=["shop"]),
        [("a", 4, 4), ("a", 8, 4)],
    )
    hours_df = create_df(
        spark,
        "time timestamp_ntz",
        [(parse_ts(f"2024-03-10 0{hour}:00"),) for hour in (1, 2, 3, 5)],
    )
    gaps_df = checks.sequential_values(hours_df, "time", unit="hour")
    assert_rows_equal(
        gaps_df, [(parse_ts("2024-03-10 05:00"), parse_ts("2024-03-10 03:00"))]
    )
