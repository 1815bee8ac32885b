from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct

from millrace.functions import framing, numbers, text, timestamps, urls
from millrace.functions.geo import great_circle_distance
from tests.support import parse_ts, evaluate_expression


def assert_expression_results(spark, input_type, expression, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, f"x {input_type}", [(case,) for case in cases], expression
                ),
            )
        )
        == cases
    )


def test_parse_time_requires_exact_format_and_valid_timestamp(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
        None,
    ]
    malformed = [
        "2024-1-1 10:00:00",
        "2024-01-01",
        "2024-01-01T10:00:00",
        f" {valid[0]}",
        f"{valid[0]}\n",
    ]
    assert_expression_results(
        spark,
        "string",
        timestamps.parse_time("x"),
        {t: parse_ts(t) for t in valid} | dict.fromkeys(invalid + malformed),
    )


def test_parse_date_accepts_three_formats(spark):
    valid = dict.fromkeys(
        ["2024-05-06", "2024/05/06", "2024-05-06T23:59:59"], date(2024, 5, 6)
    )
    invalid = [
        "2024/05-06",
        "2024/05/06T10:00:00",
        "2024-05-06T25:00:00",
        "2024-02-30",
        "20240506",
        "",
    ]
    assert_expression_results(
        spark, "string", timestamps.parse_date("x"), valid | dict.fromkeys(invalid)
    )


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_time = parse_ts("2024-03-10 02:30:15.250")
    expression = struct(
        timestamps.format_time("x"),
        timestamps.hour_start("x"),
        timestamps.shift_time("x", -45, "minute"),
        timestamps.epoch_micros("x"),
    )
    expected = (
        "2024-03-10 02:30:15",
        parse_ts("2024-03-10 02:00"),
        parse_ts("2024-03-10 01:45:15.250"),
        1_710_037_815_250_000,
    )
    assert_expression_results(
        spark, "timestamp_ntz", expression, {dst_gap_time: expected}
    )


def test_calendar_fields_are_null_for_null_timestamp(spark):
    fields = struct(*timestamps.calendar_fields("x").values())
    assert_expression_results(
        spark,
        "timestamp_ntz",
        fields,
        {
            parse_ts("2023-12-31 23:00"): (2023, 12, "December", "Sunday"),
            None: (None,) * 4,
        },
    )


def test_in_period_includes_start_and_excludes_end(spark):
    cases = {
        parse_ts("2023-12-01"): True,
        parse_ts("2023-12-31 23:59:59.999999"): True,
        parse_ts("2024-01-01"): False,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        timestamps.in_period("x", 2023, 12),
        cases | {parse_ts("2023-11-30"): False},
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        timestamps.in_period("x", 2023),
        cases | {parse_ts("2023-01-01"): True},
    )


def test_calendar_position_maps_month_and_weekday_names_to_ordinals(spark):
    assert_expression_results(
        spark,
        "string",
        timestamps.calendar_position("x"),
        {"April": 4, "December": 12, "april": None},
    )
    assert_expression_results(
        spark,
        "string",
        timestamps.calendar_position("x", timestamps.WEEKDAY_NAMES),
        {"Monday": 1, "Sunday": 7},
    )


def test_parse_truncated_integer_drops_fractional_part(spark):
    valid = {
        "12.7": 12,
        "-2.5": -2,
        " 8 ": 8,
        "+5": 5,
        "-.9": 0,
        "0." + "9" * 20: 0,
        "2147483647.9": 2**31 - 1,
    }
    invalid = dict.fromkeys(["2147483648", "1e3", "4,5", "many", "", ".", "\t8", "٣"])
    assert_expression_results(
        spark, "string", numbers.parse_truncated_integer("x"), valid | invalid
    )


def test_parse_float_accepts_only_decimal_and_scientific_notation(spark):
    cases = {" 1.5 ": 1.5, "1e3": 1000.0} | dict.fromkeys(
        ["NaN", "Infinity", "1f", "0x1p3"]
    )
    assert_expression_results(spark, "string", numbers.parse_float("x"), cases)


def test_parse_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "999.994": Decimal("999.99"),
        "999.995": None,
    }
    assert_expression_results(
        spark,
        "string",
        numbers.parse_decimal("x", "decimal(5,2)"),
        cases | {"0." + "3" * 60: Decimal("0.33")},
    )


def test_safe_arithmetic(spark):
    expression = struct(
        numbers.safe_add("a", "b"),
        numbers.safe_subtract("a", "b", "b"),
        numbers.safe_divide("a", "b"),
    )
    actual = evaluate_expression(
        spark, "a int, b int", [(7, 2), (7, 0), (None, 2), (None, None)], expression
    )
    assert actual == [(9, 3, 3.5), (7, 7, None), (2, -4, None), (0, 0, None)]


def test_half_even_division_is_exact(spark):
    pairs = [(total, count) for total in range(-15, 16) for count in (1, 2, 3, 4)]
    pairs += [(5 * 10**17 + offset, 2 * 10**17) for offset in (-1, 0, 1)] + [
        (3 * 10**30 + 1, 2 * 10**12)
    ]
    rows = [(Decimal(total), count) for total, count in [*pairs, (1, 0)]]
    actual = evaluate_expression(
        spark,
        "total decimal(38,0), n bigint",
        rows,
        numbers.divide_half_even("total", "n"),
    )
    assert actual == [*(round(Fraction(total, count)) for total, count in pairs), None]


def test_state_code_extracts_second_field(spark):
    assert_expression_results(
        spark,
        "string",
        text.state_code("x"),
        {"A, ST": "ST", "A,  st ,US": "st", "A,": "", "A": None, None: None},
    )


def test_trend_labels_are_correctly_rounded(spark):
    positive_cases = {step / 200: f"↑ {step / 200:.2f}%" for step in range(1, 400)} | {
        1234.5: "↑ 1234.50%"
    }
    assert_expression_results(
        spark,
        "double",
        text.trend_label("x"),
        positive_cases | {-0.125: "↓ 0.12%", 0.0: "-", None: "-"},
    )
    assert_expression_results(
        spark, "double", text.trend_label("x", scale=100), {0.25: "↑ 25.00%"}
    )
    assert_expression_results(
        spark,
        "double",
        text.trend_color("x"),
        {1e-9: "green", -1.0: "red", 0.0: "white", None: "white"},
    )


def test_surrogate_keys_are_unique_for_distinct_inputs(spark):
    values = [None, "", "-", "0:", "1:a", "a", "ab", "b", "a1:b"]
    pairs = [(a, b) for a in values for b in values]
    keys = evaluate_expression(
        spark, "a string, b string", pairs, text.surrogate_key("a", "b")
    )
    assert len(set(keys)) == len(pairs) and {len(key) for key in keys} == {64}
    nulls_as_empty_keys = evaluate_expression(
        spark,
        "a string",
        [(None,), ("",)],
        text.surrogate_key("a", nulls_as_empty=True),
    )
    assert len(set(nulls_as_empty_keys)) == 1


def test_url_parts_are_extracted_by_plain_string_matching(spark):
    expression = struct(
        urls.url_host("x"), urls.url_path("x"), urls.url_parameter("x", "id")
    )
    cases = {
        "https://Shop.example:8080/a/b#top?id=1&x=2": (
            "Shop.example:8080",
            "a/b#top",
            "1",
        ),
        "shop.example": ("shop.example", "shop.example", None),
        "http://shop.example?uid=7id=8": ("shop.example", "", "7"),
        "android-app://example.app/open?id=": (
            "example.app",
            "/example.app/open",
            None,
        ),
        None: (None, None, None),
    }
    assert_expression_results(spark, "string", expression, cases)


def test_great_circle_distance(spark):
    coordinates = [
        (0, 0, 0, 0),
        (0, 179, 0, -179),
        (12.3, 4, -12.3, -176),
        (None, 0, 0, 0),
        (math.nan, 0, 0, 0),
    ]
    actual = evaluate_expression(
        spark,
        "a double, b double, c double, d double",
        coordinates,
        great_circle_distance(*"abcd", unit="km"),
    )
    assert actual == [
        0,
        pytest.approx(6371 * math.radians(2)),
        pytest.approx(6371 * math.pi),
        None,
        None,
    ]
    with pytest.raises(ValueError):
        great_circle_distance(*"abcd", unit="leagues")


def test_encodes_and_decodes_schema_id_headers(spark):
    assert_expression_results(
        spark,
        "string",
        framing.framed("x", 258),
        {"é": b"\x00\x00\x00\x01\x02\xc3\xa9"},
    )
    expression = struct(framing.frame_schema_id("x"), framing.frame_body("x"))
    valid_frames = {
        b"\x00\xff\xff\xff\xff{}": (2**32 - 1, b"{}"),
        b"\x00\x00\x00\x00\x07": (7, b""),
    }
    assert_expression_results(
        spark,
        "binary",
        expression,
        valid_frames
        | dict.fromkeys([b"\x00\x00\x00\x07", b"\x01\x00\x00\x00\x07"], (None, None)),
    )
