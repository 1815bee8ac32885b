"""Test JSON, CSV, Avro and envelope handling against Python reference parsers. All malformed input is synthetic."""

from __future__ import annotations

import csv
import json
import math
import random
import struct

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from millrace.operators import messages
from millrace.operators.avro_records import (
    RECORD_COLUMN,
    spark_schema,
    to_avro_record,
    with_avro_record,
)
from millrace.operators.csv_records import CSV_FIELDS_COLUMN, with_csv_fields
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    field_count,
    infer_fields,
    json_fields,
    with_json_object,
    validate_json_schema,
)
from millrace.schemas import BOOKINGS, ENVELOPE, SALES
from tests.avro_bytes import encode_record
from tests.support import (
    assert_rows_equal,
    parse_ts,
    evaluate_expression,
    create_df,
    get_physical_plan,
)

few_examples = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
tricky_text = st.text(st.sampled_from('ab:"\\,{}[] 1-\n\té🌿'), max_size=6)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | tricky_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(tricky_text, children, max_size=3),
    max_leaves=5,
)


def parse_json_lines(spark, lines):
    return with_json_object(
        create_df(spark, "line string", [(line,) for line in lines]).coalesce(1), "line"
    )


def fields(spark, lines, schema):
    return (
        parse_json_lines(spark, lines)
        .select(*json_fields(StructType.fromDDL(schema)))
        .collect()
    )


def is_single_json_object(line):
    try:
        return isinstance(json.loads(line, parse_constant=int), dict)
    except ValueError:
        return False


def test_accepts_only_a_single_strict_json_object(spark):
    valid = ["{}", ' {"a": 1}\t', '{"a": {"b": [1, ":2", {"c": null}]}}']
    invalid = [
        "",
        "null",
        "42",
        "[{}]",
        "{} {}",
        "{},{}",
        '{"a":1} junk',
        '{},{"":"end"}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": 1,}',
        "{1: 2}",
        '{"a": "\t"}',
        '{"a":"\\q,"b":"c"}',
        '{"a":\f1}',
        None,
    ]
    parsed_df = (
        parse_json_lines(spark, valid + invalid)
        .where(isnotnull(JSON_OBJECT_COLUMN))
        .select("line")
    )
    assert_rows_equal(parsed_df, [(line,) for line in valid])


def test_fuzzed_json_validity_matches_python_parser(spark):
    rng = random.Random(1)
    original = r'{"id": "a\"b:", "n": -12.5e3, "k": [1, "x", {"y": 0}], "t": true}'
    lines = []
    for _ in range(5000):
        chars = list(original)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *'":,{}[]\\ 0-e.']
            )
        lines.append("".join(chars))
    result_df = parse_json_lines(spark, lines).select(
        "line", isnotnull(JSON_OBJECT_COLUMN)
    )
    assert_rows_equal(
        result_df, [(line, is_single_json_object(line)) for line in lines]
    )


@few_examples
@given(st.lists(json_values, min_size=30, max_size=30), st.booleans())
def test_string_field_unquotes_strings_and_keeps_other_values_as_json(
    spark, values, ensure_ascii
):
    lines = [json.dumps({"x": value}, ensure_ascii=ensure_ascii) for value in values]
    for value, (actual,) in zip(values, fields(spark, lines, "x string"), strict=True):
        assert (
            actual if value is None or isinstance(value, str) else json.loads(actual)
        ) == value


def test_preserves_number_formatting(spark):
    literals = ["12.50", "1E3", "-0", "12345678.9", "1" * 50, '{"b":1.10,"a":[2,"x"]}']
    literals += ["[1.50,1e3,12345678901234567890.123]", "[1e999]", f"[{'9' * 1200}]"]
    literals += ['[["1.0",1.0],":a",{":k":"2"},"]"]']
    assert fields(spark, [f'{{"x": {number}}}' for number in literals], "x string") == [
        (text,) for text in literals
    ]


def test_typed_fields_are_null_on_type_mismatch(spark):
    lines = [
        f'{{"n": {v}, "f": {v}, "b": {v}}}'
        for v in ("7", "7.0", '"7"', "true", '"true"', "2147483648")
    ]
    assert fields(spark, lines, "n int, f float, b boolean") == [
        (7, 7.0, None),
        (None, 7.0, None),
        (None, None, None),
        (None, None, True),
        (None, None, None),
        (None, 2147483648.0, None),
    ]


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    lines = ['{"a": 1, "A": 2, "\\u0061": 3}', '{"a": 1, "a": null}', '{"A": 1}']
    assert fields(spark, lines, "a int") == [(3,), (None,), (None,)]
    assert parse_json_lines(spark, lines).select(field_count()).collect() == [
        (2,),
        (1,),
        (1,),
    ]


def test_very_long_lines_are_not_truncated(spark):
    text = 'x"\\' * 200_000
    line = json.dumps(
        {"list": [{"k": "v"}, "s", 1] * 50_000, "flat": ["s"] * 200_000, "text": text}
    )
    assert fields(spark, [line], "text string") == [(text,)]


def test_excessive_nesting_and_invalid_utf8_parse_to_null(spark):
    payloads = [b'{"a":' * 100_000 + b"1" + b"}" * 100_000, b'{"a": "\xff"}']
    assert_rows_equal(
        with_json_object(create_df(spark, "data binary", zip(payloads)), "data").select(
            JSON_OBJECT_COLUMN
        ),
        [(None,)] * 2,
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark):
    payloads_df = spark.range(1).selectExpr("binary(string(id)) AS payload")
    assert (
        get_physical_plan(
            messages.decode_json_messages(payloads_df, SALES.schema).dropna()
        ).count("from_json")
        == 1
    )


def test_schema_validation_reports_first_invalid_field(spark):
    properties = {
        "id": {"type": "string"},
        "n": {"type": "integer"},
        "note": {"type": ["string", "null"]},
    }
    schema = {
        "type": "object",
        "properties": properties,
        "required": ["id"],
        "additionalProperties": False,
    }
    cases = {
        '{"id": "1", "n": 2.0, "note": null}': ("valid", None),
        '{"id": 1, "z": 0, "Z": 0}': ("extra_field", "Z"),
        '{"n": "2", "id": null}': ("wrong_type", "id"),
        '{"id": "1", "n": 2.5}': ("wrong_type", "n"),
        "{}": ("missing_field", "id"),
        "[]": ("not_object", None),
    }
    validated_df = validate_json_schema(parse_json_lines(spark, cases), schema).select(
        "verdict", "bad_field"
    )
    assert validated_df.collect() == list(cases.values())
    with pytest.raises(ValueError, match="minimum"):
        validate_json_schema(
            parse_json_lines(spark, cases), {"properties": {"n": {"minimum": 0}}}
        )


def test_one_line_can_change_an_inferred_type(spark):
    lines = [
        '{"i": 1, "big": 1, "mixed": 1, "none": null, "b": true, "o": {}, "l": []}',
        '{"i": "x", "i": null, "big": 9223372036854775808, "mixed": "1"}',
        "not JSON",
    ]
    expected = [
        ("i", "bigint", 2, 1),
        ("big", "number", 2, 0),
        ("mixed", "string", 2, 0),
        ("none", "string", 1, 1),
    ]
    expected += [("b", "boolean", 1, 0), ("o", "object", 1, 0), ("l", "array", 1, 0)]
    assert_rows_equal(infer_fields(parse_json_lines(spark, lines)), expected)


def test_csv_lines_require_valid_quoting_and_field_count(spark):
    valid = ["a,b,c", ",,", '"x, ""y""", b ,c\\', '"","""",é']
    invalid = ["a,b", "a,b,c,d", '"a,b,c', 'a"b,c,d', '"a"b,c,d', ' "a",b,c']
    parsed_df = with_csv_fields(
        create_df(spark, "line string", [(line,) for line in valid + invalid]),
        "line",
        "xyz",
    )
    expected = {
        line: tuple(field or None for field in next(csv.reader([line])))
        for line in valid
    }
    assert dict(
        parsed_df.select("line", CSV_FIELDS_COLUMN).collect()
    ) == expected | dict.fromkeys(invalid)


ALL_TYPES_AVRO_SCHEMA = {
    "fields": [
        {"name": avro_type, "type": avro_type}
        for avro_type in "boolean int long float double string bytes".split()
    ]
}


def generate_avro_rows():
    rng = random.Random(2)
    longs = [
        sign * (2**bits + offset)
        for bits in range(63)
        for offset in (-1, 0)
        for sign in (1, -1)
    ]
    special_floats = [
        0.0,
        -0.0,
        math.inf,
        -math.inf,
        1.0,
        0.5,
        2.0**-126,
        2.0**-149,
        2.0**127,
    ]
    rows = [
        (False, -(2**31), -(2**63), value, value, "", b"") for value in special_floats
    ]
    rows += [
        (True, 2**31 - 1, 2**63 - 1, 1.0, value, "", b"")
        for value in (5e-324, 1.7976931348623157e308, 1 - 2**-53)
    ]
    for value in longs:
        float32, float64 = struct.unpack("<fd", rng.randbytes(12))
        if not math.isnan(float32 + float64):
            rows.append(
                (
                    True,
                    value % 1000,
                    value,
                    float32,
                    float64,
                    "é🌿" * rng.randrange(40),
                    rng.randbytes(3),
                )
            )
    return rows


def test_avro_encoding_and_decoding_match_specification(spark):
    rows = generate_avro_rows()
    expected = [encode_record(ALL_TYPES_AVRO_SCHEMA, row) for row in rows]
    assert (
        evaluate_expression(
            spark,
            spark_schema(ALL_TYPES_AVRO_SCHEMA),
            rows,
            to_avro_record(ALL_TYPES_AVRO_SCHEMA),
        )
        == expected
    )
    decoded_df = with_avro_record(
        create_df(spark, "data binary", zip(expected)).coalesce(1),
        "data",
        ALL_TYPES_AVRO_SCHEMA,
    )
    assert [repr(tuple(row[RECORD_COLUMN])) for row in decoded_df.collect()] == list(
        map(repr, rows)
    )


def test_malformed_avro_payloads_decode_to_null(spark):
    schema = {
        "fields": [
            {"name": "n", "type": "int"},
            {"name": "s", "type": "string"},
            {"name": "f", "type": "float"},
        ]
    }
    valid = encode_record(schema, (300, "héllo", 1.5))
    invalid = [valid[:size] for size in range(len(valid))] + [
        valid + b"\x00",
        None,
        b"\xff" * 30,
    ]
    invalid += [
        b"\x02\x01" + bytes(4),
        b"\x02\x02\xff" + bytes(4),
        b"\x02" + b"\xfe" * 9 + b"\x01" + bytes(4),
    ]
    invalid.append(encode_record(schema, (2**31, "", 0.0)))
    decoded_df = with_avro_record(
        create_df(spark, "data binary", zip([valid, *invalid])).coalesce(1),
        "data",
        schema,
    )
    assert [row[RECORD_COLUMN] for row in decoded_df.collect()] == [
        (300, "héllo", 1.5),
        *[None] * len(invalid),
    ]
    with pytest.raises(ValueError, match="maybe"):
        to_avro_record({"fields": [{"name": "maybe", "type": ["null", "int"]}]})


def test_events_round_trip_through_envelopes_and_json_messages(spark):
    rows = [
        ("B1", " é ", "", parse_ts("2024-03-10 02:30:00"), "null", 'a"b', 2.0**34),
        (None,) * 7,
    ]
    bookings_df = create_df(spark, BOOKINGS.schema, rows)
    assert_rows_equal(
        messages.decode_envelopes(
            messages.encode_envelopes(bookings_df, BOOKINGS), BOOKINGS
        ),
        rows,
    )
    messages_df = messages.encode_json_messages(bookings_df, "booking_id")
    assert_rows_equal(messages_df.select("message_key"), [(b"B1",), (None,)])
    assert_rows_equal(messages.decode_json_messages(messages_df, BOOKINGS.schema), rows)


def test_invalid_envelope_attributes_decode_to_null_without_raising(spark):
    attributes = {
        "transaction_id": [b"T\xff", b"second"],
        "product_id": [],
        "quantity": [b"many"],
        "store_id": [None],
    }
    envelopes_df = create_df(
        spark,
        ENVELOPE,
        [(1, None, None, None, None, attributes), (2, None, None, None, None, None)],
    )
    assert_rows_equal(
        messages.decode_envelopes(envelopes_df, SALES),
        [("T�", *[None] * 5), (None,) * 6],
    )
