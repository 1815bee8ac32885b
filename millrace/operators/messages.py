"""Serialize and deserialize rows as keyed JSON messages or as envelopes that store fields in message attributes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    create_map,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    trim,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millrace.functions import evaluate_once
from millrace.functions.framing import frame_body
from millrace.functions.numbers import (
    parse_decimal,
    parse_float,
    parse_truncated_integer,
)
from millrace.functions.timestamps import format_time, parse_date, parse_time
from millrace.operators.json_records import json_fields, with_json_object
from millrace.schemas import EventSpec

# The envelope attribute that holds the event time, regardless of the source column's name.
TIME_ATTRIBUTE = "event_timestamp"
_PAYLOAD_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}


def encode_json_messages(df: DataFrame, key: str) -> DataFrame:
    """Serialize each row as a JSON payload keyed by the ``key`` column. Timestamps are truncated to whole seconds."""
    return df.select(
        _encode_utf8(F.col(key)).alias("message_key"),
        _encode_utf8(to_json(struct("*"), _PAYLOAD_JSON_OPTIONS)).alias("payload"),
    )


def decode_json_messages(
    messages_df: DataFrame,
    schema: StructType,
    keep: Sequence[str | Column] = (),
    framed: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, then the parsed ``schema`` fields (null unless the payload is one JSON object)."""
    body = frame_body("payload") if framed else F.col("payload")
    return with_json_object(messages_df, body).select(
        *keep, evaluate_once(*json_fields(schema))
    )


def encode_envelopes(
    df: DataFrame, spec: EventSpec, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Encode each event as an envelope with one attribute per field and a payload like ``{name -> value, ...}``."""
    string_cols = {name: F.col(name).cast("string") for name in spec.schema.names} | {
        spec.time: format_time(spec.time)
    }
    template = ", ".join(f"{name.replace('%', '%%')} -> %s" for name in string_cols)
    attributes = [
        (lit(_attribute_name(spec, name)), array(_encode_utf8(col)))
        for name, col in string_cols.items()
    ]
    return df.select(
        *keep,
        _encode_utf8(F.col(spec.key)).alias("message_key"),
        _encode_utf8(format_string(f"{{{template}}}", *string_cols.values())).alias(
            "payload"
        ),
        F.col(spec.time).alias("event_timestamp"),
        create_map(*chain.from_iterable(attributes)).alias("attributes"),
    )


def decode_envelopes(
    envelopes_df: DataFrame, spec: EventSpec, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Decode events from the first value of each envelope attribute. Missing or invalid values become null."""

    def decode_field(field: StructField) -> Column:
        first_value = get(F.col("attributes")[_attribute_name(spec, field.name)], 0)
        return try_cast_string(
            make_valid_utf8(first_value.cast("string")), field.dataType
        ).alias(field.name)

    return envelopes_df.select(*keep, evaluate_once(*map(decode_field, spec.schema)))


def format_envelopes(envelopes_df: DataFrame, topic: str) -> DataFrame:
    """Format envelopes as readable text, with the attributes as ``name=value;name=value``."""
    pairs = "transform(map_entries(attributes), pair -> pair.key || '=' || nvl(string(get(pair.value, 0)), 'null'))"
    return envelopes_df.select(
        lit(topic).alias("topic"),
        F.col("message_key").cast("string"),
        "event_timestamp",
        F.col("payload").cast("string"),
        array_join(expr(pairs), ";").alias("attribute_text"),
    )


def drop_missing_keys(events_df: DataFrame, spec: EventSpec) -> DataFrame:
    """Drop events whose key is null."""
    return events_df.where(isnotnull(spec.key))


def try_cast_string(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null on failure. Integer casts truncate any fractional part."""
    match data_type:
        case IntegralType():
            return parse_truncated_integer(text, data_type)
        case DecimalType():
            return parse_decimal(trim(text), data_type)
        case FractionalType():
            return parse_float(text, data_type)
        case TimestampNTZType():
            return parse_time(text)
        case DateType():
            return parse_date(text)
    return text.try_cast(data_type)


def _attribute_name(spec: EventSpec, field_name: str) -> str:
    return TIME_ATTRIBUTE if field_name == spec.time else field_name


def _encode_utf8(value: Column) -> Column:
    return value.cast("string").cast("binary")
