"""Encode and decode flat Avro records with column expressions, for clusters without Spark's optional Avro package.

Fields may be boolean, int, long, float, double, string or bytes. For unions or nested types, use that package's
``to_avro`` and ``from_avro`` together with :mod:`millrace.functions.framing`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    struct,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.functions import ColumnOrName, column, evaluate_once
from millrace.functions.binary import (
    FLOAT_32,
    FLOAT_64,
    extract_leading_varint,
    to_varint,
    decode_varint,
)
from millrace.functions.text import utf8_text

# Name of the struct column that holds the decoded record.
RECORD_COLUMN = "avro_record"

_SPARK_TYPES = {
    "boolean": schemas.BOOLEAN,
    "int": schemas.INT,
    "long": schemas.BIGINT,
    "float": schemas.FLOAT,
    "double": schemas.DOUBLE,
    "string": schemas.STRING,
    "bytes": schemas.BINARY,
}
_FLOATS = {"float": FLOAT_32, "double": FLOAT_64}


def spark_schema(avro_schema: Mapping[str, Any]) -> StructType:
    return schemas.record(
        **{name: _SPARK_TYPES[avro_type] for name, avro_type in _fields(avro_schema)}
    )


def to_avro_record(avro_schema: Mapping[str, Any]) -> Column:
    """Encode the schema's columns as one binary Avro record; null if any value is null or can't be cast to its field type."""
    return concat(
        *(
            _encode(col(name).try_cast(_SPARK_TYPES[avro_type]), avro_type)
            for name, avro_type in _fields(avro_schema)
        )
    )


def with_avro_record(
    df: DataFrame, data: ColumnOrName, avro_schema: Mapping[str, Any]
) -> DataFrame:
    """Decode ``data`` into an ``avro_record`` column, which is null if the input is invalid, truncated or has trailing bytes."""
    fields = _fields(avro_schema)
    field_cols = [f"_field_{i}" for i in range(len(fields))]
    decoded = df.withColumn("_rest", column(data))
    for field_col, (_, avro_type) in zip(field_cols, fields):
        decoded = _decode_next_field(decoded, field_col, avro_type)
    is_valid = expr(
        " AND ".join(
            [
                "length(_rest) = 0",
                *(f"{field_col} IS NOT NULL" for field_col in field_cols),
            ]
        )
    )
    record = struct(
        *(
            col(field_col).alias(name)
            for field_col, (name, _) in zip(field_cols, fields)
        )
    )
    return decoded.select(
        *df.columns, evaluate_once(when(is_valid, record).alias(RECORD_COLUMN))
    )


def _fields(avro_schema: Mapping[str, Any]) -> list[tuple[str, str]]:
    fields = [(field["name"], field["type"]) for field in avro_schema["fields"]]
    if unsupported := [
        name
        for name, avro_type in fields
        if not isinstance(avro_type, str) or avro_type not in _SPARK_TYPES
    ]:
        raise ValueError(f"These Avro fields aren't of a plain type: {unsupported}")
    return fields


def _encode(value: Column, avro_type: str) -> Column:
    if avro_type in _FLOATS:
        return _FLOATS[avro_type].to_bytes(value)
    if avro_type == "boolean":
        return unhex(F.hex(value.cast("int")))
    if avro_type in ("int", "long"):
        return to_varint(value)
    return concat(to_varint(octet_length(value)), value.cast("binary"))


def _decode_next_field(df: DataFrame, field_col: str, avro_type: str) -> DataFrame:
    """Consume the next value from ``_rest`` and decode it into ``field_col``. ``_rest`` becomes null if it is too short."""
    remaining = col("_rest")
    if avro_type in _FLOATS:
        value = _FLOATS[avro_type].from_bytes(remaining)
        size = lit(_FLOATS[avro_type].size)
    elif avro_type == "boolean":
        value = expr(
            "CASE substr(_rest, 1, 1) WHEN X'00' THEN false WHEN X'01' THEN true END"
        )
        size = lit(1)
    else:
        df = df.withColumn("_varint", extract_leading_varint(remaining))
        df = df.withColumn("_number", decode_varint(col("_varint")))
        number = col("_number")
        size = F.length("_varint")
        if avro_type in ("int", "long"):
            value = number.try_cast(_SPARK_TYPES[avro_type])
        else:
            length = when(number.between(0, F.length(remaining)), number).cast("int")
            content = substr(remaining, size + 1, length)
            value = utf8_text(content) if avro_type == "string" else content
            size += length
    return df.withColumns(
        {
            field_col: value,
            "_rest": when(size <= F.length(remaining), substr(remaining, size + 1)),
        }
    )
