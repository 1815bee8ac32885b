"""Strict JSON parsing: one object per line or payload, case-sensitive keys, and duplicate keys use the last value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from millrace.functions import ColumnOrName, evaluate_once
from millrace.functions.json_values import as_type, json_type_of, mark_values
from millrace.functions.text import utf8_text

# The column that holds a parsed object as arrays of field names and marked values (see `mark_values`). Both arrays
# are in reverse field order, so a lookup finds the last occurrence of a duplicate key.
JSON_OBJECT_COLUMN = "json_object"
_NAMES_COLUMN = f"{JSON_OBJECT_COLUMN}.names"
_VALUES_COLUMN = f"{JSON_OBJECT_COLUMN}.marked_values"

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
}
_SCHEMA_KEYWORDS = {"type", "properties", "required", "additionalProperties"}
_ANNOTATIONS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
}


def with_json_object(df: DataFrame, text_col: ColumnOrName) -> DataFrame:
    """Add ``json_object``, which is null unless the text or bytes are exactly one JSON object in valid UTF-8."""
    # Spark stops parsing after the first value. Wrapping it in an array with a sentinel rejects any trailing content.
    # The input can't spoof the sentinel, because `mark_values` prefixes all of its string values with a colon.
    wrapped = concat(lit("["), mark_values(utf8_text(text_col)), lit(',{"":"end"}]'))
    parsed_df = df.withColumn(
        "_parsed", from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    )
    json_object = expr(
        """IF(size(_parsed) = 2 AND _parsed[0] IS NOT NULL AND _parsed[1][''] = 'end',
              struct(reverse(map_keys(_parsed[0])) AS names, reverse(map_values(_parsed[0])) AS marked_values),
              NULL)"""
    )
    return parsed_df.select(
        *df.columns, evaluate_once(json_object.alias(JSON_OBJECT_COLUMN))
    )


def json_value(field_name: str | Column) -> Column:
    """Return a field's marked value, or null if it is missing or JSON null."""
    return get(
        _VALUES_COLUMN, array_position(_NAMES_COLUMN, field_name).cast("int") - 1
    )


def field_count() -> Column:
    """Count the distinct top-level field names."""
    return size(array_distinct(_NAMES_COLUMN))


def json_fields(schema: StructType) -> list[Column]:
    """Extract the schema's fields as typed columns. Missing or mistyped fields are null, and extras are ignored."""
    return [
        as_type(json_value(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def first_mistyped_field(schema: StructType) -> Column:
    """Return the name of the first schema field with a type mismatch, or null if there is none."""
    mismatches = []
    for field in schema:
        if not isinstance(field.dataType, StringType):
            value = json_value(field.name)
            mismatches.append(
                when(
                    value.isNotNull() & as_type(value, field.dataType).isNull(),
                    field.name,
                )
            )
    return coalesce(*mismatches, lit(None).cast("string"))


def validate_json_schema(df: DataFrame, json_schema: Mapping[str, Any]) -> DataFrame:
    """Validate ``json_object`` against a flat JSON Schema, adding ``verdict`` and ``bad_field``.

    ``verdict`` is the first match among ``not_object``, ``extra_field``, ``wrong_type``, ``missing_field`` and
    ``valid``. ``bad_field`` is the first field, in code point order, that caused that verdict.
    """
    properties = json_schema.get("properties", {})
    keywords = (set(json_schema) - _SCHEMA_KEYWORDS).union(
        *(set(rules) - {"type"} for rules in properties.values())
    )
    if unsupported := keywords - _ANNOTATIONS:
        raise ValueError(
            f"These JSON Schema keywords aren't checked: {sorted(unsupported)}"
        )

    names = col(_NAMES_COLUMN)
    null_string = lit(None).cast("string")
    forbid_extra = json_schema.get("additionalProperties", True) is False
    mismatches = [
        when(
            array_contains(names, name) & ~_has_type(json_value(name), rules["type"]),
            name,
        )
        for name, rules in sorted(properties.items())
        if "type" in rules
    ]
    violations = {
        "extra_field": (
            array_min(array_except(names, _string_array(properties)))
            if forbid_extra
            else null_string
        ),
        "wrong_type": coalesce(*mismatches, null_string),
        "missing_field": array_min(
            array_except(_string_array(json_schema.get("required", [])), names)
        ),
    }
    verdict = when(isnull(JSON_OBJECT_COLUMN), "not_object")
    for violation in violations:
        verdict = verdict.when(isnotnull(violation), violation)
    result_cols = {
        "verdict": verdict.otherwise("valid"),
        "bad_field": coalesce(*violations),
    }
    return df.withColumns(violations).withColumns(result_cols).drop(*violations)


def infer_fields(df: DataFrame, *by: str) -> DataFrame:
    """Infer the type of each top-level ``json_object`` field, and count the lines where it is present or null.

    No sampling is used, since a single line can change a type. Mixed-type and all-null fields are inferred as strings.
    """
    value = col("value")
    type_counts_df = (
        df.withColumn("field_name", explode(array_distinct(_NAMES_COLUMN)))
        .select(*by, "field_name", json_value(col("field_name")).alias("value"))
        .groupBy(
            *by,
            "field_name",
            when(value.isNotNull(), json_type_of(value)).alias("kind"),
        )
        .agg(
            count("*").alias("lines"),
            count(as_type(value, LongType())).alias("integers"),
        )
    )
    inferred_type = (
        when(count("kind") != 1, "string")
        .when(bool_or(col("integers") == col("lines")), "bigint")
        .otherwise(F.max("kind"))
    )
    return type_counts_df.groupBy(*by, "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("lines").alias("present_lines"),
        F.sum(when(isnull("kind"), col("lines")).otherwise(0)).alias("null_lines"),
    )


def _has_type(value: Column, allowed_types: str | list[str]) -> Column:
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    is_allowed = json_type_of(value).isin(allowed_types)
    return (
        is_allowed | (as_type(value, DoubleType()) % 1).eqNullSafe(0)
        if "integer" in allowed_types
        else is_allowed
    )


def _string_array(values: Iterable[str]) -> Column:
    return array(*map(lit, values)).cast("array<string>")
