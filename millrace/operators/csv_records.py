"""Strict CSV parsing, with one record per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    substr,
    when,
)

from millrace.functions import ColumnOrName, evaluate_once
from millrace.functions.text import utf8_text

# The column that holds a line's parsed fields, as a struct of strings.
CSV_FIELDS_COLUMN = "csv_fields"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def with_csv_fields(
    df: DataFrame, text_col: ColumnOrName, field_names: Sequence[str]
) -> DataFrame:
    """Parse each line into ``csv_fields``, which is null for invalid UTF-8, malformed quoting or a wrong field count.

    Quotes inside quoted fields are escaped by doubling, backslashes are literal, whitespace is preserved, and empty
    fields become null. ``from_csv`` is avoided because it repairs malformed quoting instead of reporting it.
    """
    line = utf8_text(text_col)
    is_valid = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(field_names) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_FIELD_PATTERN}),")
    )
    fields = [
        _unquote_field(get("_written", index)).alias(name)
        for index, name in enumerate(field_names)
    ]
    split_df = df.withColumn("_written", when(is_valid, raw_fields))
    return split_df.select(
        *df.columns,
        evaluate_once(
            when(isnotnull("_written"), struct(*fields)).alias(CSV_FIELDS_COLUMN)
        ),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
