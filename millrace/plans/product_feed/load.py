"""Load product versions from CSV files with a header row into the source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, when

from millrace.functions.numbers import parse_decimal, parse_integer
from millrace.functions.timestamps import PLAIN_OR_ISO_TIME, parse_time
from millrace.operators.csv_records import CSV_FIELDS_COLUMN, with_csv_fields
from millrace.schemas import PRODUCT_VERSION
from millrace.sources.lines import LINE_COLUMNS, LineSource
from millrace.sources.quarantine import (
    REASON_COLUMN,
    REJECTED_LINE_COLUMNS,
    Tally,
    route_records,
)
from millrace.sources.tables import Target

# The CSV fields in file order, and the maximum length of the table's text columns.
CSV_FIELDS = ("id", "last_update", "name", "category", "price")
MAX_TEXT_LENGTH = 50


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into typed columns, with a rejection ``reason`` if it violates the table schema."""
    raw_fields = col(CSV_FIELDS_COLUMN)
    typed_cols = {
        "id": parse_integer(raw_fields["id"]),
        "name": _null_if_too_long(raw_fields["name"]),
        "category": _null_if_too_long(raw_fields["category"]),
        "price": parse_decimal(raw_fields["price"], PRODUCT_VERSION["price"].dataType),
        "last_update": parse_time(raw_fields["last_update"], PLAIN_OR_ISO_TIME),
    }
    reason = when(raw_fields.isNull(), "not_five_fields")
    for name in typed_cols:
        reason = reason.when(raw_fields[name].isNotNull() & isnull(name), f"bad_{name}")
    parsed_df = with_csv_fields(lines.where("line_text != ''"), "line_text", CSV_FIELDS)
    return parsed_df.withColumns(typed_cols).select(
        *LINE_COLUMNS, *typed_cols, reason.alias(REASON_COLUMN)
    )


def load_csv(source: LineSource, table: Target, quarantine: Target) -> Tally:
    """Overwrite the table with the valid CSV rows and the quarantine with the rejected lines."""
    table.create(PRODUCT_VERSION)
    return route_records(
        validate_lines(source.read(skip_header=True)),
        accept=lambda valid_df: table.replace(valid_df.select(*PRODUCT_VERSION.names)),
        reject=lambda rejected_df: quarantine.replace(
            rejected_df.select(*REJECTED_LINE_COLUMNS)
        ),
        evidence=REJECTED_LINE_COLUMNS,
    )


def _null_if_too_long(text: Column) -> Column:
    return when(length(text) <= MAX_TEXT_LENGTH, text)
