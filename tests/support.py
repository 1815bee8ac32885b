"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import create_small_dataframe

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

parse_ts = datetime.fromisoformat


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, allowing mixed types and nulls. Floats sort by six significant digits only."""

    def to_sort_key(value: object) -> str:
        return f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)

    return sorted(
        map(tuple, rows), key=lambda row: [to_sort_key(value) for value in row]
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual_rows = sort_rows(df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row}, among {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} too many, {expected_rows[len(actual_rows):][:3]} missing"


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with database(data_dir) as connection:
        expected = connection.sql(sql)
        actual_columns = [
            (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_columns = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_columns == expected_columns
        ), f"{actual_columns} != {expected_columns}"
        assert_rows_equal(df, expected.fetchall())


def evaluate_expression(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], expression: Column
) -> list:
    """Evaluate the expression on each row and return the values in input order."""
    return [
        row[0]
        for row in create_df(spark, schema, rows)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


def write_landing_file(
    landing_dir: Path, file_name: str, lines: Iterable[str | dict]
) -> None:
    """Write a file to a landing directory, serializing dictionaries as JSON lines."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ]
    (landing_dir / file_name).write_text(
        "\n".join(serialized_lines) + "\n", encoding="utf-8"
    )


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch, so the batch is replayed."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. If the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
