"""Reshaping operators: column selection, pivot, unpivot and union."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import DataType, StringType, StructType

from millrace.functions import ColumnOrName, column


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names not in ``exclude``, matched case-insensitively."""
    excluded_names = _lowercase_names(exclude)
    return [name for name in df.columns if name.lower() not in excluded_names]


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, adding ``prefix`` and ``suffix`` to each name."""
    return df.select(
        *(
            _named(name).alias(f"{prefix}{name}{suffix}")
            for name in columns_except(df, exclude)
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Values that fail the cast become null."""
    return df.select(
        *(
            _named(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (all by default). Whitespace is not trimmed."""
    selected_names = _lowercase_names(df.columns if columns is None else columns)
    string_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name.lower() in selected_names
    ]
    return df.withColumns({name: nullif(_named(name), lit("")) for name in string_cols})


def unpivot(
    df: DataFrame,
    ids: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: DataType | str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``ids`` or ``remove`` in a single scan. Rows with null values are retained."""
    value_cols = columns_except(df, [*ids, *remove])
    value_exprs = [_named(name).cast(cast_to).alias(name) for name in value_cols]
    return df.unpivot(list(ids), value_exprs, field_name, value_name)


def pivot(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    pivot_col: ColumnOrName,
    values: Iterable[Any],
    *extra_aggregates: Column,
    **options: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per value, plus ``extra_aggregates``. See :func:`pivot_columns`."""
    return df.groupBy(*by).agg(
        *pivot_columns(pivot_col, values, **options), *extra_aggregates
    )


def pivot_columns(
    pivot_col: ColumnOrName,
    values: Iterable[Any],
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then: Any = 1,
    otherwise: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug: bool = True,
) -> list[Column]:
    """Build one conditional aggregate per value, using ``then`` for matching rows and ``otherwise`` for the rest.

    Unlike ``GroupedData.pivot``, every row in a group contributes to every cell, so by default a cell with no matches
    is 0 and a mean is a proportion. For distinct values, pass an aggregate such as ``count_distinct``.
    """
    return [
        aggregate(
            when(compare(column(pivot_col), value), then).otherwise(otherwise)
        ).alias(f"{prefix}{slugify(str(value)) if slug else value}{suffix}")
        for value in values
    ]


def slugify(text: str) -> str:
    """Convert text to a snake_case column name, removing special characters and prefixing a leading digit with ``_``."""
    words = re.split(r"[ -]+", text.lower())
    name = "_".join(re.sub(r"\W", "", word, flags=re.ASCII) for word in words)
    return f"_{name}" if name[:1].isdigit() else name


def group_by_first_columns(
    df: DataFrame, num_columns: int, *aggregates: Column
) -> DataFrame:
    """Group by the first ``num_columns`` columns and apply ``aggregates``."""
    return df.groupBy(*map(_named, df.columns[:num_columns])).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_tables(
    tables: Mapping[str, DataFrame],
    types: Mapping[str, DataType | str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    where: Column | str | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union tables with different schemas by case-insensitive column name, prepending each row's source table name.

    Each column takes the type of its first occurrence unless overridden in ``types``. Missing columns are filled with
    null. The ``where`` filter is applied to each table before the union.
    """
    if include and exclude:
        raise ValueError("Give either include or exclude, not both.")
    if not tables:
        raise ValueError("There are no tables to stack.")
    overrides = {name.lower(): dtype for name, dtype in (types or {}).items()}
    merged_schema: dict[str, tuple[str, DataType | str]] = {}
    for df in tables.values():
        for name in columns_except(df, exclude):
            if not include or name.lower() in _lowercase_names(include):
                merged_schema.setdefault(
                    name.lower(),
                    (name, overrides.get(name.lower(), df.schema[name].dataType)),
                )

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        columns = {name.lower(): _named(name) for name in df.columns}
        source_label = [lit(source).alias(source_column)] if source_column else []
        values = [
            columns.get(key, lit(None)).cast(dtype).alias(name)
            for key, (name, dtype) in merged_schema.items()
        ]
        return (df if where is None else df.where(where)).select(*source_label, *values)

    return union_all(align_schema(source, df) for source, df in tables.items())


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}


def _named(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots and spaces in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
