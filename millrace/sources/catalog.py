"""Spark catalog tables, pattern-based table discovery and refresh of stale tables."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import create_small_dataframe
from millrace.sources.tables import Namespace, MetadataProvider, Table, WriteId

_REFRESHED_AT = "refreshed_at"
_METADATA_PROPERTY = "millrace.notes"


@dataclass(frozen=True)
class CatalogTable:
    """A table named ``namespace.table`` in the session's catalog, for clusters with a metastore or a table format.

    Overwrite atomicity depends on the ``provider``. Appends are not idempotent: a retry after a crash duplicates rows.
    """

    spark: SparkSession
    name: str
    provider: str = "parquet"

    def create(self, schema: StructType) -> None:
        if namespace := self.name.rpartition(".")[0]:
            CatalogNamespace(self.spark, namespace).create()
        create_small_dataframe(self.spark, [], schema).write.format(self.provider).mode(
            "ignore"
        ).saveAsTable(self.name)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        self._aligned(df).write.insertInto(self.name)

    def replace(self, df: DataFrame, notes: MetadataProvider = dict) -> None:
        """Overwrite the table, then merge the metadata from ``notes`` into a table property."""
        self._aligned(df).write.insertInto(self.name, overwrite=True)
        if metadata := notes():
            property_sql = f"{_quote_sql_string(_METADATA_PROPERTY)} = {_quote_sql_string(json.dumps({**self.notes(), **metadata}))}"
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({property_sql})",
                {"name": self.name},
            )

    def notes(self) -> Mapping[str, Any]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        properties = dict(
            self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
            ).collect()
        )
        return json.loads(properties.get(_METADATA_PROPERTY, "{}"))

    def read(self) -> DataFrame:
        # Streaming queries write through their own session, so this session's cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Create the table if needed and align ``df`` to its schema, as ``insertInto`` resolves columns by position."""
        self.create(df.schema)
        return df.to(self.read().schema)


@dataclass(frozen=True)
class CatalogNamespace:
    """A namespace in the session's catalog, which jobs can use in place of a directory-based namespace."""

    spark: SparkSession
    name: str
    provider: str = "parquet"

    def create(self, location: str | None = None) -> None:
        """Create the namespace if it does not exist. The location defaults to the session's warehouse directory."""
        location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
            {"name": self.name},
        )

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.name}.{name}", self.provider)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


def find_tables(
    root: Namespace,
    pattern: str,
    exclude: str | None = None,
    namespace_pattern: str | None = None,
) -> dict[str, DataFrame]:
    """Return the tables whose names match ``pattern`` but not ``exclude``, keyed by name.

    Patterns use SQL ILIKE syntax: ``%`` matches any string and ``_`` any character, unless escaped with a backslash.
    With ``namespace_pattern``, matching namespaces under ``root`` are searched and keys are ``namespace.table``.
    """
    if namespace_pattern is not None:
        return {
            f"{namespace}.{name}": df
            for namespace in root.namespace_names()
            if _matches_ilike(namespace, namespace_pattern)
            for name, df in find_tables(
                root.namespace(namespace), pattern, exclude
            ).items()
        }
    names = [
        name
        for name in root.table_names()
        if _matches_ilike(name, pattern) and not _matches_ilike(name, exclude or "")
    ]
    return {name: root.read(name) for name in names}


def create_views(namespace: Namespace, prefix: str = "") -> list[str]:
    """Register the current snapshot of each table in the namespace as a temporary view and return the view names."""
    views = {f"{prefix}{name}": df for name, df in find_tables(namespace, "%").items()}
    for view, df in views.items():
        df.createOrReplaceTempView(f"`{view}`")
    return list(views)


def refreshed_at(table: Table | CatalogTable) -> datetime | None:
    """Return the time :func:`refresh_if_stale` last rebuilt the table, or ``None`` if it never has."""
    timestamp = table.notes().get(_REFRESHED_AT)
    return None if timestamp is None else datetime.fromisoformat(timestamp)


def refresh_if_stale(
    table: Table | CatalogTable,
    build: Callable[[], DataFrame],
    now: datetime,
    max_age: timedelta,
    force: bool = False,
) -> bool:
    """Rebuild the table if it is missing, at least ``max_age`` old, or ``force`` is set. Return ``True`` if rebuilt."""
    last_refresh = refreshed_at(table)
    needs_refresh = force or last_refresh is None or now - last_refresh >= max_age
    if needs_refresh:
        table.replace(build(), notes=lambda: {_REFRESHED_AT: now.isoformat()})
    return needs_refresh


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _matches_ilike(name: str, pattern: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"\\.|.", pattern)
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
