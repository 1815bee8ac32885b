"""Folders and checkpoints are paths on any file system that Spark can access.

Namespace        a path or, for the retail mart and its inputs, catalog:<namespace>
Topic            a path, kafka:<topic> or pubsublite:<topic or subscription path>
Table            a path, catalog:<namespace.table>, jdbc:<table> or bigquery:<dataset.table>
Stored table     always a path
Input table      may also be plain Parquet, if its path ends in .parquet

Connector options are read from the --connection file, which keeps secrets off the command line:

    {"kafka": {"kafka.bootstrap.servers": "..."}, "jdbc": {"url": "jdbc:postgresql://...", "user": "..."}}

Streaming jobs process all available input and stop. Set --trigger-seconds to keep polling for new input.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.schemas import ENVELOPE, MESSAGE
from millrace.sources.catalog import CatalogNamespace, CatalogTable
from millrace.sources.connectors import Connector, ConnectorTable, JdbcTable
from millrace.sources.datasets import Dataset
from millrace.sources.formats import read_parquet_stream
from millrace.sources.lines import TextFileSource
from millrace.sources.tables import Namespace, Table, Target
from millrace.sources.topics import (
    EnvelopeTopic,
    KafkaTopic,
    MessageTopic,
    PubSubLiteTopic,
    TableBackedTopic,
)

_SYSTEMS = ("catalog", "jdbc", "bigquery", "kafka", "pubsublite")


def read_json(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


@dataclass(frozen=True)
class Addresses:
    """Resolves command-line addresses to sources and sinks."""

    spark: SparkSession
    connections: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )

    def is_path(self, address: str) -> bool:
        return ":" not in address or self._split(address)[0] not in _SYSTEMS

    def path(self, address: str) -> str:
        """Return the address unchanged, or exit if it is not a file system path."""
        if not self.is_path(address):
            raise SystemExit(f"{address} can't be used here: this job needs a path.")
        return address

    def folder(self, path: str) -> TextFileSource:
        return TextFileSource(self.spark, self.path(path))

    def stored(self, path: str) -> Table:
        return Table(self.spark, self.path(path))

    def namespace(self, path: str) -> Namespace:
        return Namespace(self.spark, self.path(path))

    def catalog(self, address: str) -> CatalogNamespace:
        scheme, name, options = self._split(address)
        if scheme != "catalog":
            raise SystemExit(
                f"{address} can't be used here: this job needs catalog:<namespace>."
            )
        return CatalogNamespace(self.spark, name, **options)

    def tables(self, address: str) -> Namespace | CatalogNamespace:
        """Resolve the address to a catalog or path-based namespace."""
        return (
            self.catalog(address)
            if address.startswith("catalog:")
            else self.namespace(address)
        )

    def warehouse(self, address: str) -> Namespace | CatalogNamespace | Dataset:
        """Resolve a source namespace, falling back to a directory of plain Parquet tables."""
        is_plain_parquet = (
            self.is_path(address) and not self.namespace(address).table_names()
        )
        return (
            Dataset(self.spark, address) if is_plain_parquet else self.tables(address)
        )

    def messages(self, address: str) -> MessageTopic:
        scheme, name, options = self._split(address)
        if scheme == "kafka":
            return KafkaTopic(self.spark, name, options)
        return TableBackedTopic(self.spark, self.path(address), MESSAGE)

    def envelopes(self, address: str) -> EnvelopeTopic:
        scheme, name, options = self._split(address)
        if scheme == "pubsublite":
            return PubSubLiteTopic(self.spark, name, options)
        return TableBackedTopic(self.spark, self.path(address), ENVELOPE)

    def table(self, address: str) -> Target:
        scheme, name, options = self._split(address)
        if scheme == "catalog":
            return CatalogTable(self.spark, name, **options)
        if scheme == "jdbc":
            return JdbcTable(self.spark, options["url"], name, options)
        if scheme == "bigquery":
            return ConnectorTable(
                self.spark, Connector(scheme, {**options, "table": name})
            )
        return self.stored(address)

    def rows(self, address: str) -> DataFrame:
        return (
            self.spark.read.parquet(address)
            if address.endswith(".parquet")
            else self.table(address).read()
        )

    def stream(self, path: str, schema: StructType) -> DataFrame:
        if path.endswith(".parquet"):
            return read_parquet_stream(self.spark, path, schema)
        return self.stored(path).stream().select(*schema.names)

    def _split(self, address: str) -> tuple[str, str, Mapping[str, str]]:
        scheme, _, name = address.partition(":")
        return scheme, name, self.connections.get(scheme, {})
