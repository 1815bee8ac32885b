"""Tables in external systems, accessed through Spark connectors: relational databases and cloud warehouses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import is_local_mode, new_scratch_dir, create_small_dataframe
from millrace.sources.tables import WriteId

JDBC_DEFAULTS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
    # Maximum connections per write. A database can't handle one connection per task on a large cluster.
    "numPartitions": "32",
    # Truncate on overwrite to preserve the table's indexes and grants.
    "truncate": "true",
}


@dataclass(frozen=True)
class Connector:
    """A Spark data source format and its options. Options may contain secrets, so they are excluded from ``repr``.

    ``shape`` transforms a DataFrame to the schema that the data source expects before each write.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    shape: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through any connector, such as ``bigquery``. Retrying a write after a crash applies it twice."""

    spark: SparkSession
    connector: Connector

    def create(self, schema: StructType) -> None:
        self._write(create_small_dataframe(self.spark, [], schema), "ignore")

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.connector.format)
            .options(**self.connector.options)
            .load()
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = self.connector.shape(df).write.format(self.connector.format)
        writer.options(**self.connector.options).mode(mode).save()


class JdbcTable(ConnectorTable):
    """A relational table accessed over JDBC.

    ``parts`` holds the SQL predicates that partition the read, one per task. Together they must match every row exactly
    once. Filters on the result are pushed down to the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
        parts: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            Connector(
                "jdbc",
                {**JDBC_DEFAULTS, **(options or {}), "url": url, "dbtable": name},
            ),
        )
        self.parts = list(parts)

    def read(self) -> DataFrame:
        options = dict(self.connector.options)
        url = options.pop("url")
        name = options.pop("dbtable")
        return self.spark.read.jdbc(
            url, name, predicates=self.parts or None, properties=options
        )


def range_partition_predicates(column: str, boundaries: Sequence[int]) -> list[str]:
    """Build predicates that range-partition a numeric column at ``boundaries``, with a separate partition for nulls."""
    quoted_col = '"' + column.replace('"', '""') + '"'
    boundaries = sorted(set(boundaries))
    if not boundaries:
        return []
    ranges = [
        f"{quoted_col} >= {low} AND {quoted_col} < {high}"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"{quoted_col} IS NULL",
        f"{quoted_col} < {boundaries[0]}",
        *ranges,
        f"{quoted_col} >= {boundaries[-1]}",
    ]


def quantile_partition_predicates(
    df: DataFrame, column: str, num_partitions: int
) -> list[str]:
    """Call :func:`range_partition_predicates` with approximate quantiles of ``column`` as the boundaries.

    Equal strides would concentrate skewed IDs in a single task.
    """
    quantiles = df.approxQuantile(
        column, [i / num_partitions for i in range(1, num_partitions)], 0.001
    )
    return range_partition_predicates(column, [int(value) for value in quantiles])


def embedded_database_url(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database in the shared directory, for trying JDBC jobs without a server.

    Only one process can open it, so jobs on a cluster need the URL of a database server instead.
    """
    location = urlparse(new_scratch_dir(spark, "database"))
    if not is_local_mode(spark) or location.scheme not in ("", "file"):
        raise RuntimeError(
            "An embedded database needs Spark in local mode. Give the URL of a database server."
        )
    return f"jdbc:derby:{location.path};create=true"
