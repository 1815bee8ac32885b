"""Broker-backed and storage-backed topics with a common message schema.

A message has ``message_id``, ``published_at``, ``message_key`` and ``payload``; an envelope adds ``event_timestamp``
and ``attributes``. Subscribers also get ``position``, a sort key that gives publish order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    shiftleft,
    struct,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from millrace.functions.timestamps import epoch_micros, time_literal
from millrace.schemas import MESSAGE, STRING, record
from millrace.sources.connectors import Connector, ConnectorTable
from millrace.sources.formats import read_parquet_stream
from millrace.sources.lines import ORIGIN_COLUMN, ORIGIN_TYPE
from millrace.sources.tables import Table, WriteId

POSITION_COLUMN = "position"
# Broker offsets are per partition, so a message ID packs the offset into this many low bits, with the partition above.
_OFFSET_BITS = 48


class Subscription(Protocol):
    """A source of messages for a consumer."""

    def stream(self) -> DataFrame:
        """Stream the topic's messages, starting from the earliest."""


class MessageTopic(Subscription, Protocol):
    """A topic of keyed messages."""

    def publish(self, messages_df: DataFrame, write_id: WriteId | None = None) -> None:
        """Publish a batch, blocking until all messages are delivered."""


class EnvelopeTopic(Subscription, Protocol):
    """A topic that carries record fields as message attributes."""

    def sink(self) -> Connector | Callable[[DataFrame, WriteId], None]:
        """Return the streaming sink that publishes envelopes to this topic."""


class TableBackedTopic:
    """A topic stored as a table, for pipelines that don't need a broker. Publishing is idempotent per write ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType = MESSAGE):
        self._table = Table(spark, path)
        self._table.create(record(schema, **{ORIGIN_COLUMN: ORIGIN_TYPE}))

    def publish(self, messages_df: DataFrame, write_id: WriteId | None = None) -> None:
        """Publish messages, generating a batch-local ``message_id`` where missing. Messages from files keep their order."""
        id_cols = ["message_id"] if "message_id" in messages_df.columns else []
        metadata_cols = {
            "message_id": coalesce(*id_cols, monotonically_increasing_id()),
            "published_at": time_literal(datetime.now(UTC).replace(tzinfo=None)),
        }
        self._table.append(messages_df.withColumns(metadata_cols), write_id)

    def sink(self) -> Callable[[DataFrame, WriteId], None]:
        return self.publish

    def read(self) -> DataFrame:
        return self._table.read().drop(ORIGIN_COLUMN)

    def stream(self) -> DataFrame:
        return (
            self._table.stream()
            .withColumn(
                POSITION_COLUMN, struct("published_at", ORIGIN_COLUMN, "message_id")
            )
            .drop(ORIGIN_COLUMN)
        )


@dataclass(frozen=True)
class CapturedTopic:
    """A topic replayed from a Parquet table of captured messages, in message ID order."""

    spark: SparkSession
    path: str
    name: str
    schema: StructType = field(default_factory=lambda: MESSAGE)

    def stream(self) -> DataFrame:
        messages_df = read_parquet_stream(
            self.spark, self.path, record(self.schema, topic=STRING)
        )
        return (
            messages_df.where(col("topic") == self.name)
            .drop("topic")
            .withColumn(POSITION_COLUMN, col("message_id"))
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyed messages, with at-least-once publishing. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, e.g. ``kafka.bootstrap.servers``, ``kafka.security.protocol``,
    ``kafka.sasl.jaas.config``, ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, write_id: WriteId | None = None) -> None:
        target = ConnectorTable(
            self.spark, Connector("kafka", {**self.options, "topic": self.name})
        )
        target.append(messages_df.selectExpr("message_key AS key", "payload AS value"))

    def stream(self) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.name,
        }
        return self.to_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    @staticmethod
    def to_messages(records_df: DataFrame) -> DataFrame:
        return records_df.select(*_build_message_columns("timestamp", "value"))


@dataclass(frozen=True)
class PubSubLiteTopic:
    """A Pub/Sub Lite envelope topic. Requires its Spark connector, whose writes are streaming-only and at-least-once.

    ``resource`` is the full path of the topic to publish to or the subscription to read from.
    """

    spark: SparkSession
    resource: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def sink(self) -> Connector:
        return Connector(
            "pubsublite",
            {**self.options, "pubsublite.topic": self.resource},
            self.to_records,
        )

    def stream(self) -> DataFrame:
        options = {**self.options, "pubsublite.subscription": self.resource}
        return self.to_envelopes(
            self.spark.readStream.format("pubsublite").options(**options).load()
        )

    @staticmethod
    def to_records(envelopes_df: DataFrame) -> DataFrame:
        event_timestamp = timestamp_micros(epoch_micros("event_timestamp"))
        return envelopes_df.select(
            "message_key", "payload", event_timestamp, "attributes"
        ).toDF("key", "data", "event_timestamp", "attributes")

    @staticmethod
    def to_envelopes(records_df: DataFrame) -> DataFrame:
        event_timestamp = _to_utc_timestamp_ntz("event_timestamp").alias(
            "event_timestamp"
        )
        return records_df.select(
            *_build_message_columns("publish_timestamp", "data"),
            event_timestamp,
            "attributes",
        )


def _to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    return timestamp_add(
        "microsecond", unix_micros(timestamp_col), time_literal("1970-01-01")
    )


def _build_message_columns(timestamp_col: str, payload_col: str) -> list[Column]:
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return [
        message_id.alias("message_id"),
        _to_utc_timestamp_ntz(timestamp_col).alias("published_at"),
        col("key").alias("message_key"),
        col(payload_col).alias("payload"),
        struct(timestamp_col, "partition", "offset").alias(POSITION_COLUMN),
    ]
