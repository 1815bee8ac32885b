"""Publish product versions as Avro messages and archive them, separately or in a single incremental job."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, when

from millrace.functions.framing import frame_body, frame_schema_id, framed
from millrace.functions.timestamps import format_time
from millrace.operators.avro_records import (
    RECORD_COLUMN,
    spark_schema,
    to_avro_record,
    with_avro_record,
)
from millrace.sources.formats import JSON_LINES
from millrace.sources.incremental import ExtractRun, IncrementalExtract
from millrace.sources.quarantine import (
    REASON_COLUMN,
    REJECTED_MESSAGE_COLUMNS,
    Tally,
    route_records,
)
from millrace.sources.tables import Namespace, Table, Target, WriteId
from millrace.sources.topics import MessageTopic, Subscription
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run
from millrace.streaming.sinks import append_or_quarantine

log = logging.getLogger(__name__)

# The Avro schema of the message payload, and its schema registry id.
PRODUCT_AVRO_SCHEMA = {
    "type": "record",
    "name": "ProductVersion",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "last_update", "type": "string"},
        {"name": "name", "type": "string"},
        {"name": "category", "type": "string"},
        {"name": "price", "type": "float"},
    ],
}
PRODUCT_SCHEMA_ID = 7

SHARD_COLUMN = "shard"
NUM_SHARDS = 5


def publish_products(
    products: DataFrame,
    topic: MessageTopic,
    quarantine: Target,
    write_id: WriteId | None = None,
    avro_schema: Mapping[str, Any] = PRODUCT_AVRO_SCHEMA,
    schema_id: int = PRODUCT_SCHEMA_ID,
) -> Tally:
    """Publish each row as Avro with a schema registry header, keyed by id. Quarantine rows that violate the schema."""
    formatted_df = products.withColumns(
        {"_row": struct(*products.columns), "last_update": format_time("last_update")}
    )
    messages = formatted_df.select(
        "_row",
        col("id").cast("string").cast("binary").alias("message_key"),
        framed(to_avro_record(avro_schema), schema_id).alias("payload"),
    )
    counts = route_records(
        messages.withColumn(
            REASON_COLUMN, when(isnull("payload"), "does_not_fit_schema")
        ),
        accept=lambda valid_df: topic.publish(valid_df.drop("_row"), write_id),
        reject=lambda rejected_df: quarantine.append(
            rejected_df.select("_row.*", REASON_COLUMN), write_id
        ),
        evidence=["_row"],
    )
    log.info("Products: %d delivered, %d rejected.", *counts)
    return counts


def archive_table(spark: SparkSession, path: str) -> Table:
    """Return a JSON Lines archive table with each batch partitioned by shard."""
    return Table(spark, path, JSON_LINES, partition_by=[SHARD_COLUMN])


def archive_products(
    topic: Subscription,
    archive: Target,
    quarantine: Target,
    checkpoint: str,
    num_shards: int = NUM_SHARDS,
    avro_schema: Mapping[str, Any] = PRODUCT_AVRO_SCHEMA,
    schema_id: int = PRODUCT_SCHEMA_ID,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Append a topic's decoded records to an archive and quarantine messages that can't be decoded.

    Each shard is a partition directory that all tasks write to, so a low shard count doesn't limit parallelism.
    """
    has_expected_header = frame_schema_id("payload").eqNullSafe(schema_id)
    decoded_df = with_avro_record(
        topic.stream(), when(has_expected_header, frame_body("payload")), avro_schema
    )
    reason = when(~has_expected_header, "foreign_header").when(
        isnull(RECORD_COLUMN), "not_one_record"
    )
    shard = pmod(F.hash("message_id"), lit(num_shards))
    validated_df = decoded_df.withColumn(REASON_COLUMN, reason).select(
        *REJECTED_MESSAGE_COLUMNS, f"{RECORD_COLUMN}.*", shard.alias(SHARD_COLUMN)
    )
    sink = append_or_quarantine(
        validated_df,
        archive,
        [*spark_schema(avro_schema).names, SHARD_COLUMN],
        quarantine,
        REJECTED_MESSAGE_COLUMNS,
    )
    run(checkpoint, schedule, [Flow("archive_products", validated_df, sink)])


def table_to_archive(
    source: DataFrame,
    topic: MessageTopic,
    archive: Target,
    quarantine: Namespace,
    checkpoint: str,
    num_shards: int = NUM_SHARDS,
) -> ExtractRun:
    """Publish the source rows that changed since the last run, then archive the topic's new messages.

    The cursor advances only after publishing and the archiver checkpoints its own progress, so the job is safe to
    rerun after an interruption at any point.
    """

    def publish_changes(changes_df: DataFrame, current_run: ExtractRun) -> None:
        publish_products(
            changes_df, topic, quarantine.table("rows"), current_run.write_id
        )

    extract_run = IncrementalExtract(
        source.sparkSession, f"{checkpoint}/cursor", "last_update"
    ).run(source, publish_changes)
    archive_products(
        topic, archive, quarantine.table("messages"), checkpoint, num_shards
    )
    return extract_run
