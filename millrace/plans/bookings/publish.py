"""Publish booking and payment files as keyed JSON, validated JSON with a schema header, or envelopes.

Sources and topics are keyed by event name: ``bookings`` or ``payments``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, when

from millrace.functions.framing import framed
from millrace.functions.json_values import as_string
from millrace.functions.text import is_blank
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    json_fields,
    json_value,
    with_json_object,
    validate_json_schema,
)
from millrace.operators.messages import encode_envelopes, encode_json_messages
from millrace.schemas import (
    BOOKINGS,
    PAYMENTS,
    STRING,
    TIMESTAMP_NTZ,
    EventSpec,
    record,
)
from millrace.session import run_in_parallel
from millrace.sources.formats import JSON_LINES
from millrace.sources.lines import ORIGIN_COLUMN, LineSource, assign_line_ids
from millrace.sources.quarantine import REASON_COLUMN, Tally, route_records
from millrace.sources.tables import Namespace, Table, WriteId
from millrace.sources.topics import EnvelopeTopic, MessageTopic
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run

log = logging.getLogger(__name__)

EVENT_KINDS = {spec.name: spec for spec in (BOOKINGS, PAYMENTS)}


@dataclass(frozen=True)
class RegisteredSchema:
    """A JSON Schema and its schema registry ID."""

    id: int
    definition: Mapping[str, Any]

    @classmethod
    def of(cls, spec: EventSpec, schema_id: int) -> RegisteredSchema:
        """Build a schema that allows only the event's fields, all optional. Timestamp fields accept any string."""
        properties = {
            f.name: {
                "type": "string" if f.dataType in (STRING, TIMESTAMP_NTZ) else "number"
            }
            for f in spec.schema
        }
        return cls(
            schema_id,
            {"type": "object", "properties": properties, "additionalProperties": False},
        )


SCHEMAS = {
    "bookings": RegisteredSchema.of(BOOKINGS, 3),
    "payments": RegisteredSchema.of(PAYMENTS, 4),
}


def publish_json(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, MessageTopic],
    quarantine: Namespace,
) -> dict[str, Tally]:
    """Publish each JSON object that has a string event ID unchanged, using that ID as the message key."""

    def validate(spec: EventSpec, df: DataFrame) -> DataFrame:
        reason = when(isnull(JSON_OBJECT_COLUMN), "not_object").when(
            _extract_event_key(spec).isNull(), "no_key"
        )
        return df.withColumn(REASON_COLUMN, reason)

    return _publish_lines(
        sources,
        topics,
        quarantine,
        validate,
        lambda spec: col("line_text").cast("binary"),
    )


def publish_validated(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, MessageTopic],
    quarantine: Namespace,
    schemas: Mapping[str, RegisteredSchema] = SCHEMAS,
) -> dict[str, Tally]:
    """Publish lines that match their topic's schema, with a schema header. Quarantined rows include ``bad_field``."""

    def validate(spec: EventSpec, df: DataFrame) -> DataFrame:
        validated = validate_json_schema(df, schemas[spec.name].definition)
        return validated.withColumn(
            REASON_COLUMN, nullif("verdict", lit("valid"))
        ).drop("verdict")

    return _publish_lines(
        sources,
        topics,
        quarantine,
        validate,
        lambda spec: framed("line_text", schemas[spec.name].id),
    )


def publish_envelopes(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, EnvelopeTopic],
    staging: Namespace,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Encode new files as envelopes, overwrite the JSON Lines staging tables with them, and stream them to the topics.

    The staged files record exactly what was sent. All fields except the event time are passed through unchanged.
    """
    run(checkpoint, schedule, *build_envelope_flows(sources, topics, staging))


def build_envelope_flows(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, EnvelopeTopic],
    staging: Namespace,
) -> tuple[list[Flow], list[Flow]]:
    """Build the source-to-staging flows and the staging-to-topic flows."""
    staging_flows, publish_flows = [], []
    for name, source in sources.items():
        spec = _with_string_schema(EVENT_KINDS[name])
        metadata_cols = ["message_id", ORIGIN_COLUMN]
        lines = _parse_json_lines(source.stream()).withColumnRenamed(
            "line_id", "message_id"
        )
        envelopes = encode_envelopes(
            lines.select(*metadata_cols, *json_fields(spec.schema)), spec, metadata_cols
        )
        staging_table = staging.table(name, JSON_LINES)
        staging_table.create(envelopes.schema)
        staging_flows.append(
            Flow(f"stage_{name}", envelopes, partial(_stage_envelopes, staging_table))
        )
        publish_flows.append(
            Flow(f"send_{name}", staging_table.stream(), topics[name].sink())
        )
    return staging_flows, publish_flows


def republish(spec: EventSpec, events: DataFrame, topic: MessageTopic) -> None:
    """Backfill a topic with stored events as keyed JSON, for a new consumer or after broker retention has expired.

    Every row is published. Rows without an event ID get a null key, since consumers may still need them.
    """
    topic.publish(encode_json_messages(events.select(*spec.schema.names), spec.key))


def _stage_envelopes(table: Table, envelopes: DataFrame, write_id: WriteId) -> None:
    table.replace(assign_line_ids(envelopes, "message_id"), write_id)


def _publish_lines(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, MessageTopic],
    quarantine: Namespace,
    validate: Callable[[EventSpec, DataFrame], DataFrame],
    build_payload: Callable[[EventSpec], Column],
) -> dict[str, Tally]:
    """Publish lines with no rejection reason from ``validate``, and append the rest to the topic's quarantine table."""

    def publish_source(name: str) -> Tally:
        spec = EVENT_KINDS[name]
        validated = validate(spec, _parse_json_lines(sources[name].read())).withColumn(
            "message_key", _extract_event_key(spec).cast("binary")
        )
        message_cols = [
            col("line_id").alias("message_id"),
            ORIGIN_COLUMN,
            "message_key",
            build_payload(spec).alias("payload"),
        ]
        counts = route_records(
            validated.drop(JSON_OBJECT_COLUMN),
            accept=lambda valid_df: topics[name].publish(
                valid_df.select(*message_cols)
            ),
            reject=lambda invalid_df: quarantine.table(name).append(
                invalid_df.drop("message_key", ORIGIN_COLUMN)
            ),
        )
        log.info("Topic %s: %d delivered, %d rejected.", name, *counts)
        return counts

    return dict(
        zip(
            sources,
            run_in_parallel(
                quarantine.spark, [partial(publish_source, name) for name in sources]
            ),
        )
    )


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    return with_json_object(lines.where(~is_blank("line_text")), "line_text")


def _extract_event_key(spec: EventSpec) -> Column:
    return as_string(json_value(spec.key))


def _with_string_schema(spec: EventSpec) -> EventSpec:
    return replace(
        spec,
        schema=record(
            **{
                name: TIMESTAMP_NTZ if name == spec.time else STRING
                for name in spec.schema.names
            }
        ),
    )
