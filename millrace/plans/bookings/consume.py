"""Consumers for booking messages the matchers can't decode: payloads with a schema header and body-only JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from millrace.functions.framing import frame_schema_id
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    json_fields,
    json_value,
    with_json_object,
)
from millrace.operators.messages import decode_json_messages
from millrace.schemas import BOOKINGS, STRING, record
from millrace.sources.quarantine import REASON_COLUMN, REJECTED_MESSAGE_COLUMNS
from millrace.sources.tables import Target
from millrace.sources.topics import Subscription
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run
from millrace.streaming.sinks import append_or_quarantine, fan_out, preview

# Keep the timestamp as a raw string so malformed values can be inspected.
_RAW_BOOKING_SCHEMA = record(
    **{field.name: field.dataType for field in BOOKINGS.schema}
    | {BOOKINGS.time: STRING}
)


def decode_framed_bookings(messages: DataFrame) -> DataFrame:
    """Decode each message into its message ID, header schema ID and booking fields. Unparseable values become null."""
    metadata_cols = ["message_id", frame_schema_id("payload").alias("schema_id")]
    return decode_json_messages(
        messages, _RAW_BOOKING_SCHEMA, keep=metadata_cols, framed=True
    )


def inspect_framed(
    topic: Subscription,
    table: Target,
    checkpoint: str,
    preview_rows: int = 0,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Decode a topic's framed messages, append them all to a table, and print ``preview_rows`` rows per batch."""
    decoded = decode_framed_bookings(topic.stream())
    table.create(decoded.schema)
    sink = (
        fan_out(table.append, preview(preview_rows)) if preview_rows else table.append
    )
    run(checkpoint, schedule, [Flow("inspect_framed", decoded, sink)])


def recover_body_only(
    subscription: Subscription,
    table: Target,
    quarantine: Target,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Append bookings sent as a JSON body without attributes, which the envelope matcher would drop."""
    messages = subscription.stream().where("attributes IS NULL OR size(attributes) = 0")
    reason = when(isnull(JSON_OBJECT_COLUMN), "not_object").when(
        json_value(BOOKINGS.key).isNull(), "no_key"
    )
    validated = with_json_object(messages, "payload").withColumn(REASON_COLUMN, reason)
    decoded = validated.select(*REJECTED_MESSAGE_COLUMNS, *json_fields(BOOKINGS.schema))
    sink = append_or_quarantine(
        decoded,
        table,
        ["message_id", *BOOKINGS.schema.names],
        quarantine,
        REJECTED_MESSAGE_COLUMNS,
    )
    run(checkpoint, schedule, [Flow("recover_body_only", decoded, sink)])
