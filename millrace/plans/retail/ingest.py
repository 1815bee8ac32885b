"""Retail warehouse ingestion: event files to topics, topics to tables, and exports to dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, when
from pyspark.sql.types import StructType

from millrace.functions.text import is_blank
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    json_fields,
    first_mistyped_field,
    with_json_object,
)
from millrace.operators.messages import (
    decode_envelopes,
    drop_missing_keys,
    encode_envelopes,
)
from millrace.schemas import BOOLEAN, INVENTORY, SALES, EventSpec, record
from millrace.sources.lines import ORIGIN_COLUMN, LineSource
from millrace.sources.quarantine import (
    REASON_COLUMN,
    REJECTED_LINE_COLUMNS,
    Tally,
    route_records,
)
from millrace.sources.tables import Target
from millrace.sources.topics import POSITION_COLUMN, EnvelopeTopic, Subscription
from millrace.streaming.landing import EventTable, Landing
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run

EVENT_KINDS = {spec.name: spec for spec in (SALES, INVENTORY)}
EVENT_TABLES = {"sales": "retail_transactions", "inventory": "retail_inventory"}
# Name of the event time field in the point-of-sale files.
FILE_TIME_FIELD = "timestamp"

PUBLISH_SCHEDULE = Schedule(time_limit_seconds=120)
LAND_SCHEDULE = Schedule(time_limit_seconds=500)
LATENESS = timedelta(seconds=1)


def publish_events(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, EnvelopeTopic],
    checkpoint: str,
    schedule: Schedule = PUBLISH_SCHEDULE,
) -> None:
    """Publish new files from the ``sales`` and ``inventory`` sources to their corresponding topics."""
    run(
        checkpoint,
        schedule,
        [
            build_publish_flow(EVENT_KINDS[name], sources[name], topics[name])
            for name in sources
        ],
    )


def build_publish_flow(
    spec: EventSpec, source: LineSource, topic: EnvelopeTopic
) -> Flow:
    """Build a flow that emits one envelope per non-blank line. Unparseable values are null, for consumers to handle."""
    file_spec = _with_file_schema(spec)
    lines = with_json_object(source.stream().where(~is_blank("line_text")), "line_text")
    events = lines.select(
        col("line_id").alias("message_id"),
        ORIGIN_COLUMN,
        *json_fields(file_spec.schema),
    )
    return Flow(
        f"publish_{spec.name}",
        encode_envelopes(events, file_spec, keep=["message_id", ORIGIN_COLUMN]),
        topic.sink(),
    )


def event_table(
    spark: SparkSession,
    path: str,
    spec: EventSpec,
    lateness: timedelta | None = LATENESS,
) -> EventTable:
    """Get or create the warehouse table for an event type. Events are identified by their ID and event time."""
    return EventTable(spark, path, spec.schema, [spec.key], spec.time, lateness)


def land_events(
    spec: EventSpec,
    subscription: Subscription,
    table: EventTable,
    checkpoint: str,
    schedule: Schedule = LAND_SCHEDULE,
    late_events: Target | None = None,
    copy_to: Target | None = None,
) -> list[Landing]:
    """Append a subscription's events to the warehouse, skipping duplicates, late events and events without a key.

    Late events are routed to ``late_events``, if provided. If the warehouse table isn't a stored table, pass it as
    ``copy_to`` and keep ``table`` alongside the checkpoint. Returns a summary of each batch in this run.
    """
    flow = landing(spec, subscription, table, late_events, copy_to)
    initial_batch_count = table.batch_count()
    run(checkpoint, schedule, [flow])
    return table.landings(after=initial_batch_count)


def landing(
    spec: EventSpec,
    subscription: Subscription,
    table: EventTable,
    late_events: Target | None = None,
    copy_to: Target | None = None,
) -> Flow:
    """Build the flow that writes a subscription's events to its warehouse table."""
    sink = (
        table.land
        if late_events is None
        else partial(table.land_or_set_aside, late_events)
    )
    sink = sink if copy_to is None else table.copying_to(copy_to, sink)
    return Flow(f"land_{spec.name}", _read_keyed_events(spec, subscription), sink)


def merge_sales(
    history: DataFrame,
    subscription: Subscription,
    path: str,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> EventTable:
    """Seed a table with ``history`` and insert the subscription's sales that aren't in it yet, flagged ``is_new``.

    No lateness limit applies, so a sale republished months later is still deduplicated.
    """
    schema = record(SALES.schema, is_new=BOOLEAN)
    table = EventTable(history.sparkSession, path, schema, [SALES.key], SALES.time)
    table.adopt(history.withColumn("is_new", lit(False)))
    sales = _read_keyed_events(SALES, subscription).withColumn("is_new", lit(True))
    run(checkpoint, schedule, [Flow("merge_sales", sales, table.land)])
    return table


def load_dimension(
    export: LineSource, schema: StructType, table: Target, quarantine: Target
) -> Tally:
    """Overwrite a dimension table with a JSON Lines export, and ``quarantine`` with the export's invalid lines."""
    table.create(schema)
    lines = with_json_object(export.read().where(~is_blank("line_text")), "line_text")
    reason = when(isnull(JSON_OBJECT_COLUMN), "not_object").otherwise(
        concat(lit("bad_"), first_mistyped_field(schema))
    )
    return route_records(
        lines.withColumn(REASON_COLUMN, reason).select(
            *REJECTED_LINE_COLUMNS, *json_fields(schema)
        ),
        accept=lambda valid_df: table.replace(valid_df.select(*schema.names)),
        reject=lambda rejected_df: quarantine.replace(
            rejected_df.select(*REJECTED_LINE_COLUMNS)
        ),
        evidence=REJECTED_LINE_COLUMNS,
    )


def _read_keyed_events(spec: EventSpec, subscription: Subscription) -> DataFrame:
    return drop_missing_keys(
        decode_envelopes(subscription.stream(), spec, keep=[POSITION_COLUMN]), spec
    )


def _with_file_schema(spec: EventSpec) -> EventSpec:
    fields = {
        FILE_TIME_FIELD if field.name == spec.time else field.name: field.dataType
        for field in spec.schema
    }
    return replace(spec, schema=record(**fields), time=FILE_TIME_FIELD)
