"""End-to-end booking pipeline in a single job."""

from __future__ import annotations

from collections.abc import Mapping

from millrace.operators.messages import decode_envelopes
from millrace.plans.bookings import match, publish
from millrace.sources.lines import LineSource
from millrace.sources.tables import Namespace
from millrace.sources.topics import POSITION_COLUMN, EnvelopeTopic, Subscription
from millrace.streaming.runner import Schedule, run
from millrace.streaming.sinks import PREVIEW_ROWS

MATCHES_TABLE = "matches"


def files_to_warehouse(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, EnvelopeTopic],
    warehouse: Namespace,
    checkpoint: str,
    subscriptions: Mapping[str, Subscription] | None = None,
    matching: match.Matching = match.DEFAULT_MATCHING,
    schedule: Schedule = match.LIVE,
    preview_rows: int = PREVIEW_ROWS,
) -> None:
    """Publish new ``bookings`` and ``payments`` files, consume the topics, and write cleaned events and ``matches``.

    Each batch of all three outputs is previewed. Pass ``subscriptions`` for brokers that consume a topic through a
    separately named subscription.
    """
    publish_flows = publish.build_envelope_flows(
        sources, topics, Namespace(warehouse.spark, f"{checkpoint}/staging")
    )
    events = [
        decode_envelopes(
            (subscriptions or topics)[name].stream(), spec, keep=[POSITION_COLUMN]
        )
        for name, spec in publish.EVENT_KINDS.items()
    ]
    consume_flow = match.cleaning_and_matching(
        *events, warehouse, [warehouse.table(MATCHES_TABLE)], matching, preview_rows
    )
    run(checkpoint, schedule, *publish_flows, [consume_flow])
