"""Quarantine invalid records with their raw input and a rejection reason, so they neither fail a job nor get lost."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from millrace.session import cached

# Holds the rejection reason; null for valid rows.
REASON_COLUMN = "reason"
REJECTED_LINE_COLUMNS = ("line_id", "file_name", "line_text", REASON_COLUMN)
REJECTED_MESSAGE_COLUMNS = (
    "message_id",
    "published_at",
    "message_key",
    "payload",
    REASON_COLUMN,
)


class Tally(NamedTuple):
    """The number of rows routed to the target and to quarantine."""

    accepted: int
    rejected: int


def route_records(
    validated_df: DataFrame,
    accept: Callable[[DataFrame], None],
    reject: Callable[[DataFrame], None],
    evidence: Sequence[str] = (),
) -> Tally:
    """Pass rows with a non-null ``reason`` to ``reject``, then the rest to ``accept``, reading the input only once.

    Rejected rows go first so that a failed run leaves the target unchanged. The ``evidence`` columns, such as the raw
    line, are set to null for valid rows to avoid caching them in both raw and parsed form.
    """
    validated_df = validated_df.withColumns(
        {name: when(isnotnull(REASON_COLUMN), col(name)) for name in evidence}
    )
    with cached(validated_df):
        total_count, rejected_count = validated_df.agg(
            count("*"), count(REASON_COLUMN)
        ).first()
        reject(validated_df.where(isnotnull(REASON_COLUMN)))
        accept(validated_df.where(isnull(REASON_COLUMN)).drop(REASON_COLUMN))
    return Tally(total_count - rejected_count, rejected_count)
