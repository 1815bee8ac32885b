"""Streaming payment monitoring: unpaid booking alerts and the current payment status of each booking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from millrace.functions.timestamps import MICROSECOND
from millrace.plans.bookings import LATENESS, PAYMENT_WINDOW, SETTLED
from millrace.schemas import STRING, TIMESTAMP_NTZ, record
from millrace.sources.incremental import ExtractRun, IncrementalExtract
from millrace.sources.keyed_tables import BUCKETS, KeyedTable
from millrace.sources.tables import Namespace, Table, Target, WriteId
from millrace.streaming.landing import EventTable
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run
from millrace.streaming.table_matching import KEPT_STATE_VERSIONS, TableMatcher

ALERT_SCHEMA = record(
    booking_id=STRING, booking_time=TIMESTAMP_NTZ, deadline=TIMESTAMP_NTZ
)
# Sort key for selecting a booking's latest payment. The columns after payment_time break ties.
_LATEST_PAYMENT_COLUMNS = (
    "payment_time",
    "payment_id",
    "payment_status",
    "payment_method",
)


def alert_unpaid(
    bookings: DataFrame,
    payments: DataFrame,
    alerts: Target,
    checkpoint: str,
    lateness: timedelta = LATENESS,
    window: timedelta = PAYMENT_WINDOW,
    final: bool = False,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Append one alert for each booking that has no settled payment by its ``deadline``.

    A booking is evaluated once both streams have passed its deadline by the allowed lateness. A ``final`` run signals
    the end of input and evaluates all pending bookings.
    """
    state = Namespace(bookings.sparkSession, f"{checkpoint}/alert_unpaid")
    alerts.create(ALERT_SCHEMA)

    def build_state_table(time_col: str) -> EventTable:
        schema = record(booking_id=STRING, **{time_col: TIMESTAMP_NTZ})
        path = state.path(f"waiting/{time_col}")
        return EventTable(
            state.spark,
            path,
            schema,
            ["booking_id"],
            time_col,
            lateness,
            keep_replaced=KEPT_STATE_VERSIONS,
        )

    matcher = TableMatcher(
        build_state_table("booking_time"),
        build_state_table("payment_time"),
        "booking_id",
        window,
        keep_history=False,
    )
    cursor = IncrementalExtract(
        state.spark, state.path("decided"), "booking_time", first_cursor=datetime.min
    )

    def write_alerts(extract_run: ExtractRun) -> None:
        unpaid = matcher.unpaired(
            extract_run.cursor_before + MICROSECOND, extract_run.cursor_after
        )
        alerts.append(
            unpaid.withColumn("deadline", col("booking_time") + lit(window)),
            extract_run.write_id,
        )

    def evaluate_due_bookings(_: WriteId | None = None) -> None:
        cursor.advance(matcher.complete_through, write_alerts)

    valid_bookings = bookings.select("booking_id", "booking_time").dropna()
    # Unsettled attempts get a null join key, so they advance the watermark without matching a booking.
    settled_booking_id = when(
        col("payment_status") == SETTLED, col("booking_id")
    ).alias("booking_id")
    attempts = payments.select(settled_booking_id, "payment_time").dropna(
        subset=["payment_time"]
    )
    evaluate_due_bookings()
    run(
        checkpoint,
        schedule,
        [
            matcher.landing(
                "alert_unpaid", valid_bookings, attempts, evaluate_due_bookings
            )
        ],
    )
    if final:
        cursor.advance(lambda: datetime.max, write_alerts)


def keep_status(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
    num_buckets: int = BUCKETS,
) -> KeyedTable:
    """Upsert each booking's latest payment, ``first_payment_time`` and ``ever_settled`` flag.

    Payments are compared by event time, so the result is independent of arrival order.
    """
    updates = payments.dropna(subset=["booking_id", "payment_time"]).select(
        "booking_id",
        "payment_id",
        "payment_time",
        "payment_method",
        "payment_status",
        col("payment_time").alias("first_payment_time"),
        col("payment_status").eqNullSafe(SETTLED).alias("ever_settled"),
    )
    status_table = KeyedTable(
        table.spark,
        table.path,
        updates.schema,
        ["booking_id"],
        _combine_statuses,
        num_buckets,
    )
    run(checkpoint, schedule, [Flow("keep_status", updates, status_table.merge)])
    return status_table


def _combine_statuses(statuses: DataFrame) -> DataFrame:
    combined = statuses.groupBy("booking_id").agg(
        F.max(struct(*_LATEST_PAYMENT_COLUMNS)).alias("latest"),
        F.min("first_payment_time").alias("first_payment_time"),
        bool_or("ever_settled").alias("ever_settled"),
    )
    return combined.select("*", "latest.*").select(*statuses.columns)
