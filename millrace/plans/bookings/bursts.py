"""Alerts for bursts of payment attempts on a single booking, which indicate a stuck checkout."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, pmod

from millrace.functions.timestamps import MICROSECOND, epoch_micros, moved, time_literal
from millrace.operators.joins import lookup_join
from millrace.plans.bookings import DECLINED, LATENESS, SETTLED
from millrace.schemas import BIGINT, PAYMENTS, STRING, TIMESTAMP_NTZ, record
from millrace.session import cached
from millrace.sources.tables import Table, Target, WriteId
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run
from millrace.streaming.table_matching import KEPT_STATE_VERSIONS

log = logging.getLogger(__name__)

BURST_SCHEMA = record(
    booking_id=STRING,
    first_attempt=TIMESTAMP_NTZ,
    last_attempt=TIMESTAMP_NTZ,
    attempts=BIGINT,
    declined=BIGINT,
    settled=BIGINT,
)


@dataclass(frozen=True)
class Bursts:
    """Burst thresholds: a session of ``least_attempts`` or more attempts, each within ``gap`` of the previous one."""

    gap: timedelta = timedelta(minutes=30)
    least_attempts: int = 3
    lateness: timedelta = LATENESS


def sessionize_attempts(attempts: DataFrame, gap: timedelta) -> DataFrame:
    """Group each booking's attempts into sessions, with first and last attempt times and attempt counts.

    Attempts in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated. The window
    functions then process one row per bucket, regardless of how many attempts a booking has.
    """
    micros = epoch_micros("payment_time")
    status = col("payment_status")
    bucket_start = micros - pmod(micros, lit(max(gap // MICROSECOND, 1)))
    buckets = attempts.groupBy("booking_id", bucket_start).agg(
        F.min("payment_time").alias("first_attempt"),
        F.max("payment_time").alias("last_attempt"),
        count("*").alias("attempts"),
        count_if(status == DECLINED).alias("declined"),
        count_if(status == SETTLED).alias("settled"),
    )
    window_spec = Window.partitionBy("booking_id").orderBy("first_attempt")
    with_gaps = buckets.withColumn(
        "pause", col("first_attempt") - lag("last_attempt").over(window_spec)
    )
    sessionized = with_gaps.withColumn(
        "session", count_if(col("pause") > gap).over(window_spec)
    )
    bounds = F.min("first_attempt").alias("first_attempt"), F.max("last_attempt").alias(
        "last_attempt"
    )
    counts = [F.sum(name).alias(name) for name in ("attempts", "declined", "settled")]
    return (
        sessionized.groupBy("booking_id", "session")
        .agg(*bounds, *counts)
        .drop("session")
    )


def alert_bursts(
    payments: DataFrame,
    alerts: Target,
    checkpoint: str,
    config: Bursts = Bursts(),
    final: bool = False,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Append one alert per burst once the watermark closes its session. Duplicate rows are counted once.

    State retains only attempts in open sessions. A ``final`` run signals the end of input and closes all sessions.
    """
    state = Table(
        payments.sparkSession,
        f"{checkpoint}/alert_bursts/open",
        keep_replaced=KEPT_STATE_VERSIONS,
    )
    state.create(PAYMENTS.schema)
    alerts.create(BURST_SCHEMA)
    event_time = col("payment_time")
    is_burst = col("attempts") >= config.least_attempts

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        if state.last_batch().includes(write_id):
            return
        prev_watermark = state.notes().get("cutoff")
        is_late = coalesce(event_time <= time_literal(prev_watermark), lit(False))
        with cached(batch):
            max_event_time, late_count = batch.agg(
                F.max(event_time), count_if(is_late)
            ).first()
            if late_count:
                log.warning(
                    "Batch %d: %d attempts came too late and were dropped.",
                    write_id.number,
                    late_count,
                )
            if max_event_time is None:
                return
            watermark = max(
                moved(max_event_time, -config.lateness),
                (
                    datetime.fromisoformat(prev_watermark)
                    if prev_watermark
                    else datetime.min
                ),
            )
            attempts = state.read().unionByName(batch.where(~is_late)).distinct()
            is_closed = col("last_attempt") + lit(config.gap) <= time_literal(watermark)
            with cached(sessionize_attempts(attempts, config.gap)) as sessions:
                alerts.append(sessions.where(is_closed & is_burst), write_id)
                open_sessions = (
                    sessions.where(~is_closed)
                    .groupBy("booking_id")
                    .agg(F.min("first_attempt").alias("since"))
                )
                open_attempts = lookup_join(
                    attempts, open_sessions, ["booking_id"], "inner"
                ).where(event_time >= col("since"))
                metadata = {"cutoff": watermark.isoformat(), "writer": write_id.writer}
                state.replace(open_attempts.drop("since"), write_id, lambda: metadata)

    valid_payments = payments.select(*PAYMENTS.schema.names).dropna(
        subset=["booking_id", "payment_time"]
    )
    run(checkpoint, schedule, [Flow("alert_bursts", valid_payments, process_batch)])
    if final and (writer := state.notes().get("writer")):
        final_write_id = WriteId(f"{writer}-end", state.last_batch().version)
        alerts.append(
            sessionize_attempts(state.read(), config.gap).where(is_burst),
            final_write_id,
        )
        state.replace(state.read().limit(0))
