"""Start, await and stop streaming queries."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from millrace.session import get_shuffle_partitions
from millrace.sources.connectors import Connector
from millrace.sources.storage import JobStateStore
from millrace.sources.tables import WriteId

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, WriteId], None]

# Use RocksDB to keep state on executor disks instead of the JVM heap, with changelog checkpointing for recovery.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_INTERVAL_SECONDS = 0.2
_FINAL_PROGRESS_TIMEOUT_SECONDS = 60
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger settings and stop conditions for a job's streaming queries.

    By default, queries process all available data and stop. With ``trigger_seconds`` they trigger at that interval and
    run indefinitely, unless ``until_idle`` is set. After ``time_limit_seconds`` they stop as soon as the current
    micro-batch completes. ``state_partitions`` is the number of state store partitions and cannot be changed after the
    first run.
    """

    trigger_seconds: float | None = None
    time_limit_seconds: float | None = None
    state_partitions: int | None = None
    until_idle: bool = False


AVAILABLE_NOW = Schedule()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its sink: a connector, or a handler called with each micro-batch and its write ID.

    ``name`` is also used as the flow's subdirectory in the job's checkpoint directory.
    """

    name: str
    rows: DataFrame
    sink: BatchHandler | Connector


class FlowResult(NamedTuple):
    """The result of a flow run: the stopped query, the number of late rows dropped, and whether it timed out."""

    query: StreamingQuery
    late_rows: int
    hit_time_limit: bool


def run(
    checkpoint_dir: str, schedule: Schedule, *stages: Sequence[Flow]
) -> list[FlowResult]:
    """Run a job's flows according to the schedule and return a result for each flow.

    Later stages read the output of earlier ones. Stages run sequentially with an available-now trigger and
    concurrently with a processing-time trigger. If any flow fails, all are stopped and the exception is raised.
    """
    time_limit = schedule.time_limit_seconds
    deadline = float("inf") if time_limit is None else time.monotonic() + time_limit
    queries: list[StreamingQuery] = []
    timed_out: list[StreamingQuery] = []
    with _LateRowsListener.watching(
        [flow for stage in stages for flow in stage]
    ) as listener:
        try:
            for stage in stages:
                stage_start = len(queries)
                for flow in stage:
                    queries.append(
                        start(flow, checkpoint_dir, schedule, listener.name_for(flow))
                    )
                if schedule.trigger_seconds is None:
                    timed_out += _await_queries(queries[stage_start:], deadline)
            if schedule.trigger_seconds is not None and schedule.until_idle:
                for query in queries:
                    query.processAllAvailable()
            elif schedule.trigger_seconds is not None:
                timed_out += _await_queries(queries, deadline)
        finally:
            for query in queries:
                query.stop()
        if timed_out:
            log.warning(
                "The time limit of %s seconds ended the run. The next run takes up what is left.",
                time_limit,
            )
        return [
            FlowResult(query, listener.total(query), query in timed_out)
            for query in queries
        ]


def start(
    flow: Flow,
    checkpoint_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Start a flow's streaming query, resuming from its checkpoint if one exists."""
    spark = flow.rows.sparkSession
    flow_dir = f"{checkpoint_dir}/{flow.name}"
    if isinstance(flow.sink, Connector):
        writer = (
            flow.sink.shape(flow.rows)
            .writeStream.format(flow.sink.format)
            .options(**flow.sink.options)
        )
    else:
        writer = flow.rows.writeStream.foreachBatch(
            _with_write_ids(flow.sink, _get_or_create_writer_name(spark, flow_dir))
        )
    if schedule.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(schedule.trigger_seconds * 1000)} milliseconds"
        )
    with _apply_state_store_defaults(spark, schedule):
        return writer.option("checkpointLocation", flow_dir).start(queryName=name)


class _LateRowsListener(StreamingQueryListener):
    """Counts and logs rows dropped by watermarks after each micro-batch, since Spark only retains recent progress."""

    def __init__(self) -> None:
        self._prefix = uuid.uuid4().hex
        self._totals: Counter[str] = Counter()
        self._ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)
        self._lock = threading.Lock()

    @classmethod
    @contextmanager
    def watching(cls, flows: Sequence[Flow]) -> Iterator[_LateRowsListener]:
        listener = cls()
        managers = [
            flow.rows.sparkSession.streams for flow in flows if listener.name_for(flow)
        ][:1]
        for manager in managers:
            manager.addListener(listener)
        try:
            yield listener
        finally:
            for manager in managers:
                manager.removeListener(listener)

    def name_for(self, flow: Flow) -> str | None:
        """Return the query name that identifies the flow's progress events, or None if it has no watermark."""
        has_watermark = (
            "EventTimeWatermark"
            in flow.rows._jdf.queryExecution().analyzed().toString()
        )
        return f"{self._prefix}-{flow.name}" if has_watermark else None

    def total(self, query: StreamingQuery) -> int:
        """Return the number of late rows dropped by a stopped query.

        Listener events arrive in order but asynchronously, so this waits for the query's termination event.
        """
        if query.name and not self._end_of(query.runId).wait(
            _FINAL_PROGRESS_TIMEOUT_SECONDS
        ):
            log.warning(
                "Spark's last reports are overdue, so the count of late rows may be too low."
            )
        return self._totals[query.name]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        n_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if n_dropped and (progress.name or "").startswith(self._prefix):
            self._totals[progress.name] += n_dropped
            log.warning(
                "Batch %d: %d rows came too late and were dropped.",
                progress.batchId,
                n_dropped,
            )

    def onQueryTerminated(self, event) -> None:
        self._end_of(event.runId).set()

    def _end_of(self, run_id: object) -> threading.Event:
        with self._lock:
            return self._ended[str(run_id)]


def _with_write_ids(
    handler: BatchHandler, writer_name: str
) -> Callable[[DataFrame, int], None]:
    return lambda batch_df, batch_id: handler(batch_df, WriteId(writer_name, batch_id))


def _get_or_create_writer_name(spark: SparkSession, flow_dir: str) -> str:
    """Return the writer name stored in the checkpoint, creating one if needed.

    Batch IDs restart at 0 in a new checkpoint, so each checkpoint needs its own writer name.
    """
    store = JobStateStore(spark, f"{flow_dir}/writer")
    if not (state := store.load()):
        store.save(state := {"name": uuid.uuid4().hex})
    return state["name"]


@contextmanager
def _apply_state_store_defaults(
    spark: SparkSession, schedule: Schedule
) -> Iterator[None]:
    """Temporarily set the state partition count and apply defaults for unset state store configs.

    A query copies the session config when it starts, so the original values can be restored afterwards.
    """
    with _query_start_lock:
        query_conf = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        query_conf["spark.sql.shuffle.partitions"] = str(
            schedule.state_partitions or get_shuffle_partitions(spark)
        )
        original_conf = {key: spark.conf.get(key, None) for key in query_conf}
        for key, value in query_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _await_queries(
    queries: Sequence[StreamingQuery], deadline: float
) -> list[StreamingQuery]:
    """Wait for the queries to terminate. Stop and return any that are still running at the deadline."""
    running = list(queries)
    while running := [
        query for query in running if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
    ]:
        if time.monotonic() >= deadline:
            for query in running:
                _stop_after_batch(query)
            break
    return running


def _stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query after its current micro-batch completes.

    Interrupting a batch would be safe, but a batch that always exceeds the time limit would then never complete.
    """
    last_timestamp = _get_last_trigger_timestamp(query)
    while query.isActive and _get_last_trigger_timestamp(query) == last_timestamp:
        if last_timestamp is not None and not query.status["isTriggerActive"]:
            break
        query.awaitTermination(_POLL_INTERVAL_SECONDS)
    # Check for errors first: stop() may interrupt the next batch, which Spark can also report as a failure.
    if error := query.exception():
        raise error
    query.stop()


def _get_last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return None if progress is None else progress.timestamp
