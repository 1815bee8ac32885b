from __future__ import annotations

import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from millrace.operators.joins import interval_join
from millrace.schemas import INT, STRING, TIMESTAMP_NTZ, record
from millrace.sources.catalog import CatalogTable
from millrace.sources.connectors import Connector
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    STATE_STORE_DEFAULTS,
    Flow,
    Schedule,
    run,
)
from tests.support import assert_rows_equal, parse_ts, remove_last_commit, create_df

NOON = parse_ts("2024-03-09 12:00")
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
EVENT_SCHEMA = record(id=STRING, time=TIMESTAMP_NTZ, note=STRING)
TWO_PARTITION_SCHEDULE = Schedule(state_partitions=2)


def create_events_with_position(spark, rows):
    return create_df(spark, record(EVENT_SCHEMA, position=INT), rows)


@pytest.fixture
def numbers(spark, work):
    table = work.table("numbers")
    table.append(spark.range(3))
    return table


def test_batch_replay_is_idempotent_but_new_checkpoint_reprocesses_input(work, numbers):
    def copy_and_count(checkpoint):
        run(
            work.path(checkpoint),
            AVAILABLE_NOW,
            [Flow("copy", numbers.stream(), work.table("copy").append)],
        )
        return work.read("copy").count()

    assert copy_and_count("first") == 3
    remove_last_commit(work.path("first/copy"))
    assert copy_and_count("first") == 3
    assert copy_and_count("second") == 6


def test_downstream_stage_reads_all_upstream_output(spark, work, numbers):
    staging_table = work.table("middle")
    staging_table.create(numbers.read().schema)
    downstream = Flow(
        "second",
        staging_table.stream(),
        Connector("parquet", {"path": work.path("end")}),
    )
    run(
        work.path("checkpoint"),
        AVAILABLE_NOW,
        [Flow("first", numbers.stream(), staging_table.append)],
        [downstream],
    )
    assert_rows_equal(spark.read.parquet(work.path("end")), zip(range(3)))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_one_failing_flow_stops_the_others(spark, work, numbers):
    def fail(batch_df, write_id):
        raise ConnectionError

    flows = [
        Flow("endless", numbers.stream(), work.table("copy").append),
        Flow("failing", numbers.stream(), fail),
    ]
    with pytest.raises(StreamingQueryException):
        run(work.path("checkpoint"), Schedule(trigger_seconds=0.1), flows)
    assert not spark.streams.active


def test_time_limit_stops_unbounded_run_after_current_batch(spark, work, numbers):
    def write_after_delay(batch_df, write_id):
        time.sleep(1)
        work.table("copy").append(batch_df, write_id)

    for _ in ("with input", "without"):
        flows = [Flow("slow", numbers.stream(), write_after_delay)]
        [result] = run(
            work.path("checkpoint"), Schedule(0.1, time_limit_seconds=0), flows
        )
        assert (
            work.read("copy").count() == 3
            and result.hit_time_limit
            and not spark.streams.active
        )


def test_next_run_processes_backlog_left_by_time_limit(spark, work, numbers):
    def write_after_slow_job(batch_df, write_id):
        spark.range(1).selectExpr(
            "java_method('java.lang.Thread', 'sleep', 1000L)"
        ).collect()
        work.table("copy").append(batch_df, write_id)

    def copy_and_count(schedule):
        run(
            work.path("checkpoint"),
            schedule,
            [
                Flow(
                    "busy", numbers.stream(maxFilesPerTrigger="1"), write_after_slow_job
                )
            ],
        )
        return work.read("copy").count()

    assert copy_and_count(Schedule(time_limit_seconds=0)) < 3
    assert copy_and_count(AVAILABLE_NOW) == 3


def generate_deliveries(seed, num_batches=3):
    """Generate (bookings, payments) batches for a few hot keys, with events out of order by less than an hour."""
    rng = random.Random(seed)

    def generate_events(batch_index):
        minutes = range(batch_index * 300 - 55, (batch_index + 1) * 300, 5)
        return [
            (rng.choice("abc"), NOON + timedelta(minutes=rng.choice(minutes)))
            for _ in range(60)
        ]

    return [
        (generate_events(batch_index), generate_events(batch_index))
        for batch_index in range(num_batches)
    ]
