"""Tests for streaming jobs fed incrementally, with a restart and a micro-batch replay between deliveries."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from millrace.operators.ordering import ROW_POSITION, with_row_position
from millrace.plans.bookings import bursts, monitor
from millrace.plans.bookings import queries as booking_queries
from millrace.plans.registry import equivalent_sql
from millrace.plans.retail import live_totals
from millrace.plans.retail import queries as retail_queries
from millrace.schemas import BOOKINGS, ENVELOPE, PAYMENTS, STRING, record
from millrace.sources.datasets import Dataset
from millrace.streaming.runner import run
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    remove_last_commit,
    get_physical_plan,
)
from tests.test_bookings import minute, payments

NUM_DELIVERIES = 3


@pytest.fixture
def in_deliveries(spark, work, data_dir) -> Callable:
    """Return a runner that appends each table in thirds, in arrival order, and runs the job after each delivery."""

    def run_incrementally(
        table_names: list[str], flow_name: str, job: Callable[[Dataset, str], object]
    ) -> None:
        source = Dataset(spark, data_dir)
        delivered = Dataset(spark, work.path("delivered"))
        for delivery_index in range(NUM_DELIVERIES):
            for name in table_names:
                df = with_row_position(source.read(name))
                delivery_df = df.where(
                    floor(col(ROW_POSITION) * NUM_DELIVERIES / df.count())
                    == delivery_index
                )
                delivery_df.drop(ROW_POSITION).write.mode("append").parquet(
                    delivered.path(name)
                )
            if delivery_index:
                remove_last_commit(work.path(f"checkpoint/{flow_name}"))
            job(delivered, work.path("checkpoint"))

    return run_incrementally


def test_incremental_booking_statuses_match_sql(work, data_dir, in_deliveries):
    def run_job(dataset, checkpoint):
        monitor.keep_status(
            dataset.stream("payments"), work.table("status"), checkpoint
        )

    in_deliveries(["payments"], "keep_status", run_job)
    assert_matches_sql(
        work.read("status"),
        equivalent_sql(booking_queries.stream_booking_status),
        data_dir,
    )


def test_incremental_hourly_totals_match_sql(spark, work, data_dir, in_deliveries):
    def run_job(dataset, checkpoint):
        stores_df = Dataset(spark, data_dir).read("retail_stores")
        live_totals.update_hourly_totals(
            dataset.stream("retail_transactions"), stores_df, work, checkpoint
        )

    in_deliveries(["retail_transactions"], "hourly_totals", run_job)
    assert_matches_sql(
        work.read("hourly_totals"),
        equivalent_sql(retail_queries.stream_hourly_revenue),
        data_dir,
    )


def test_session_spans_batches_and_restarts_and_is_emitted_when_closed(spark, work):
    def run_alerts(*attempts, final=False):
        work.table("in").append(payments(spark, *attempts))
        bursts.alert_bursts(
            work.table("in").stream(),
            work.table("alerts"),
            work.path("checkpoint"),
            final=final,
        )
        remove_last_commit(work.path("checkpoint/alert_bursts"))
        return work.read("alerts")

    first_alert = ("a", minute(0), minute(60), 3, 2, 1)
    second_alert = ("a", minute(91), minute(93), 3, 3, 0)
    assert_rows_equal(
        run_alerts(("a", 0, "Declined"), ("a", 60, "Settled"), ("a", 60, "Settled")), []
    )
    assert_rows_equal(
        run_alerts(("a", 30, "Declined"), ("a", 91, "Declined"), ("b", 149, "Opened")),
        [],
    )
    assert_rows_equal(
        run_alerts(("b", 150, "Opened"), ("a", 92, "Declined"), ("a", 61, "Too late")),
        [first_alert],
    )
    assert work.read("checkpoint/alert_bursts/open").agg(F.min("payment_time")).first()[
        0
    ] == minute(91)
    assert_rows_equal(
        run_alerts(("a", 93, "Declined"), final=True), [first_alert, second_alert]
    )
    assert_rows_equal(run_alerts(final=True), [first_alert, second_alert])


def test_hourly_activity_pushes_down_time_filters(spark, data_dir):
    plan = get_physical_plan(booking_queries.booking_hourly_activity(spark, data_dir))
    assert (
        "GreaterThanOrEqual(booking_time," in plan
        and "GreaterThanOrEqual(payment_time," in plan
    )


def test_previous_sale_quantity_scans_each_table_once(spark, data_dir):
    result_df = retail_queries.previous_sale_quantity(spark, data_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 3, final_plan
