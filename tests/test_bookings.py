"""Tests for the booking jobs on small hand-written inputs. Malformed lines and payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import avg, col, expr, lit, log, when

from millrace.operators.messages import (
    format_envelopes,
    encode_envelopes,
    encode_json_messages,
)
from millrace.plans.bookings import (
    analysis,
    consume,
    decline_model,
    export,
    monitor,
    publish,
    queries,
)
from millrace.schemas import BOOKINGS, ENVELOPE, PAYMENTS
from millrace.sources.datasets import Dataset
from millrace.sources.formats import JSON_LINES
from millrace.sources.lines import TextFileSource
from millrace.sources.topics import TableBackedTopic
from millrace.streaming.runner import Schedule
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_ts,
    write_landing_file,
    remove_last_commit,
    create_df,
)

TWO_PARTITION_SCHEDULE = Schedule(state_partitions=2)


def minute(offset):
    return parse_ts("2024-03-10 00:00") + timedelta(minutes=offset)


def bookings(spark, *rows):
    return create_df(
        spark,
        BOOKINGS.schema,
        [
            (booking_id, "C", "F", minute(offset), "A", "B", 1.0)
            for booking_id, offset in rows
        ],
    )


def payments(spark, *rows):
    attempts = [
        (f"{booking_id}@{offset}", booking_id, minute(offset), "Card", status)
        for booking_id, offset, status in rows
    ]
    return create_df(spark, PAYMENTS.schema, attempts)


def test_validated_messages_include_header_and_record_key(spark, work, tmp_path):
    valid_record = {"payment_id": "P1", "booking_id": "B1"}
    write_landing_file(
        tmp_path / "in",
        "a.json",
        [valid_record, {}, {"payment_id": 1}, {"tip": 1}, "{", ""],
    )
    topic = TableBackedTopic(spark, work.path("topic"))
    source = TextFileSource(spark, str(tmp_path / "in"))
    assert publish.publish_validated(
        {"payments": source}, {"payments": topic}, work
    ) == {"payments": (2, 3)}
    header = b"\x00\x00\x00\x00\x04"
    published_df = topic.read().select("message_key", "payload")
    assert_rows_equal(
        published_df,
        [(b"P1", header + json.dumps(valid_record).encode()), (None, header + b"{}")],
    )
    rejected_df = work.read("payments").select("reason", "bad_field")
    assert_rows_equal(
        rejected_df,
        [("wrong_type", "payment_id"), ("extra_field", "tip"), ("not_object", None)],
    )


def test_staging_keeps_latest_files_and_publishing_is_idempotent(spark, work, tmp_path):
    topic = TableBackedTopic(spark, work.path("topic"), ENVELOPE)
    source = TextFileSource(spark, str(tmp_path / "in"))
    for booking_id in ("a", "b", None):
        if booking_id:
            write_landing_file(
                tmp_path / "in",
                f"{booking_id}.json",
                [f'{{"booking_id": "{booking_id}", "origin": "", "price": 9.90}}'],
            )
        publish.publish_envelopes(
            {"bookings": source}, {"bookings": topic}, work, work.path("checkpoint")
        )
        remove_last_commit(work.path("checkpoint/stage_bookings"))
    assert_rows_equal(
        work.table("bookings", JSON_LINES).read().select("message_key"), [(b"b",)]
    )
    common_attributes = "customer_id=null;flight_id=null;event_timestamp=null;origin=;destination=null;price=9.90"
    published_df = format_envelopes(topic.read(), "bookings").select("attribute_text")
    assert_rows_equal(
        published_df,
        [(f"booking_id={booking_id};{common_attributes}",) for booking_id in "ab"],
    )


def test_body_only_messages_are_recovered_or_quarantined(spark, work):
    topic = TableBackedTopic(spark, work.path("topic"), ENVELOPE)
    body = b'{"booking_id": "B1"}'
    messages = [
        (body, None),
        (body, {}),
        (body, {"x": []}),
        (b"{}", None),
        (b'{"booking_id": "\xff"}', None),
        (None, None),
    ]
    topic.publish(
        create_df(
            spark,
            ENVELOPE,
            [
                (i, None, None, payload, None, attributes)
                for i, (payload, attributes) in enumerate(messages)
            ],
        )
    )
    for _ in range(2):
        consume.recover_body_only(
            topic,
            work.table("recovered"),
            work.table("quarantine"),
            work.path("checkpoint"),
        )
        remove_last_commit(work.path("checkpoint/recover_body_only"))
    assert_rows_equal(
        work.read("recovered").select("message_id", "booking_id"),
        [(0, "B1"), (1, "B1")],
    )
    rejected_df = work.read("quarantine").select("message_id", "reason")
    assert_rows_equal(
        rejected_df, [(3, "no_key"), (4, "not_object"), (5, "not_object")]
    )


def test_join_state_retains_bookings_across_restart_when_payments_lag(spark, work):
    def append_and_export(new_bookings, new_payments):
        work.table("booked").append(bookings(spark, *new_bookings))
        work.table("paid").append(payments(spark, *new_payments))
        streams = work.table("booked").stream(), work.table("paid").stream()
        return export.export_new_matches(
            *streams,
            work.path("csv"),
            work.path("checkpoint"),
            schedule=TWO_PARTITION_SCHEDULE,
        )

    append_and_export([("a", 0), ("b", 1000), ("c", 9000)], [("a", 5, "")])
    append_and_export([], [("b", 1060, None)])
    exported_df = (
        append_and_export([], [])
        .read()
        .select("payment_id", "payment_status", "run_no")
    )
    assert_rows_equal(exported_df, [("a@5", "", 1), ("b@1060", None, 2)])


def test_unpaid_alert_is_emitted_once_after_one_hour_deadline(spark, work):
    def run_alert_job(new_bookings, new_payments, final=False):
        work.table("booked").append(bookings(spark, *new_bookings))
        work.table("paid").append(payments(spark, *new_payments))
        streams = work.table("booked").stream(), work.table("paid").stream()
        monitor.alert_unpaid(
            *streams,
            work.table("alerts"),
            work.path("checkpoint"),
            final=final,
            schedule=TWO_PARTITION_SCHEDULE,
        )
        remove_last_commit(work.path("checkpoint/alert_unpaid"))
        return sorted(row.booking_id for row in work.read("alerts").collect())

    booking_rows = [
        ("declined", 0),
        ("declined", 0),
        ("too late", 0),
        ("on the dot", 0),
        ("waits", 290),
        ("last", 300),
    ]
    payment_rows = [
        ("declined", 5, "Declined"),
        ("too late", 61, "Settled"),
        ("on the dot", 60, "Settled"),
    ]
    assert run_alert_job(
        booking_rows, [*payment_rows, ("unknown", 300, "Settled")]
    ) == ["declined", "too late"]
    assert run_alert_job([], [("waits", 340, "Settled")], final=True) == [
        "declined",
        "last",
        "too late",
    ]
    assert run_alert_job([], [], final=True) == ["declined", "last", "too late"]


def test_alerts_are_emitted_when_no_payment_settles(spark, work):
    work.table("booked").append(bookings(spark, ("a", 0), ("b", 600)))
    work.table("paid").append(
        payments(spark, ("a", 5, "Declined"), ("b", 605, "Declined"))
    )
    streams = work.table("booked").stream(), work.table("paid").stream()
    monitor.alert_unpaid(
        *streams,
        work.table("alerts"),
        work.path("checkpoint"),
        schedule=TWO_PARTITION_SCHEDULE,
    )
    assert_rows_equal(work.read("alerts"), [("a", minute(0), minute(60))])


def test_out_of_order_payment_does_not_overwrite_newer_status(spark, work):
    for attempt in (("a", 30, "Declined"), ("a", 10, "Settled"), ("a", 30, None)):
        work.table("paid").append(payments(spark, attempt))
        status_table = monitor.keep_status(
            work.table("paid").stream(), work.table("status"), work.path("checkpoint")
        )
        remove_last_commit(work.path("checkpoint/keep_status"))
    assert_rows_equal(
        status_table.read(),
        [("a", "a@30", minute(30), "Card", "Declined", minute(10), True)],
    )


def test_customer_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    customer_counts = {"few": 3, "some": 900, "many": 60_000}
    routes_df = create_df(
        spark, "origin string, size int", customer_counts.items()
    ).selectExpr(
        "origin",
        "'B' AS destination",
        "TIMESTAMP_NTZ '2024-01-02' AS booking_time",
        "explode(sequence(1, size)) AS n",
    )
    bookings_df = routes_df.withColumn("customer_id", expr("IF(n = 1, '', string(n))"))

    def collect_estimates(df):
        return dict(
            analysis.estimate_route_customers(df)
            .select("origin", "approx_customers")
            .collect()
        )

    baseline = collect_estimates(bookings_df)
    assert baseline == pytest.approx(customer_counts, rel=0.03)
    assert collect_estimates(bookings_df.union(bookings_df).repartition(7)) == baseline
    assert collect_estimates(
        bookings_df.withColumn("customer_id", lit(None).cast("string"))
    ) == dict.fromkeys(customer_counts, 0)


def test_customer_estimates_are_exact_for_low_cardinality_routes(spark, data_dir):
    exact_sql = """SELECT origin, destination, date_trunc('month', booking_time)::DATE AS month_start,
                      count(*) AS booking_rows, count(DISTINCT customer_id) AS approx_customers
               FROM bookings WHERE COLUMNS(['origin', 'destination', 'booking_time']) IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        queries.approx_route_customers(spark, data_dir), exact_sql, data_dir
    )


def test_decline_model_outperforms_base_rate_on_held_out_attempts(spark, data_dir):
    cutoff = date(2024, 5, 1)
    payment_rows = Dataset(spark, data_dir).read("payments").collect()
    attempts = {
        row
        for row in payment_rows
        if None not in tuple(row) and row.payment_status in ("Settled", "Declined")
    }
    train_labels = [
        row.payment_status == "Declined"
        for row in attempts
        if row.payment_time.date() < cutoff
    ]
    scored_df = queries.payment_decline_model(spark, data_dir, cutoff)
    assert_rows_equal(
        scored_df.drop("decline_probability"),
        [row for row in attempts if row.payment_time.date() >= cutoff],
    )

    def compute_log_loss(probability):
        likelihood = when(col("payment_status") == "Declined", probability).otherwise(
            1 - probability
        )
        return scored_df.agg(avg(-log(likelihood))).first()[0]

    assert compute_log_loss(col("decline_probability")) < 0.95 * compute_log_loss(
        sum(train_labels) / len(train_labels)
    )


@pytest.mark.parametrize(
    "statuses, low, high", [([], 0.5, 0.5), (["Settled"] * 20, 1e-6, 0.2)]
)
def test_decline_model_handles_empty_or_single_class_training_data(
    spark, work, statuses, low, high
):
    bookings_df = bookings(spark, ("a", 0), ("a", 1))
    decline_model.train(
        payments(
            spark, *(("a", offset, status) for offset, status in enumerate(statuses))
        ),
        bookings_df,
        work.path("model"),
    )
    [prediction] = decline_model.score(
        payments(spark, ("a", 9, "Declined")), bookings_df, work.path("model")
    ).collect()
    assert low <= prediction.decline_probability <= high
