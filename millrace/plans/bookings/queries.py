"""Booking jobs and reports over a dataset directory. Jobs write to a new namespace in the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, to_date
from pyspark.sql.types import StructType

from millrace.functions.text import surrogate_key
from millrace.functions.timestamps import time_literal
from millrace.operators.joins import join_after
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    field_count,
    with_json_object,
)
from millrace.operators.messages import format_envelopes
from millrace.operators.reshape import pivot, pivot_columns, union_all
from millrace.operators.series import histogram
from millrace.plans.bookings import (
    DECLINED,
    PAYMENT_STATUSES,
    analysis,
    bursts,
    consume,
    decline_model,
    export,
    flow,
    monitor,
    publish,
)
from millrace.schemas import ENVELOPE, MATCH, MESSAGE, PAYMENTS
from millrace.sources.datasets import Dataset
from millrace.sources.tables import Namespace
from millrace.sources.topics import TableBackedTopic
from millrace.streaming.runner import AVAILABLE_NOW


def bookings_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the booking and payment files as keyed JSON and return the messages with their field counts."""
    scratch = Namespace.scratch(spark, "bookings-publish")
    sources, topics = _create_folders_and_topics(
        Dataset(spark, data_dir), scratch, MESSAGE
    )
    publish.publish_json(sources, topics, scratch.namespace("quarantine"))
    messages = with_json_object(
        union_all(_read_topic_as_text(topic, name) for name, topic in topics.items()),
        "payload",
    )
    return messages.withColumn("field_count", field_count()).drop(JSON_OBJECT_COLUMN)


def bookings_publish_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lines that match their topic's schema and return the validation result for every line."""
    scratch = Namespace.scratch(spark, "bookings-validate")
    sources, topics = _create_folders_and_topics(
        Dataset(spark, data_dir), scratch, MESSAGE
    )
    quarantine = scratch.namespace("quarantine")
    publish.publish_validated(sources, topics, quarantine)
    valid_df = union_all(
        _read_topic_as_text(topic, name) for name, topic in topics.items()
    ).withColumn("reason", lit("valid"))
    rejected_df = union_all(
        quarantine.read(name).withColumn("topic", lit(name)) for name in topics
    )
    lines = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines.selectExpr(
        "line_id", "topic", "reason AS verdict", "bad_field", "message_key"
    )


def bookings_publish_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and publish the booking and payment files as envelopes, and return the envelopes from both topics."""
    scratch = Namespace.scratch(spark, "bookings-envelopes")
    sources, topics = _create_folders_and_topics(
        Dataset(spark, data_dir), scratch, ENVELOPE
    )
    publish.publish_envelopes(
        sources, topics, scratch.namespace("staging"), scratch.path("checkpoint")
    )
    return union_all(
        format_envelopes(topic.read(), name) for name, topic in topics.items()
    )


def payments_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored payments as keyed JSON and return the topic's messages."""
    topic = TableBackedTopic(
        spark, Namespace.scratch(spark, "payments-republish").path("topic")
    )
    publish.republish(PAYMENTS, Dataset(spark, data_dir).read("payments"), topic)
    return _read_topic_as_text(topic, PAYMENTS.name).select("message_key", "payload")


def bookings_registry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the booking messages that have a schema registry header."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "bookings-inspect")
    consume.inspect_framed(
        dataset.messages("bookings_registry"),
        scratch.table("decoded"),
        scratch.path("checkpoint"),
    )
    return scratch.read("decoded")


def bookings_body_only_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the bookings that were sent with only a JSON body."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "bookings-recover")
    recovered = scratch.table("recovered")
    quarantine = scratch.table("quarantine")
    consume.recover_body_only(
        dataset.envelopes("bookings"), recovered, quarantine, scratch.path("checkpoint")
    )
    return recovered.read()


def stream_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment stream to completion and return alerts for bursts of attempts on a single booking."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "payment-bursts")
    bursts.alert_bursts(
        dataset.stream("payments"),
        scratch.table("alerts"),
        scratch.path("checkpoint"),
        final=True,
    )
    return scratch.read("alerts")


def stream_unpaid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the booking and payment streams to completion and return alerts for unpaid bookings."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "bookings-unpaid")
    bookings = dataset.stream("bookings")
    payments = dataset.stream("payments")
    monitor.alert_unpaid(
        bookings,
        payments,
        scratch.table("alerts"),
        scratch.path("checkpoint"),
        final=True,
    )
    return scratch.read("alerts")


def stream_booking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payments into a table of each booking's current status and return its contents."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "bookings-status")
    return monitor.keep_status(
        dataset.stream("payments"), scratch.table("status"), scratch.path("checkpoint")
    ).read()


def bookings_payments_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bookings with all their payments as CSV and read the files back."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "bookings-export")
    return export.export_all(
        dataset.read("bookings"), dataset.read("payments"), scratch.path("export")
    ).read()


def bookings_paid_afterwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to its payments made at or after the booking time, with no upper time bound."""
    dataset = Dataset(spark, data_dir)
    bookings = dataset.read("bookings")
    payments = dataset.read("payments")
    return join_after(
        bookings,
        payments,
        "booking_id",
        "booking_time",
        "payment_time",
        "payment_booking_id",
    )


def payment_booking_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its booking time and payment deadline."""
    dataset = Dataset(spark, data_dir)
    return analysis.with_payment_deadlines(
        dataset.read("payments"), dataset.read("bookings")
    )


def payment_status_pivot(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = PAYMENT_STATUSES
) -> DataFrame:
    """Return payment counts pivoted by status, plus the decline rate, per day and payment method."""
    payments = Dataset(spark, data_dir).read("payments")
    group_cols = [to_date("payment_time").alias("payment_date"), "payment_method"]
    decline_rate_cols = pivot_columns(
        "payment_status", [DECLINED], aggregate=avg, prefix="avg_"
    )
    return pivot(
        payments,
        group_cols,
        "payment_status",
        statuses,
        *decline_rate_cols,
        prefix="n_",
    )


def booking_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Count bookings and payment attempts per hour over a period, including hours with no activity."""
    dataset = Dataset(spark, data_dir)
    return analysis.hourly_activity(
        dataset.read("bookings"), dataset.read("payments"), start, end
    )


def booking_price_histogram(
    spark: SparkSession, data_dir: str, max_price: int = 2000, num_buckets: int = 20
) -> DataFrame:
    """Count bookings per origin and price bucket."""
    counts = histogram(
        Dataset(spark, data_dir).read("bookings"),
        "price",
        0,
        max_price,
        num_buckets,
        by=["origin"],
    )
    return counts.where("origin IS NOT NULL").withColumnRenamed("rows", "booking_rows")


def booking_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic surrogate key and a booking count for each customer and route."""
    natural_key = ["customer_id", *analysis.ROUTE]
    grouped = Dataset(spark, data_dir).read("bookings").groupBy(*natural_key)
    return grouped.agg(
        surrogate_key(*natural_key).alias("surrogate_key"),
        count("*").alias("booking_rows"),
    )


def booking_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance of every booked flight in kilometres and miles."""
    dataset = Dataset(spark, data_dir)
    return analysis.flight_distances(dataset.read("bookings"), dataset.read("airports"))


def route_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-route counts and latencies of bookings that reach a payment attempt and settlement within an hour."""
    dataset = Dataset(spark, data_dir)
    return analysis.payment_funnel(dataset.read("bookings"), dataset.read("payments"))


def approx_route_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per route and month."""
    return analysis.estimate_route_customers(Dataset(spark, data_dir).read("bookings"))


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports reachable from each airport over booked routes, with the minimum number of legs."""
    dataset = Dataset(spark, data_dir)
    return analysis.reachable_airports(
        dataset.read("bookings"), dataset.read("airports")
    )


def booking_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain bookings into trips and return each booking with its trip."""
    return analysis.build_trips(Dataset(spark, data_dir).read("bookings"))


def payment_decline_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Train and save a model on payment attempts before ``cutoff``, then score the attempts at or after it."""
    dataset = Dataset(spark, data_dir)
    model_path = Namespace.scratch(spark, "decline-model").path("model")
    attempts = decline_model.filter_labeled_attempts(dataset.read("payments"))
    bookings = dataset.read("bookings")
    is_before_cutoff = col("payment_time") < time_literal(cutoff)
    decline_model.train(attempts.where(is_before_cutoff), bookings, model_path)
    return decline_model.score(attempts.where(~is_before_cutoff), bookings, model_path)


def _create_folders_and_topics(
    dataset: Dataset, scratch: Namespace, schema: StructType
) -> tuple[dict, dict]:
    sources = {name: dataset.lines(name) for name in publish.EVENT_KINDS}
    topics = {
        name: TableBackedTopic(scratch.spark, scratch.path(f"topics/{name}"), schema)
        for name in publish.EVENT_KINDS
    }
    return sources, topics


def _read_topic_as_text(topic: TableBackedTopic, topic_name: str) -> DataFrame:
    """Read a topic's keys and payloads as strings, treating each message id as the id of its source line."""
    string_cols = [col("message_key").cast("string"), col("payload").cast("string")]
    return topic.read().select(
        col("message_id").alias("line_id"), lit(topic_name).alias("topic"), *string_cols
    )
