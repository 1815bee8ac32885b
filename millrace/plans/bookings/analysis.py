"""Batch analysis of stored bookings and payments: deadlines, routes and trips."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from millrace.functions.geo import KILOMETRES_PER_UNIT, great_circle_distance
from millrace.functions.timestamps import (
    epoch_micros,
    hour_start,
    month_start,
    time_literal,
)
from millrace.operators.checks import compare_row_counts
from millrace.operators.dedup import first_per_key
from millrace.operators.graphs import shortest_path_lengths, find_roots
from millrace.operators.joins import as_of_join, lookup_with_default
from millrace.operators.series import date_spine
from millrace.plans.bookings import PAYMENT_WINDOW, SETTLED
from millrace.session import materialize

# Sentinel booking time for payments with no matching booking.
UNKNOWN_BOOKING_TIME = datetime(1970, 1, 1, 23, 59, 59)
MAX_STOPOVER = timedelta(hours=24)
# Log2 of the bucket count in the HyperLogLog sketch of distinct customers. Keeps the standard error below 1%.
SKETCH_BITS = 14

ROUTE = ("origin", "destination")


def with_payment_deadlines(
    payments: DataFrame, bookings: DataFrame, window: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Return each payment with its latest ``booking_time``, a ``booking_found`` flag and the ``pay_by`` deadline."""
    attempts = payments.select("payment_id", "booking_id", "payment_time")
    default = time_literal(UNKNOWN_BOOKING_TIME)
    enriched = lookup_with_default(
        attempts, bookings, "booking_id", "booking_time", default, found="booking_found"
    )
    return enriched.withColumn("pay_by", col("booking_time") + lit(window))


def hourly_activity(
    bookings: DataFrame, payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count bookings and payment attempts per hour from ``start`` to ``end``, zero-filling gaps to expose outages."""
    start, end = (
        bound.replace(minute=0, second=0, microsecond=0) for bound in (start, end)
    )

    def select_event_hours(df: DataFrame, time_col: str) -> DataFrame:
        in_period = (col(time_col) >= time_literal(start)) & (
            col(time_col) < time_literal(end)
        )
        return df.where(in_period).select(hour_start(time_col).alias("date_hour"))

    hours = {
        "booking_rows": select_event_hours(bookings, "booking_time"),
        "payment_rows": select_event_hours(payments, "payment_time"),
    }
    spine = date_spine(bookings.sparkSession, "hour", start, end)
    return spine.join(
        compare_row_counts(hours, ["date_hour"]), "date_hour", "left"
    ).fillna(0)


def flight_distances(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each booking's great-circle distance, or null if either airport is unknown or lacks coordinates."""
    flights = bookings.select("booking_id", *ROUTE)
    for endpoint in ROUTE:
        coordinates = struct("latitude", "longitude").alias(f"{endpoint}_at")
        flights = flights.join(
            airports.select(col("airport_code").alias(endpoint), coordinates),
            endpoint,
            "left",
        )
    distance_km = great_circle_distance(
        "origin_at.latitude",
        "origin_at.longitude",
        "destination_at.latitude",
        "destination_at.longitude",
        unit="km",
    )
    distances = flights.select("booking_id", *ROUTE, distance_km.alias("distance_km"))
    return distances.withColumn(
        "distance_mi", col("distance_km") / KILOMETRES_PER_UNIT["mi"]
    )


def payment_funnel(
    bookings: DataFrame, payments: DataFrame, window: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Count distinct bookings per route, and those attempted and settled within ``window``, with mean time to settle.

    The as-of join matches only the next attempt and next settlement, so bookings with many retries cause no fan-out.
    """
    is_settled = col("payment_status").eqNullSafe(SETTLED)
    attempts = payments.select(
        "booking_id", "payment_time", is_settled.alias("is_settled")
    )
    joined = as_of_join(
        bookings.select("booking_id", "booking_time", *ROUTE).dropna(),
        attempts,
        ["booking_id"],
        "booking_time",
        "payment_time",
        {"attempt": lit(True), "settlement": col("is_settled")},
        within=window,
        forward=True,
        distinct=True,
    )
    micros_to_settle = epoch_micros("settlement.payment_time") - epoch_micros(
        "booking_time"
    )
    return joined.groupBy(*ROUTE).agg(
        count("*").alias("booked"),
        count("attempt").alias("attempted"),
        count("settlement").alias("settled"),
        (avg(micros_to_settle) / 1e6).alias("mean_seconds_to_settle"),
    )


def estimate_route_customers(bookings: DataFrame) -> DataFrame:
    """Count bookings and estimate distinct customers per route and month using mergeable HyperLogLog sketches."""
    valid_bookings = bookings.where(
        "origin IS NOT NULL AND destination IS NOT NULL AND booking_time IS NOT NULL"
    )
    # Hash the IDs because the sketch ignores empty strings.
    customer_hash = when(isnotnull("customer_id"), xxhash64("customer_id"))
    routes = valid_bookings.groupBy(
        *ROUTE, month_start("booking_time").alias("month_start")
    ).agg(
        count("*").alias("booking_rows"),
        hll_sketch_agg(customer_hash, SKETCH_BITS).alias("sketch"),
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself to make the estimate deterministic.
    return routes.withColumn(
        "approx_customers", hll_sketch_estimate(hll_union("sketch", "sketch"))
    ).drop("sketch")


def reachable_airports(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return pairs of known airports connected by booked routes, with the shortest path length as ``fewest_legs``."""
    routes = bookings.select(*ROUTE)
    for endpoint in ROUTE:
        routes = routes.join(
            airports.select(col("airport_code").alias(endpoint)), endpoint, "left_semi"
        )
    return shortest_path_lengths(routes.select(*ROUTE).toDF("source", "target")).toDF(
        *ROUTE, "fewest_legs"
    )


def build_trips(
    bookings: DataFrame, max_stopover: timedelta = MAX_STOPOVER
) -> DataFrame:
    """Link bookings into trips, with ``previous_booking_id``, ``trip_id`` (the first booking's ID) and ``leg_no``.

    Each booking links to the customer's latest earlier booking within ``max_stopover`` whose destination matches its
    origin. Incomplete rows are dropped, and the rest are deduplicated by booking ID, keeping the earliest.
    """
    order_by = ["booking_time", "customer_id", *ROUTE]
    legs = materialize(
        first_per_key(
            bookings.select("booking_id", *order_by).dropna(), ["booking_id"], order_by
        ),
        "legs",
    )
    joined = as_of_join(
        legs,
        legs.selectExpr(
            "customer_id", "destination AS origin", "booking_time", "booking_id"
        ),
        ["customer_id", "origin"],
        "booking_time",
        "booking_time",
        {"arrival": lit(True)},
        within=max_stopover,
        strict=True,
    )
    linked = materialize(
        joined.selectExpr(
            "booking_id", "customer_id", "arrival.booking_id AS previous_booking_id"
        )
    )
    edges = linked.selectExpr(
        "booking_id AS node", "previous_booking_id AS parent"
    ).where("parent IS NOT NULL")
    return linked.join(
        find_roots(edges), col("booking_id") == col("node"), "left"
    ).selectExpr(
        *linked.columns,
        "coalesce(root, booking_id) AS trip_id",
        "coalesce(depth, 0) + 1 AS leg_no",
    )
