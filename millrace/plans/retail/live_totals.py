"""Hourly sales totals, updated incrementally from a sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, zeroifnull

from millrace.functions.timestamps import hour_start
from millrace.plans.retail.dashboard import sale_revenue
from millrace.schemas import BIGINT, SALES, STRING, TIMESTAMP_NTZ, record
from millrace.sources.keyed_tables import BUCKETS, KeyedTable
from millrace.sources.tables import Namespace, WriteId
from millrace.streaming.landing import EventTable
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run

_GROUP_KEY_SCHEMA = record(hour_start=TIMESTAMP_NTZ, location=STRING)
_MEASURES_SCHEMA = record(sale_rows=BIGINT, quantity=BIGINT, revenue=BIGINT)


def update_hourly_totals(
    sales: DataFrame,
    stores: DataFrame,
    target: Namespace,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
    num_buckets: int = BUCKETS,
) -> KeyedTable:
    """Aggregate the ``sales`` stream into the ``hourly_totals`` table by hour and location, dropping exact duplicates.

    The totals stay correct however late a sale or its duplicate arrives, because processed sales are tracked in the
    ``counted_sales`` table rather than in streaming state, which would eventually have to evict them.
    """
    counted_sales = EventTable(
        target.spark,
        target.path("counted_sales"),
        SALES.schema,
        SALES.schema.names,
        SALES.time,
    )
    # A batch spans only a few days, so bucketing by day limits the number of buckets it rewrites.
    bucket_keys = [to_date("hour_start")]
    totals = KeyedTable(
        target.spark,
        target.path("hourly_totals"),
        record(_GROUP_KEY_SCHEMA, _MEASURES_SCHEMA),
        bucket_keys,
        _sum_amounts,
        num_buckets,
    )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        counted_sales.land(batch, write_id)
        totals.merge(_hourly_amounts(counted_sales.last_landed(), stores), write_id)

    run(
        checkpoint,
        schedule,
        [Flow("hourly_totals", sales.where("event_time IS NOT NULL"), process_batch)],
    )
    return totals


def _hourly_amounts(sales: DataFrame, stores: DataFrame) -> DataFrame:
    locations = (
        stores.where("location IS NOT NULL").groupBy("store_id", "location").count()
    )
    store_row_count = col("count")
    return sales.join(locations, "store_id").select(
        hour_start("event_time").alias("hour_start"),
        "location",
        store_row_count.alias("sale_rows"),
        (col("quantity") * store_row_count).alias("quantity"),
        (sale_revenue() * store_row_count).alias("revenue"),
    )


def _sum_amounts(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*_GROUP_KEY_SCHEMA.names).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _MEASURES_SCHEMA.names)
    )
