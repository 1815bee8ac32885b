"""Profiling queries for the sources in a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.urls import url_host, url_parameter, url_path
from millrace.operators.json_records import infer_fields, with_json_object
from millrace.operators.messages import decode_envelopes, drop_missing_keys
from millrace.operators.profile import high_water_mark, lateness_profile
from millrace.operators.reshape import union_all, union_tables
from millrace.schemas import BOOKINGS, INVENTORY, PAYMENTS, SALES, EventSpec
from millrace.session import materialize
from millrace.sources.datasets import Dataset

CSV_FOLDERS = ("product_feed",)
# A second, a minute, an hour, a day and a week.
LATENESS_THRESHOLDS_SECONDS = (1, 60, 3600, 86_400, 604_800)
# The cursor column for incremental extraction from each source table.
CURSOR_COLUMNS = {
    "product_feed": "last_update",
    "retail_transactions": "event_time",
    "retail_inventory": "event_time",
    "bookings": "booking_time",
    "payments": "payment_time",
}


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types present in each JSON Lines landing folder."""
    lines = (
        Dataset(spark, data_dir)
        .read_spread("landing_lines")
        .where(~col("folder").isin(*CSV_FOLDERS))
    )
    return infer_fields(with_json_object(lines, "line_text"), "folder")


def source_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's high-water mark, the timestamp its next incremental run would start from."""
    dataset = Dataset(spark, data_dir)
    high_water_marks = {
        table: high_water_mark(dataset.read(table), cursor_col)
        for table, cursor_col in CURSOR_COLUMNS.items()
    }
    return union_tables(high_water_marks, source_column="source_table")


def topic_lateness_profile(
    spark: SparkSession,
    data_dir: str,
    thresholds_seconds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS,
) -> DataFrame:
    """Count the events per envelope topic that could be dropped at each lateness threshold, to tune watermark delays.

    As in the consumers, events are decoded from the message attributes and those with a missing id are dropped.
    """
    envelopes = Dataset(spark, data_dir).read("topic_envelopes")

    def decode_events(spec: EventSpec) -> DataFrame:
        decoded_df = decode_envelopes(
            envelopes.where(col("topic") == spec.name),
            spec,
            keep=["topic", "message_id"],
        )
        return drop_missing_keys(decoded_df, spec).select(
            "topic", "message_id", col(spec.time).alias("event_time")
        )

    events = materialize(
        union_all(map(decode_events, (SALES, INVENTORY, BOOKINGS, PAYMENTS))),
        "event-times",
    )
    return lateness_profile(
        events, ["topic"], "message_id", "event_time", thresholds_seconds
    )


def url_parts(
    spark: SparkSession, data_dir: str, parameter: str = "utm_source"
) -> DataFrame:
    """Extract the host, path and one query parameter from each page's URL."""
    url_cols = {
        "url_host": url_host("url"),
        "url_path": url_path("url"),
        parameter: url_parameter("url", parameter),
    }
    return (
        Dataset(spark, data_dir)
        .read("pages")
        .withColumns(url_cols)
        .select("page_id", *url_cols)
    )
