"""Read datasets: directories of input tables, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.sources.formats import PARQUET, repartition_if_small, read_parquet_stream
from millrace.sources.lines import CapturedLineSource
from millrace.sources.topics import CapturedTopic

TABLES = {
    "retail_transactions": schemas.SALES.schema,
    "retail_inventory": schemas.INVENTORY.schema,
    "retail_products": schemas.PRODUCT,
    "retail_stores": schemas.STORE,
    "bookings": schemas.BOOKINGS.schema,
    "payments": schemas.PAYMENTS.schema,
    "airports": schemas.AIRPORT,
    "product_feed": schemas.PRODUCT_VERSION,
    "diagnosis_codes": schemas.DIAGNOSIS_CODE,
    "pages": schemas.PAGE,
    "landing_lines": schemas.CAPTURED_LINE,
    "topic_messages": schemas.record(schemas.MESSAGE, topic=schemas.STRING),
    "topic_envelopes": schemas.record(schemas.ENVELOPE, topic=schemas.STRING),
}


@dataclass(frozen=True)
class Dataset:
    """Reads input tables with their declared schemas, avoiding a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return PARQUET.read(self.spark, self.path(table), TABLES[table])

    def read_spread(self, table: str) -> DataFrame:
        """Read the table, repartitioning it if small so that expensive per-row processing uses all cores."""
        return repartition_if_small(
            self.read(table), self.path(table), *TABLES[table].names
        )

    def stream(self, table: str) -> DataFrame:
        return read_parquet_stream(self.spark, self.path(table), TABLES[table])

    def lines(self, folder: str) -> CapturedLineSource:
        """Return a line source for the files captured from a landing folder."""
        return CapturedLineSource(self.spark, self.path("landing_lines"), folder)

    def messages(self, topic: str) -> CapturedTopic:
        """Return a captured topic of keyed messages."""
        return CapturedTopic(
            self.spark, self.path("topic_messages"), topic, schemas.MESSAGE
        )

    def envelopes(self, topic: str) -> CapturedTopic:
        """Return a captured topic whose record fields are encoded as message attributes."""
        return CapturedTopic(
            self.spark, self.path("topic_envelopes"), topic, schemas.ENVELOPE
        )
