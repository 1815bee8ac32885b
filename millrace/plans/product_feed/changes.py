"""Incrementally load product feed changes into a per-run change log and a table of current product versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from millrace.functions.timestamps import time_literal
from millrace.schemas import INT, PRODUCT_VERSION, TIMESTAMP_NTZ, record
from millrace.sources.incremental import ExtractRun, IncrementalExtract
from millrace.sources.keyed_tables import BUCKETS, KeyedTable
from millrace.sources.tables import Table, Target

_RUN_SCHEMA = record(
    run_no=INT, cursor_before=TIMESTAMP_NTZ, cursor_after=TIMESTAMP_NTZ
)
# A product's current version is the one that sorts last by these columns.
_VERSION_ORDER_COLUMNS = ("last_update", "price", "name", "category")


def extract_changes(
    source: DataFrame, change_log: Target, cursor_path: str
) -> ExtractRun:
    """Append source rows newer than the cursor to the change log, tagged with the run number and cursor range."""
    change_log.create(record(_RUN_SCHEMA, source.schema))

    def append_changes(changes_df: DataFrame, run: ExtractRun) -> None:
        run_metadata_cols = (
            lit(run.number),
            time_literal(run.cursor_before),
            time_literal(run.cursor_after),
        )
        change_log.append(
            changes_df.select(*run_metadata_cols, "*").toDF(
                *_RUN_SCHEMA.names, *changes_df.columns
            ),
            run.write_id,
        )

    return IncrementalExtract(source.sparkSession, cursor_path, "last_update").run(
        source, append_changes
    )


class CurrentProducts:
    """The latest version of each product, with the numbers of the first and last runs that included the product.

    Versions are ordered by ``last_update``, so an older change never overwrites a newer row, and merging the same
    changes again leaves the product data unchanged.
    """

    def __init__(self, table: Table, buckets: int = BUCKETS):
        schema = record(PRODUCT_VERSION, first_run=INT, last_run=INT)
        self._products = KeyedTable(
            table.spark, table.path, schema, ["id"], _get_latest_versions, buckets
        )

    def merge(self, versions: DataFrame, run_no: int) -> None:
        valid_df = versions.select(*PRODUCT_VERSION.names).where(
            "id IS NOT NULL AND last_update IS NOT NULL"
        )
        self._products.merge(
            valid_df.withColumns({"first_run": lit(run_no), "last_run": lit(run_no)})
        )

    def catch_up(self, source: DataFrame, cursor_path: str) -> ExtractRun:
        """Upsert source rows newer than the cursor. The first run is a full load."""
        extract = IncrementalExtract(
            source.sparkSession, cursor_path, "last_update", first_cursor=datetime.min
        )
        return extract.run(
            source, lambda changes_df, run: self.merge(changes_df, run.number)
        )

    def read(self) -> DataFrame:
        return self._products.read().select(*PRODUCT_VERSION.names)

    def outcome_of(self, run_no: int) -> DataFrame:
        """Return each product with its merge outcome in the latest run: ``inserted``, ``updated`` or ``unchanged``."""
        outcome = when(col("first_run") == run_no, "inserted").when(
            col("last_run") == run_no, "updated"
        )
        return self._products.read().select(
            *PRODUCT_VERSION.names, outcome.otherwise("unchanged").alias("outcome")
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    products = versions.groupBy("id").agg(
        F.max(struct(*_VERSION_ORDER_COLUMNS)).alias("newest"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
    return products.select("*", "newest.*").select(*versions.columns)
