"""Warehouse maintenance: the daily load into catalog tables and compaction of closed monthly partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from millrace.plans.retail import ingest
from millrace.plans.retail.mart import build_mart
from millrace.session import run_in_parallel
from millrace.sources.catalog import CatalogNamespace
from millrace.sources.partitioned_tables import TARGET_FILE_BYTES, PartitionedTable
from millrace.sources.topics import Subscription
from millrace.streaming.runner import AVAILABLE_NOW, run

# Small files shrink when merged, so a single pass may still leave too many files.
_COMPACTION_PASSES = 3


def run_daily_load(
    subscriptions: Mapping[str, Subscription],
    products: DataFrame,
    stores: DataFrame,
    warehouse: CatalogNamespace,
    marts: CatalogNamespace,
    checkpoint: str,
) -> None:
    """Ingest new ``sales`` and ``inventory`` events, overwrite the dimensions and rebuild the mart.

    Late events are always accepted, and no event is ingested twice. The job is safe to rerun after any interruption.
    """
    spark, flows = warehouse.spark, []
    for name, spec in ingest.EVENT_KINDS.items():
        dedup_table = ingest.event_table(
            spark, f"{checkpoint}/land_{name}/ledger", spec, lateness=None
        )
        target = warehouse.table(ingest.EVENT_TABLES[name])
        flows.append(
            ingest.landing(spec, subscriptions[name], dedup_table, copy_to=target)
        )
    run(checkpoint, AVAILABLE_NOW, flows)
    for table in ingest.EVENT_TABLES.values():
        spark.catalog.refreshTable(warehouse.table(table).name)

    dimensions = {"retail_products": products, "retail_stores": stores}
    run_in_parallel(
        spark,
        [partial(warehouse.table(name).replace, df) for name, df in dimensions.items()],
    )
    build_mart(warehouse, marts)


def compact_closed_months(
    table: PartitionedTable, first_open_month: date, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact the monthly partitions before ``first_open_month`` and return the number rewritten.

    A partition is skipped if its files average at least about a quarter of ``file_bytes`` and none exceeds twice
    ``file_bytes``. Open months and rows with a null date are never rewritten.
    """
    is_closed = col("partition") < table.partition_name(first_open_month.replace(day=1))
    needs_compaction = (count("*") > ceil(4 * F.sum("bytes") / file_bytes)) | (
        F.max("bytes") > 2 * file_bytes
    )
    compacted = set()
    for _ in range(_COMPACTION_PASSES):
        partitions_df = (
            table.files()
            .where(is_closed)
            .groupBy("partition")
            .agg(needs_compaction.alias("is_due"))
        )
        to_compact = [row.partition for row in partitions_df.where("is_due").collect()]
        if not to_compact:
            break
        table.compact(
            {name: table.partitions()[name] for name in to_compact}, file_bytes
        )
        compacted.update(to_compact)
    return len(compacted)
