"""Tables with one row per key, maintained by upserts."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from millrace.functions import ColumnOrName
from millrace.session import cached
from millrace.sources.partitioned_tables import PartitionedTable
from millrace.sources.tables import WriteId

BUCKETS = 32
BUCKET_BYTES = 128 << 20
# When rebucketing, multiply the required bucket count by this factor to leave room for growth.
_HEADROOM_FACTOR = 4


class KeyedTable:
    """A copy-on-write upsert table. Its files always hold one row per key, so readers never need to deduplicate.

    ``combine`` reduces rows with the table's schema to one per key, e.g. by keeping the latest record or summing
    values. Its result must not depend on how the rows are split across calls.

    Rows are bucketed by a hash of ``bucket_by``, which is the key or part of it, and a merge rewrites only the affected
    buckets. ``buckets`` is the minimum bucket count. When buckets exceed ``bucket_bytes``, one merge rewrites the whole
    table into more buckets, so the cost of updating a key doesn't grow with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_by: Sequence[ColumnOrName],
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = BUCKETS,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.combine = combine
        self.bucket_bytes = bucket_bytes
        self._hash = xxhash64(*bucket_by)
        self._use_buckets(spark, path, buckets)
        self.table.create(schema)

    def merge(self, changes_df: DataFrame, write_id: WriteId | None = None) -> None:
        """Atomically upsert ``changes_df``. Repeating a ``write_id`` is a no-op."""
        if self.table.last_batch().includes(write_id):
            return
        self._fit_buckets()
        table = self.table
        with cached(self.combine(changes_df)) as upserts_df:
            affected_partitions = {
                name
                for (name,) in upserts_df.select(table.partition_of_row())
                .distinct()
                .collect()
            }
            old_partitions = {
                name: batch_numbers
                for name, batch_numbers in table.partitions().items()
                if name in affected_partitions
                or not name.startswith(table.partition_name(""))
            }
            merged_df = (
                self.combine(
                    table.read_partitions(old_partitions).unionByName(upserts_df)
                )
                if old_partitions
                else upserts_df
            )
            if affected_partitions:
                table.rewrite(
                    old_partitions,
                    merged_df.withColumn("_bucket", table.value).hint(
                        "rebalance", "_bucket"
                    ),
                    write_id,
                )

    def read(self) -> DataFrame:
        return self.table.read()

    def _fit_buckets(self) -> None:
        """Adopt the stored bucket count, increasing it if needed. Table size is estimated from a single bucket."""
        if not (partitions := self.table.partitions()):
            return
        sample_name = next(iter(partitions))
        num_buckets = max(self._buckets, int(re.search(r"\d+", sample_name)[0]))
        required_buckets = math.ceil(
            len(partitions)
            * self.table.folder_bytes(sample_name, *partitions[sample_name])
            / self.bucket_bytes
        )
        if (
            num_buckets := (
                _HEADROOM_FACTOR * required_buckets
                if required_buckets > num_buckets
                else num_buckets
            )
        ) != self._buckets:
            self._use_buckets(self.table.spark, self.table.path, num_buckets)

    def _use_buckets(self, spark: SparkSession, path: str, buckets: int) -> None:
        self._buckets = buckets
        self.table = PartitionedTable(
            spark, path, f"bucket_of_{buckets}", pmod(self._hash, buckets)
        )
