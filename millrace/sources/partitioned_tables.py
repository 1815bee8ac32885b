"""File-based tables that can atomically overwrite selected partitions without touching the others."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from millrace.sources.tables import PartitionValues, Table, WriteId

TARGET_FILE_BYTES = 128 << 20
# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable(Table):
    """A Parquet table partitioned into ``<name>=<value>`` directories, where ``value`` is a date or integer expression.

    The partition value is computed on every write and is not part of the table schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        value: Column,
        keep_replaced: int | None = None,
    ):
        super().__init__(spark, path, partition_by=[name], keep_replaced=keep_replaced)
        self.value = value
        self._first_partitions = {}

    def partition_name(self, value: object) -> str:
        return f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"

    def partition_of_row(self) -> Column:
        """Return an expression for each row's partition directory name."""
        partition_name = concat(lit(self.partition_name("")), self.value.cast("string"))
        return coalesce(partition_name, lit(self.partition_name(None)))

    def partitions(self) -> PartitionValues:
        return self.last_batch().partitions

    def read_partitions(self, partitions: PartitionValues) -> DataFrame:
        """Read a subset of the current partition directories without listing any others."""
        last_batch = self.last_batch()
        return self._scan(
            last_batch,
            self._current_folders(replace(last_batch, partitions=partitions)),
        )

    def folder_bytes(self, name: str, batch_number: int) -> int:
        return (
            self._batch_folder(self.last_batch().version, batch_number) / name
        ).size_in_bytes()

    def files(self) -> DataFrame:
        """Return the ``partition`` and size in ``bytes`` of every current data file."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.locations())
        )
        return files_df.selectExpr(
            "element_at(split(path, '/'), -2) AS partition", "length AS bytes"
        )

    def rewrite(
        self,
        old_partitions: PartitionValues,
        df: DataFrame,
        write_id: WriteId | None = None,
        file_prefix: str = "part",
    ) -> None:
        """Atomically replace the directories in ``old_partitions`` with ``df``. Repeating a ``write_id`` is a no-op."""
        last_batch = self.last_batch()
        if last_batch.includes(write_id):
            return
        remaining = {
            name: sorted({*numbers} - {*old_partitions.get(name, ())})
            for name, numbers in last_batch.partitions.items()
        }
        batch = replace(
            last_batch,
            number=last_batch.number + 1,
            partitions={
                name: numbers for name, numbers in remaining.items() if numbers
            },
        )
        self._publish(
            batch, df.to(last_batch.schema), write_id, file_prefix=file_prefix
        )
        locations = (
            (self._own_batches.get((last_batch.version, number)), name)
            for name in old_partitions
            for number in old_partitions[name]
        )
        self._retire(
            [owned_dir / name for owned_dir, name in locations if owned_dir is not None]
        )

    def compact(
        self, partitions: PartitionValues, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact the given directories of each partition into files of about ``target_file_bytes``.

        The data is unchanged, and streaming readers don't reprocess the compacted rows.
        """
        if not partitions:
            return
        sizes = (
            sum(self.folder_bytes(name, number) for number in numbers)
            for name, numbers in partitions.items()
        )
        file_counts = [max(1, math.ceil(size / target_file_bytes)) for size in sizes]

        def lookup_by_partition(values: Mapping[str, int]) -> Column:
            return create_map(*map(lit, chain.from_iterable(values.items())))[
                self.partition_of_row()
            ]

        # Use the row's position in the scan: unlike a random value, it is stable across task retries.
        round_robin_index = monotonically_increasing_id() + spark_partition_id()
        file_offset, file_count = (
            lookup_by_partition(dict(zip(partitions, values)))
            for values in (accumulate([0, *file_counts]), file_counts)
        )
        assigned_df = self.read_partitions(partitions).withColumn(
            "_file", (file_offset + round_robin_index % file_count).cast("int")
        )
        self.rewrite(
            partitions,
            assigned_df.repartitionById(sum(file_counts), "_file"),
            file_prefix="compacted",
        )

    def merge_small_folders(self, max_dirs: int) -> None:
        """Compact the smallest directories of each partition that has more than ``max_dirs``.

        A directory is only merged with others of at least its size combined, so each row is rewritten O(log n) times.
        """
        to_compact = {}
        for name, batch_numbers in self.partitions().items():
            if len(batch_numbers) > max_dirs:
                sizes, batch_numbers = zip(
                    *sorted(
                        (self.folder_bytes(name, number), number)
                        for number in batch_numbers
                    )
                )
                eligible_indices = [
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[:index])
                ]
                to_compact[name] = batch_numbers[: max(eligible_indices, default=1) + 1]
        self.compact(to_compact)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by[0], self.value)
