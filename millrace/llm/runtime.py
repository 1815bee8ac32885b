"""Spark helpers for the operators: size-bounded Arrow batches, materialized results, and bounded driver collects."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import materialize, new_scratch_dir
from millrace.sources.storage import HadoopDirectory, OwnedPath

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]
Store = Callable[[DataFrame, str], DataFrame]

# Working arrays are about 20 times the size of the input text. At this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors, once per application, so they don't need it installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    archive = io.BytesIO()
    packages = [("millrace", resources.files("millrace"))]
    with zipfile.ZipFile(archive, "w") as zip_file:
        for prefix, package in packages:
            for entry in package.iterdir():
                if entry.is_dir():
                    packages.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    directory = HadoopDirectory(spark, new_scratch_dir(spark, "code"))
    name = f"millrace-{uuid.uuid4().hex}.zip"
    directory.write_bytes(name, archive.getvalue())
    context.addPyFile((directory / name).path)
    _shipped_contexts.add(context)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It must yield mappings of column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in function(batches)
        )

    return df.mapInArrow(run, schema)


def batch_columns(
    spark: SparkSession,
    function: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Apply ``function`` as a scalar Arrow UDF, with one call per slice, and return its output columns by name.

    Only ``inputs`` are sent to the Python worker. Slices are sized by the first input, which should be the largest.
    """
    ship_library(spark)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)
    n_inputs = len(inputs)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        names = [str(i) for i in range(n_inputs)]
        for arrays in batches:
            batch = pa.record_batch(list(arrays) if n_inputs > 1 else [arrays], names)
            for batch_slice in rebatch([batch], names[0], slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    function(*batch_slice.columns), arrow_schema
                ).to_struct_array()
        # The worker may now idle for a long time, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    result = arrow_udf(run, fields)(*inputs)
    return {name: result[name] for name in fields.names}


def rebatch(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``size`` bytes or elements in ``column``. Rows are never split."""
    pending, pending_size = [], 0
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        end_offsets = pending_size + np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy() + _BYTES_PER_ROW,
            dtype=np.int64,
        )
        while (split := int(np.searchsorted(end_offsets, size)) + 1) <= len(batch):
            yield pa.concat_batches([*pending, batch[:split]])
            pending = []
            batch = batch[split:]
            end_offsets = end_offsets[split:] - end_offsets[split - 1]
        if len(batch):
            pending.append(batch)
        pending_size = end_offsets[-1] if len(batch) else 0
    if pending:
        yield pa.concat_batches(pending)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup in this block, so each action's shuffle files are deleted as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, purpose, compression="zstd")


class TemporaryStore:
    """A ``store`` that tracks the directories it creates so that they can be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: dict[OwnedPath, DataFrame] = {}

    def __call__(self, rows: DataFrame, purpose: str) -> DataFrame:
        path = new_scratch_dir(self._spark, purpose)
        with freeing_shuffles(self._spark):
            rows.write.parquet(path, compression="zstd")
        stored_df = self._written[OwnedPath(self._spark, path)] = (
            self._spark.read.schema(rows.schema).parquet(path)
        )
        return stored_df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all stored results except ``retained_dfs``, which must be the same objects this store returned."""
        for directory, stored_df in list(self._written.items()):
            if not any(stored_df is retained_df for retained_df in retained_dfs):
                directory.remove()
                del self._written[directory]


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[TemporaryStore]:
    """Yield a ``store`` for results that are only read inside this block. Directories it creates are deleted on exit."""
    temp_store = TemporaryStore(spark)
    try:
        yield temp_store
    finally:
        temp_store.keep_only()


def bounded_sample(rows: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hash of ``key_cols``, so the result is independent of partitioning."""
    sample_key = pmod(xxhash64(*key_cols), lit(1 << 53)) / (1 << 53)
    # Pre-filter to keep the limit's final single-task stage small, regardless of the partition count.
    return (
        rows.where(sample_key < (2 * size + 100) / max(rows.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def collect_most_frequent(rows: DataFrame, count: Column, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count``. Tied rows are included or excluded together."""
    cumulative_rows, cutoff = 0, 0
    for value, n_rows in sorted(
        rows.groupBy(count.alias("value")).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            cutoff = value
            break
    return rows.where(count > cutoff).toArrow()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name`` with underscores appended until it doesn't collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
