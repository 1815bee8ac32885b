"""Spark session setup and helpers for shared scratch space, caching and parallel actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default of 100 compiled classes is too small for one batch of a job with several flows.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_PARALLEL_ACTIONS = 8


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions or, if unset, enough to use all cores."""
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach and that outlives them, named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/millrace/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str = "step", compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_dir(spark, prefix)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow avoids starting Python workers on the executors."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def observe_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Compute aggregates during the next action on ``df``, avoiding a separate pass over the data.

    Returns the observed DataFrame and a function that fetches the non-null aggregates after the action. No shuffle may
    follow: only the final stage counts each task exactly once when tasks are retried after executor loss.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return observed_df, lambda: {
        name: value for name, value in observation.get.items() if value is not None
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
