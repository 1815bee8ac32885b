"""File formats, each configured with options that make a write/read round trip lossless."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.storage import HadoopDirectory

_MIN_BYTES_PER_TASK = 256 << 10
# By default, a file stream skips files a week older than the newest seen, e.g. a late upload with its original mtime.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its read and write options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        """Read files as a batch DataFrame. Without a schema, Spark infers one in an extra pass."""
        reader = spark.read.format(self.name).options(
            **{**self.read_options, **options}
        )
        return (
            reader.option("inferSchema", "true")
            if schema is None
            else reader.schema(schema)
        ).load(paths)

    def stream(
        self, spark: SparkSession, path: str, schema: StructType, **options: str
    ) -> DataFrame:
        """Read a directory as a stream, processing each file once."""
        reader = spark.readStream.format(self.name).options(
            **{**self.read_options, **NO_FILE_AGE_LIMIT_OPTIONS, **options}
        )
        return reader.schema(schema).load(path)

    def write(
        self,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        file_prefix: str = "part",
    ) -> None:
        """Write to a directory that doesn't exist yet. To overwrite or append, use a ``Table`` with this format."""
        options = {**self.write_options, "mapreduce.output.basename": file_prefix}
        rows.write.format(self.name).options(**options).partitionBy(*partition_by).save(
            path
        )


_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json", {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}, _TIMESTAMP_OPTIONS
)
# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is overridden.
CSV = FileFormat(
    "csv",
    _CSV_OPTIONS,
    {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if HadoopDirectory(spark, path).is_file():
        # File streams only accept directories and globs, so express the file name as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return PARQUET.stream(spark, path, schema)


def repartition_if_small(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Repartition a batch scan that has fewer partitions than cores, to parallelize expensive per-row work.

    Spark creates splits of a few megabytes until every core has one, so at most that much data per core is shuffled.
    Not intended for streams: the current directory size doesn't predict the size of later micro-batches.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = df._jdf.queryExecution().toRdd().getNumPartitions()
    num_tasks = (
        min(
            num_cores,
            HadoopDirectory(spark, path).size_in_bytes() // _MIN_BYTES_PER_TASK,
        )
        if num_splits < num_cores
        else 0
    )
    return df.repartition(num_tasks, *partition_cols) if num_tasks > 1 else df
