"""Sources that read landing files as raw lines, with columns ``line_id``, ``file_name`` and ``line_text``.

Jobs consume raw lines instead of parsed records so they can account for every line and quarantine bad ones verbatim.
Sorting by ``line_origin`` and then ``line_id`` gives arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
)

from millrace.schemas import BIGINT, CAPTURED_LINE, STRING, record
from millrace.sources.formats import (
    PARQUET,
    FileFormat,
    repartition_if_small,
    read_parquet_stream,
)

LINE_COLUMNS = ("line_id", "file_name", "line_text")
# Spark scans the largest files first, so record the file modification time and split offset to recover arrival order.
ORIGIN_COLUMN = "line_origin"
ORIGIN_TYPE = record(file_time=BIGINT, file_name=STRING, split_start=BIGINT)

_LINE_SCHEMA = record(value=STRING)
_TEXT_FORMAT = FileFormat("text")
# Only Spark's CSV reader can skip each file's header. With quoting off and an unused delimiter, it yields whole lines.
_TEXT_WITH_HEADER_FORMAT = FileFormat(
    "csv", read_options={"header": "true", "quote": "", "sep": "\x1f\x1e\x1f"}
)


class LineSource(Protocol):
    """A source of raw lines from a landing directory."""

    def read(self, skip_header: bool = False) -> DataFrame:
        """Read all lines, optionally skipping the first line of each file."""

    def stream(self) -> DataFrame:
        """Stream lines as files arrive, processing each file once."""


@dataclass(frozen=True)
class TextFileSource:
    """A directory of text files. Files must appear atomically, and file names must not be reused.

    ``options`` are passed to Spark's file stream source, e.g. ``maxBytesPerTrigger`` to rate-limit a large backlog.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, skip_header: bool = False) -> DataFrame:
        lines_df = (_TEXT_WITH_HEADER_FORMAT if skip_header else _TEXT_FORMAT).read(
            self.spark, self.path, _LINE_SCHEMA
        )
        return self._named(lines_df, monotonically_increasing_id())

    def stream(self) -> DataFrame:
        """Stream lines. Spark can't number streaming rows, so ``line_id`` is null until :func:`assign_line_ids` runs."""
        return self._named(
            _TEXT_FORMAT.stream(self.spark, self.path, _LINE_SCHEMA, **self.options),
            lit(None).cast("bigint"),
        )

    @staticmethod
    def _named(lines_df: DataFrame, line_id: Column) -> DataFrame:
        metadata = col("_metadata")
        origin = struct(
            unix_micros(metadata["file_modification_time"]),
            metadata["file_name"],
            metadata["file_block_start"],
        )
        return lines_df.select(
            line_id, metadata["file_name"], "value", origin.cast(ORIGIN_TYPE)
        ).toDF(*LINE_COLUMNS, ORIGIN_COLUMN)


def assign_line_ids(batch_df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Fill null IDs with values that are unique within the batch and increasing within each file split."""
    return batch_df.withColumn(id_col, coalesce(id_col, monotonically_increasing_id()))


@dataclass(frozen=True)
class CapturedLineSource:
    """A source that reads one landing directory's lines from a Parquet table of captured lines."""

    spark: SparkSession
    path: str
    folder: str

    def read(self, skip_header: bool = False) -> DataFrame:
        lines_df = PARQUET.read(self.spark, self.path, CAPTURED_LINE)
        return repartition_if_small(
            self._own(lines_df.where("line_no != 1") if skip_header else lines_df),
            self.path,
            "line_id",
        )

    def stream(self) -> DataFrame:
        return self._own(read_parquet_stream(self.spark, self.path, CAPTURED_LINE))

    def _own(self, lines_df: DataFrame) -> DataFrame:
        """Filter to this source's directory. The origin is null because captured line IDs already follow arrival order."""
        filtered_df = lines_df.where(col("folder") == self.folder)
        return filtered_df.select(
            *LINE_COLUMNS, lit(None).cast(ORIGIN_TYPE).alias(ORIGIN_COLUMN)
        )
