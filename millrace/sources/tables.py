"""File-based tables with atomic commits, so readers never see partial writes.

    sales/v2/batch=0/part-....parquet     the latest version holds the current data
    sales/v2/batch=1/part-....parquet     each append adds a batch directory
    sales/v1/...                          superseded, but retained for in-flight readers

Spark writes each batch to a hidden staging directory, and a single rename commits it. Each batch includes a JSON file
with the table schema and job metadata (``notes``), so a cursor or refresh time is committed atomically with the data.
This requires a file system with atomic directory renames and a single writer per table at a time.

In a ``PartitionedTable``, a batch can also replace partitions from earlier batches. The JSON file then serves as a
manifest of the current directories, which all readers use.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import new_scratch_dir
from millrace.sources.formats import PARQUET, FileFormat
from millrace.sources.storage import HadoopDirectory, OwnedPath, generate_staging_name

_VERSION_PREFIX = "v"
_BATCH_PREFIX = "batch="
_METADATA_FILE = "_about.json"

# Returns the metadata to store with a batch. Called after the data is written, so it can use observed metrics.
MetadataProvider = Callable[[], Mapping[str, Any]]
# Maps each partition directory name to the numbers of the batches that contain it.
PartitionValues = Mapping[str, Sequence[int]]


class WriteId(NamedTuple):
    """An idempotency key: a writer ID and its monotonically increasing number. A table applies each write once."""

    writer: str
    number: int


class Target(Protocol):
    """The interface for a job's write target, such as a file-based table, a database or a warehouse."""

    def create(self, schema: StructType) -> None: ...

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None: ...

    def replace(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class Batch:
    """A committed batch and the table metadata as of that commit."""

    version: int
    number: int
    schema: StructType
    writers: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    partitions: PartitionValues | None = None

    def includes(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self.writers.get(write_id.writer, -1) >= write_id.number
        )


class Table:
    """A versioned table at ``path``, which may not exist yet. Each batch is partitioned by ``partition_by``.

    Superseded files are retained for in-flight readers. If ``keep_replaced`` is set, those written by this instance are
    deleted after that many further replacements, which bounds the storage used by long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        keep_replaced: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self.keep_replaced = keep_replaced
        self._folder = HadoopDirectory(spark, path)
        self._last_seen: Batch | None = None
        self._first_partitions: PartitionValues | None = None
        self._own_version: OwnedPath | None = None
        self._own_batches: dict[tuple[int, int], OwnedPath] = {}
        self._replaced: deque[tuple[list[OwnedPath], OwnedPath | None]] = deque()

    def exists(self) -> bool:
        return self._last_seen is not None or bool(
            self._folder.numbers(_VERSION_PREFIX)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema, along with its namespace, if it doesn't exist."""
        if not self.exists():
            self._publish(Batch(1, 0, schema, partitions=self._first_partitions))

    def append(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        notes: MetadataProvider = dict,
    ) -> None:
        """Append rows by column name, filling missing columns with null. Repeating a ``write_id`` is a no-op."""
        self.create(df.schema)
        last_batch = self.last_batch()
        if not last_batch.includes(write_id):
            self._publish(
                replace(last_batch, number=last_batch.number + 1),
                df.to(last_batch.schema),
                write_id,
                notes,
            )

    def replace(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        notes: MetadataProvider = dict,
    ) -> None:
        """Atomically overwrite the table with ``df``, which may derive from it. A failed write leaves it unchanged."""
        last_batch = self.last_batch() if self.exists() else Batch(0, 0, df.schema)
        if not last_batch.includes(write_id):
            first_batch = Batch(
                last_batch.version + 1,
                0,
                df.schema,
                last_batch.writers,
                last_batch.notes,
                self._first_partitions,
            )
            self._publish(first_batch, df, write_id, notes)

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given batches. Later writes don't affect the result."""
        last_batch = self.last_batch()
        if batch_numbers is None:
            return self._scan(last_batch, self._current_folders(last_batch))
        return self._scan(
            last_batch,
            [
                self._batch_folder(last_batch.version, number)
                for number in batch_numbers
            ],
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream every row written to the table, excluding compaction output. Partition columns are null."""
        options = {"recursiveFileLookup": "true", "pathGlobFilter": "part-*", **options}
        return self.file_format.stream(
            self.spark, self._folder.path, self.last_batch().schema, **options
        )

    def notes(self) -> Mapping[str, Any]:
        """Return the latest value of each job metadata key, or an empty mapping if the table doesn't exist."""
        return self.last_batch().notes if self.exists() else {}

    def last_batch(self) -> Batch:
        """Return the latest batch. It is cached, so directories are relisted only after another writer's changes."""
        cached_batch = self._last_seen
        if cached_batch is not None:
            next_dirs = self._batch_folder(
                cached_batch.version, cached_batch.number + 1
            ), self._version_folder(cached_batch.version + 1)
            if self._batch_folder(
                cached_batch.version, cached_batch.number
            ).exists() and not any(map(HadoopDirectory.exists, next_dirs)):
                return cached_batch
        versions = self._folder.numbers(_VERSION_PREFIX)
        if not versions:
            raise FileNotFoundError(f"There is no table at {self._folder.path}.")
        self._last_seen = self.batch(
            versions[-1], self._version_folder(versions[-1]).numbers(_BATCH_PREFIX)[-1]
        )
        return self._last_seen

    def batch(self, version: int, batch_number: int) -> Batch:
        metadata = self._batch_folder(version, batch_number).read_json(_METADATA_FILE)
        return Batch(
            version,
            batch_number,
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])},
        )

    def locations(self) -> list[str]:
        """Return the directories holding exactly the current data, for tools that read the files directly."""
        return [
            directory.path for directory in self._current_folders(self.last_batch())
        ]

    def superseded(self) -> list[str]:
        """Return superseded version and partition directories, which are safe to delete once no reader uses them."""
        last_batch = self.last_batch()
        directories = [
            self._version_folder(version)
            for version in self._folder.numbers(_VERSION_PREFIX)[:-1]
        ]
        for number in range(0 if last_batch.partitions is None else last_batch.number):
            batch_dir = self._batch_folder(last_batch.version, number)
            directories += [
                batch_dir / name
                for name in _list_partition_dirs(batch_dir)
                if number not in last_batch.partitions.get(name, ())
            ]
        return [directory.path for directory in directories]

    def _current_folders(self, last_batch: Batch) -> list[HadoopDirectory]:
        if last_batch.partitions is None:
            return [self._version_folder(last_batch.version)]
        locations = (
            (number, name)
            for name, numbers in last_batch.partitions.items()
            for number in numbers
        )
        return [
            self._batch_folder(last_batch.version, number) / name
            for number, name in locations
        ]

    def _scan(
        self, last_batch: Batch, directories: Sequence[HadoopDirectory]
    ) -> DataFrame:
        paths = [directory.path for directory in directories]
        base_path = self._version_folder(last_batch.version).path
        return self.file_format.read(
            self.spark, paths, last_batch.schema, basePath=base_path
        ).to(last_batch.schema)

    def _version_folder(self, version: int) -> HadoopDirectory:
        return self._folder / f"{_VERSION_PREFIX}{version}"

    def _batch_folder(self, version: int, batch_number: int) -> HadoopDirectory:
        return self._version_folder(version) / f"{_BATCH_PREFIX}{batch_number}"

    def _publish(
        self,
        batch: Batch,
        df: DataFrame | None = None,
        write_id: WriteId | None = None,
        notes: MetadataProvider = dict,
        file_prefix: str = "part",
    ) -> None:
        if (batch.partitions is None) != (self._first_partitions is None):
            raise TypeError(
                f"{self.path} wasn't made by a {type(self).__name__}, which therefore can't add to it."
            )
        staging_dir = self._folder / generate_staging_name()
        if batch.number == 0:
            batch_dir, target_dir = (
                staging_dir / f"{_BATCH_PREFIX}0",
                self._version_folder(batch.version),
            )
        else:
            batch_dir, target_dir = staging_dir, self._batch_folder(
                batch.version, batch.number
            )
        if df is not None:
            self.file_format.write(
                self._with_partitions(df),
                batch_dir.path,
                self.partition_by,
                file_prefix,
            )
        metadata = {
            "schema": batch.schema.toNullable().jsonValue(),
            "writers": (
                {**batch.writers, write_id.writer: write_id.number}
                if write_id
                else batch.writers
            ),
            "notes": {**batch.notes, **notes()},
        }
        if (retained_partitions := batch.partitions) is not None:
            written_partitions = {
                name: [*retained_partitions.get(name, ()), batch.number]
                for name in _list_partition_dirs(batch_dir)
            }
            metadata["partitions"] = {**retained_partitions, **written_partitions}
        batch_dir.write_json(_METADATA_FILE, metadata)
        committed_dir = staging_dir.publish_as(target_dir)
        self._last_seen = self.batch(batch.version, batch.number)
        if self.keep_replaced is not None:
            self._remember(batch, committed_dir)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df

    def _remember(self, batch: Batch, committed_dir: OwnedPath) -> None:
        if batch.number == 0:
            self._retire(list(self._own_batches.values()), self._own_version)
            self._own_version, self._own_batches, committed_dir = (
                committed_dir,
                {},
                committed_dir / f"{_BATCH_PREFIX}0",
            )
        self._own_batches[batch.version, batch.number] = committed_dir

    def _retire(
        self, directories: list[OwnedPath], version_dir: OwnedPath | None = None
    ) -> None:
        """Queue this instance's superseded directories for cleanup and delete those past the retention limit."""
        self._replaced.append((directories, version_dir))
        while len(self._replaced) > (self.keep_replaced or 0):
            directories, version_dir = self._replaced.popleft()
            for directory in directories:
                directory.remove()
            if version_dir is not None and not version_dir.names():
                version_dir.remove()


def _list_partition_dirs(batch_dir: HadoopDirectory) -> list[str]:
    return [name for name in batch_dir.names() if "=" in name]


class Namespace:
    """A directory of tables, created implicitly with its first table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Namespace:
        """Return a new, empty namespace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, purpose))

    def path(self, name: str) -> str:
        return (self._folder / name).path

    def namespace(self, name: str) -> Namespace:
        return Namespace(self.spark, self.path(name))

    def table(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), file_format, partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        return [name for name in self._folder.names() if self.table(name).exists()]

    def namespace_names(self) -> list[str]:
        return [
            name for name in self._folder.names() if self.namespace(name).table_names()
        ]
