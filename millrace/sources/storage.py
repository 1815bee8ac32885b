"""Directory operations and small state files on any file system Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. This class never deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopDirectory:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Join the paths in the JVM, as "{parent/a,parent/b}", to avoid a Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        scheme = listing.partition("/")[0]
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split(f",{scheme}/") if entry
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        pattern = re.compile(re.escape(prefix) + r"(\d+)")
        return sorted(
            int(match[1]) for match in map(pattern.fullmatch, self.names()) if match
        )

    def size_in_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: HadoopDirectory) -> OwnedPath:
        """Atomically rename this path to ``target``. Fails if another writer created the target first."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        renamed = not fs.exists(target_path) and fs.rename(path, target_path)
        # If the target directory is created concurrently, the rename moves the source inside it instead of failing.
        if not renamed or path.getName() in target.names():
            raise FileExistsError(
                f"{target.path} could not be published; is a second writer at work?"
            )
        return OwnedPath(self.spark, target.path)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class OwnedPath(HadoopDirectory):
    """A directory or file written and committed by the current run. These are the only paths the library deletes."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


def generate_staging_name() -> str:
    """Return a unique name for a staging path. The leading underscore hides it from Spark's readers."""
    return f"_draft-{uuid.uuid4().hex}"


class JobStateStore:
    """Small job state persisted between runs. Each save writes a new file, so a crash leaves the previous one intact.

    A run retains only the most recent few of the state files it wrote itself.
    """

    _PREFIX = "state-"
    _KEPT_SAVES = 3

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)
        self._own_saves: deque[OwnedPath] = deque()

    def load(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if none has been saved."""
        versions = self._folder.numbers(self._PREFIX)
        return (
            self._folder.read_json(f"{self._PREFIX}{versions[-1]}") if versions else {}
        )

    def save(self, state: dict[str, Any]) -> None:
        version = max(self._folder.numbers(self._PREFIX), default=0) + 1
        staging_name = generate_staging_name()
        self._folder.write_json(staging_name, state)
        self._own_saves.append(
            (self._folder / staging_name).publish_as(
                self._folder / f"{self._PREFIX}{version}"
            )
        )
        if len(self._own_saves) > self._KEPT_SAVES:
            self._own_saves.popleft().remove()
