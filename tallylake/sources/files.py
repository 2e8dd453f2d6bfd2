"""Small metadata files and folder listings on any file system that Spark supports."""

import json
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tallylake.functions.times import EPOCH


class ConcurrentWriteError(RuntimeError):
    """A concurrent writer modified the table first. Reopen the table and retry the job."""


@dataclass(frozen=True)
class Entry:
    """A file or folder found in a listing."""

    name: str
    size: int
    modified_at: datetime


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A folder, which need not exist yet, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str = ""):
        return self._to_path(f"{self.location}/{name}")

    def _statuses(self, pattern: str):
        return (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves identically wherever a job is started."""
        return self._system.makeQualified(self._path()).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path()).isFile()

    def create(self) -> None:
        self._system.mkdirs(self._path())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._statuses(pattern))

    def entries(self, pattern: str = "*") -> list[Entry]:
        """List the entries that match a glob pattern, with sizes and UTC modification times."""
        return [
            Entry(
                status.getPath().getName(),
                status.getLen(),
                EPOCH + timedelta(milliseconds=status.getModificationTime()),
            )
            for status in self._statuses(pattern)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._system.getContentSummary(self._path())
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._path(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise ConcurrentWriteError(f"{self.location}/{name} exists already")


class NewFolder(Folder):
    """A uniquely named folder created by this run. Only these folders allow deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove_partition(self, column: str, value: int) -> None:
        self._system.delete(self._path(f"{column}={value:d}"), True)


class StateLog:
    """A small JSON state record, updated atomically by publishing the next numbered file."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        log_files = self._folder.names("*.json")
        self._number = int(log_files[-1].removesuffix(".json")) if log_files else 0
        self.state: dict | None = (
            json.loads(self._folder.read_text(log_files[-1])) if log_files else None
        )

    def publish(self, state: dict) -> None:
        self._folder.publish_text(f"{self._number + 1:020d}.json", json.dumps(state))
        self._number += 1
        self.state = state
