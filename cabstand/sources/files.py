"""File utilities built on the session's Hadoop file systems, and shared scratch space management."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import quote, unquote

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("short_lived_scratch_folders")


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's path under the cluster's shared checkpoint folder.

    Only local mode falls back to a temporary folder, since other nodes in a cluster could not access it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/cabstand/{sc.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under :func:`get_application_folder`."""
    path = f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    _temporary_folders.get([]).append(path)
    return path


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the ``with`` block.

    Results computed in the block must be written elsewhere or collected before it exits.
    """
    token = _temporary_folders.set(scratch_paths := [])
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in scratch_paths:
            Folder(spark, path).delete()


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='cabstand-')}"


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path for use in a task. Unlike Hadoop, Arrow expects escaped URIs."""
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )


def to_metadata_path(uri: str) -> str:
    """Convert a DataFrame input file URI to the format of the ``_metadata.file_path`` column."""
    return uri.replace(":///", ":/", 1)


def to_plain_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the unescaped format used by :class:`Folder` and readers."""
    return unquote(to_metadata_path(uri))


class Folder:
    """A folder on any file system, which need not exist yet. ``storage`` holds additional Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, storage: Mapping[str, str] | None = None
    ):
        jvm = spark.sparkContext._jvm
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        if storage:
            hadoop_conf = getattr(jvm, "org.apache.hadoop.conf.Configuration")(
                hadoop_conf
            )
            for key, value in storage.items():
                hadoop_conf.set(key, value)
        self._to_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(path).getFileSystem(hadoop_conf)
        self.uri = (
            self._system.makeQualified(self._to_path(path)).toString().rstrip("/")
        )

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._child(""))

    def create(self) -> None:
        self._system.mkdirs(self._child(""))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the pattern, relative to this folder."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return sorted(self._relative(status) for status in statuses)

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map each file matched by :meth:`glob` to its size in bytes."""
        return {
            self._relative(status): status.getLen()
            for status in self._system.globStatus(self._child(pattern)) or []
        }

    def last(self, pattern: str) -> str | None:
        """Return the last :meth:`glob` match without fetching the names of the others."""
        statuses = self._system.globStatus(self._child(pattern))
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def modification_times(self) -> dict[str, int]:
        """List files recursively, mapping each relative path to its modification time in epoch milliseconds.

        Arrow lists the whole tree in one call, whereas Hadoop would need several JVM calls per file.
        """
        fs, path = resolve_arrow_path(self.uri)
        entries = fs.get_file_info(FileSelector(path, recursive=True))
        return {
            entry.path[len(path) + 1 :]: entry.mtime_ns // 1_000_000
            for entry in entries
            if entry.is_file
        }

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_unfinished-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def delete(self) -> None:
        self._system.delete(self._child(""), True)

    def delete_file(self, name: str) -> None:
        self._system.delete(self._child(name), False)

    def _child(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]


class CommitLog:
    """A log of sequentially numbered JSON records that track a job's completed work.

    A job writes its data before its commit record, so interrupted work is never treated as committed.
    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest commit's ID and record, or ``(0, {})`` if the log is empty.

        The folder is listed only once, so a streaming job does not slow down as the log grows.
        """
        commit_id = self._last_seen
        if not commit_id or not self._folder.exists(_record_name(commit_id)):
            commit_id = int(
                (self._folder.last("[0-9]*.json") or "0").removesuffix(".json")
            )
        while self._folder.exists(_record_name(commit_id + 1)):
            commit_id += 1
        self._last_seen = commit_id
        return commit_id, self.read(commit_id) if commit_id else {}

    def read(self, commit_id: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_record_name(commit_id)))

    def write(self, commit_id: int, record: dict[str, Any]) -> None:
        """Write a commit record. Raises ``FileExistsError`` if another run has already committed with this ID."""
        self._folder.create_file(
            _record_name(commit_id), json.dumps(record, indent=1).encode()
        )

    def append(self, record: dict[str, Any]) -> int:
        """Append a record that does not depend on earlier commits, and return its commit ID."""
        commit_id = self.latest()[0] + 1
        self.write(commit_id, record)
        return commit_id


def _record_name(commit_id: int) -> str:
    return f"{commit_id:010d}.json"
