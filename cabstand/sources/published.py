"""Atomic, versioned updates for partitioned Parquet tables, using a stage-then-publish protocol.

Overwriting multiple Parquet partitions is not atomic: a job that fails midway leaves readers with a partial batch or
a missing partition. Instead, an update stages new folders alongside the old ones, then writes one commit record
listing the table's active paths: whole folders, or the remaining files of a partially superseded folder. Nothing is
overwritten, and :mod:`cabstand.sources.upkeep` handles the obsolete files::

    TABLE/data/write=ID/service_type=Green/pickup_month=2019-01-01/part-....parquet
    TABLE/_versions/0000000002.json
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import span_pushdown_filter, day_of, epoch_micros
from cabstand.operators.layout import cluster_by
from cabstand.schemas import Columns, to_ddl, quoted
from cabstand.session import run_concurrently, limit_split_size
from cabstand.sources.files import Folder, CommitLog
from cabstand.sources.tables import LARGE_TABLE, ROW_GROUP_BYTES, create_local_df

Partition = tuple[str | None, ...]
"""Partition column values, as strings."""

WRITE_COLUMN = "write"
FILE_COLUMN = "_file"
_DATA_FILE_GLOB = "part-*.parquet"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def folder_of(path: str) -> str:
    """Return a data file's parent folder, or the path itself if it is a data folder."""
    return "/".join(segment for segment in path.split("/") if "=" in segment)


def parse_path_values(path: str) -> Partition:
    """Parse a data folder or file path into its write ID followed by its partition values."""
    values = (
        unquote(segment.split("=", 1)[1]) for segment in folder_of(path).split("/")
    )
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def partition_of(path: str) -> Partition:
    return parse_path_values(path)[1:]


def _new_write_id(base_version: int) -> str:
    """Generate a unique folder name for a write made while ``base_version`` is current."""
    return f"{WRITE_COLUMN}={base_version}-{uuid.uuid4().hex}"


def _parse_base_version(path: str) -> int:
    """Return the version number that was current when the data was written."""
    match = re.match(rf"{WRITE_COLUMN}=([0-9]+)-", path)
    return int(match[1]) if match else 0


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's schema and data paths, with arbitrary commit metadata from the writer in ``note``.

    ``number`` is the published version this snapshot represents or derives from, or 0 if nothing has been published.
    """

    number: int = 0
    columns: Columns = field(default_factory=dict)
    paths: frozenset[str] = frozenset()
    note: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> set[Partition]:
        return set(map(partition_of, self.paths))

    def holds(self, file: str) -> bool:
        return file in self.paths or folder_of(file) in self.paths

    def only(self, paths: Iterable[str]) -> TableVersion:
        return replace(self, paths=frozenset(paths))

    def where(self, partition_filter: Callable[[Partition], bool]) -> TableVersion:
        return self.only(
            path for path in self.paths if partition_filter(partition_of(path))
        )

    def overlapping(self, other: TableVersion) -> TableVersion:
        """Keep only the paths in partitions shared with ``other``."""
        return self.where(other.partitions.__contains__)

    def without(self, other: TableVersion) -> TableVersion:
        return self.only(self.paths - other.paths)

    def plus(self, other: TableVersion) -> TableVersion:
        """Add the paths of ``other`` and merge schemas. New columns are appended; none are dropped or change type."""
        conflicting_cols = [
            name
            for name, dtype in other.columns.items()
            if self.columns.get(name, dtype) != dtype
        ]
        if conflicting_cols:
            raise ValueError(
                f"columns would change their type: {', '.join(conflicting_cols)}"
            )
        return replace(
            self,
            columns={**self.columns, **other.columns},
            paths=self.paths | other.paths,
        )

    def noting(self, **note: Any) -> TableVersion:
        return replace(self, note={**self.note, **note})


class PublishedTable:
    """A versioned table at ``path``, partitioned by data columns and by ``derived`` columns hidden from readers.

    If a ``time`` column is set, each file is sorted by it to enable data skipping on time filters.
    A compacted file contains the sorted runs of its input files.
    ``clock`` supplies commit timestamps and can be overridden when replaying history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Iterable[str] = (),
        derived: Mapping[str, Column] | None = None,
        time: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.clock: Callable[[], datetime] = partial(datetime.now, UTC)
        self._time = time
        self._own_folders: set[str] = set()
        self._derived = dict(derived or {})
        self.partition_by = (*partition_by, *self._derived)
        self._data = Folder(spark, f"{path}/data")
        self._journal = CommitLog(spark, f"{path}/_versions")

    @property
    def data_uri(self) -> str:
        return self._data.uri

    def current(self) -> TableVersion:
        """Return the latest published version, or an empty version 0 if the table does not exist."""
        version_number, record = self._journal.latest()
        return (
            _parse_version(version_number, record) if version_number else TableVersion()
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, by default the current one. Columns missing from older folders are read as null."""
        return self._open(version or self.current())

    def read_with_files(self, version: TableVersion) -> DataFrame:
        """Like :meth:`read`, but add a ``_file`` column with each row's source file URI."""
        return self._open(version, f"_metadata.file_path AS {FILE_COLUMN}")

    def relative_path(self, uri: str) -> str:
        """Convert a data file URI to the relative path stored in a version."""
        return unquote("/".join(uri.split("/")[-len(self.partition_by) - 2 :]))

    def at_times_of(self, df: DataFrame) -> Column:
        """Build a pushdown filter matching every stored row whose timestamp is in ``df``, with few false positives."""
        if not self._time:
            return F.lit(True)
        daily_bounds_df = df.groupBy(day_of(self._time)).agg(
            F.min(self._time).alias("first"), F.max(self._time).alias("last")
        )
        time_ranges = set(
            map(
                tuple,
                daily_bounds_df.select(
                    epoch_micros("first"), epoch_micros("last")
                ).collect(),
            )
        )
        time_filter = span_pushdown_filter(self._time, time_ranges - {(None, None)})
        return (
            time_filter | F.isnull(self._time)
            if (None, None) in time_ranges
            else time_filter
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the partition columns so the write produces a small number of evenly sized files."""
        partition_cols = (
            name for name in self.partition_by if name not in self._derived
        )
        return cluster_by(df, *partition_cols, derived=self._derived)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of ``df`` belong to."""
        partitions_df = df.withColumns(self._derived).selectExpr(
            *(f"string({name})" for name in self.partition_by)
        )
        return set(map(tuple, partitions_df.distinct().collect()))

    def folders_touched_by(self, df: DataFrame) -> TableVersion:
        """Return the current version pruned to the partitions present in ``df``."""
        current = self.current()
        return (
            current.where(self.partitions_of(df).__contains__)
            if current.paths
            else current
        )

    def stage(self, df: DataFrame) -> TableVersion:
        """Write ``df`` to new folders that are invisible to readers until published.

        Each task writes one file per table partition it has rows for, so the input should be :meth:`clustered` or
        already grouped that way. Each task also sorts its entire output, so direct file scans use small splits.
        """
        write_id = _new_write_id(self._journal.latest()[0])
        df = df.withColumns(self._derived)
        sorted_df = (
            df.sortWithinPartitions(*self.partition_by, self._time)
            if self._time
            else df
        )
        with limit_split_size(self.spark, ROW_GROUP_BYTES):
            sorted_df.write.options(**LARGE_TABLE).partitionBy(
                *self.partition_by
            ).parquet(f"{self._data.uri}/{write_id}")
        folders = frozenset(self._data.glob(self._folder_pattern(write_id)))
        self._own_folders |= folders
        return TableVersion(columns=dict(df.dtypes), paths=folders)

    def stage_joined(
        self, version: TableVersion, file_groups: Iterable[Collection[str]]
    ) -> TableVersion:
        """Compact each group of a version's files into one staged file. Files in a group must share a partition.

        One task streams each group directly into the partition folder, which avoids a shuffle or sort.
        """
        base_version = self._journal.latest()[0]

        def compact_files(files: Collection[str]) -> str:
            folder = "/".join(
                [_new_write_id(base_version), *folder_of(min(files)).split("/")[1:]]
            )
            df = self.read(version.only(files)).drop(*self.partition_by)
            df.coalesce(1).write.options(**LARGE_TABLE).parquet(
                f"{self._data.uri}/{folder}"
            )
            return folder

        folders = run_concurrently(
            self.spark,
            compact_files,
            file_groups,
            self.spark.sparkContext.defaultParallelism,
        )
        self._own_folders.update(folders)
        return version.only(folders)

    def publish(self, version: TableVersion) -> None:
        """Atomically commit a version. Fails if another version has been published since it was derived."""
        record = {
            "columns": dict(version.columns),
            "folders": sorted(version.paths),
            "note": dict(version.note),
        }
        self._journal.write(
            version.number + 1, {**record, "published_at": self.clock().timestamp()}
        )

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Replace the entire table with ``df``, which may be derived from the table itself."""
        base_version = self.current().number
        self.publish(replace(self.stage(df), number=base_version, note=note))

    def replace_partitions(
        self, df: DataFrame, partition_filter: Callable[[Partition], bool]
    ) -> None:
        """Replace matching partitions with ``df``, emptying any that receive no rows. Others are not rewritten."""
        current = self.current()
        staged = self.stage(df)
        unexpected_partitions = [
            partition
            for partition in staged.partitions
            if not partition_filter(partition)
        ]
        if unexpected_partitions:
            raise ValueError(
                f"rows fall outside the partitions being replaced: {unexpected_partitions}"
            )
        self.publish(current.without(current.where(partition_filter)).plus(staged))

    def file_sizes(self, version: TableVersion) -> dict[str, int]:
        """Map each data file in a version to its size in bytes."""
        folder_listings = (
            self._data.sizes(f"{folder}/{_DATA_FILE_GLOB}")
            for folder in set(map(folder_of, version.paths))
        )
        return {
            file: size
            for sizes in folder_listings
            for file, size in sizes.items()
            if version.holds(file)
        }

    def file_by_file(self, version: TableVersion, files: TableVersion) -> TableVersion:
        """Expand the version's folders that contain ``files`` into file paths, so files can be removed individually."""
        folders = version.only(version.paths & set(map(folder_of, files.paths)))
        return version.without(folders).plus(version.only(self.file_sizes(folders)))

    def stored_files(self) -> list[str]:
        """List all data files, including superseded and unpublished ones."""
        return self._data.glob(
            f"{self._folder_pattern(f'{WRITE_COLUMN}=*')}/{_DATA_FILE_GLOB}"
        )

    def unused_files(self) -> list[str]:
        current = self.current()
        return [
            f"{self._data.uri}/{file}"
            for file in self.stored_files()
            if not current.holds(file)
        ]

    def files_superseded_by(self, cutoff: datetime) -> set[str]:
        """Return the files that no version has referenced since ``cutoff`` and no pending write can still publish."""
        files = set(self.stored_files())
        for version_number in range(self._journal.latest()[0], 0, -1):
            record = self._journal.read(version_number)
            files -= set(filter(_parse_version(version_number, record).holds, files))
            if record.get("published_at", 0) <= cutoff.timestamp():
                return {
                    file for file in files if _parse_base_version(file) < version_number
                }
        return set()

    def delete_own(self, files: Collection[str]) -> set[str]:
        """Delete and return the subset of ``files`` written by this instance."""
        folders = self._own_folders & set(map(folder_of, files))
        owned_files = {
            file
            for folder in folders
            for file in self._data.glob(f"{folder}/{_DATA_FILE_GLOB}")
            if file in files
        }
        for file in sorted(owned_files):
            self._data.delete_file(file)
        return owned_files

    def _open(self, version: TableVersion, *extra_exprs: str) -> DataFrame:
        if not version.columns:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        columns = {**version.columns, WRITE_COLUMN: "string"}
        if version.paths:
            reader = self.spark.read.schema(to_ddl(columns)).option(
                "basePath", self._data.uri
            )
            df = reader.parquet(
                *(f"{self._data.uri}/{path}" for path in sorted(version.paths))
            )
        else:
            df = create_local_df(self.spark, [], columns)
        return df.selectExpr(
            *(quoted(name) for name in version.columns if name not in self._derived),
            *extra_exprs,
        )

    def _folder_pattern(self, write_id: str) -> str:
        return "/".join([write_id, *(f"{name}=*" for name in self.partition_by)])


def _parse_version(version_number: int, record: Mapping[str, Any]) -> TableVersion:
    return TableVersion(
        version_number, record["columns"], frozenset(record["folders"]), record["note"]
    )
