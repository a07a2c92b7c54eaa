"""Maintenance of published tables: small-file compaction and expiration of files superseded by rebuilds and merges."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from cabstand.sources.published import (
    Partition,
    PublishedTable,
    folder_of,
    partition_of,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    partitions: set[Partition]
    """Partitions whose files were compacted."""
    files_before: int
    files_after: int


class ExpirationResult(NamedTuple):
    deleted: list[str]
    due: list[str]
    """Expired files written by an earlier run. These are left for the storage system to clean up."""


def compact(
    table: PublishedTable, target_bytes: int = TARGET_FILE_BYTES, max_folders: int = 0
) -> CompactionResult:
    """Compact each partition's small files into files of up to ``target_bytes``, without changing the data.

    Files that cannot be combined are left as is, so compaction is idempotent. Only partitions with more than
    ``max_folders`` folders are considered and counted. The new version is published atomically.
    """
    current = table.current()
    partition_folders = defaultdict(set)
    for path in current.paths:
        partition_folders[partition_of(path)].add(folder_of(path))
    initial_sizes = sizes = table.file_sizes(
        current.where(lambda partition: len(partition_folders[partition]) > max_folders)
    )
    version = current
    # Compacted files can be much smaller than their inputs, so another pass may combine them further.
    while bins := _bin_pack_files(sizes, target_bytes):
        inputs = version.only(path for paths in bins for path in paths)
        staged = table.stage_joined(version, bins)
        version = table.file_by_file(version, inputs).without(inputs).plus(staged)
        previous_sizes, sizes = sizes, {
            path: size for path, size in sizes.items() if path not in inputs.paths
        }
        sizes |= table.file_sizes(staged)
        if len(sizes) >= len(previous_sizes):
            break
    if version != current:
        table.publish(version)
        log.info(
            "compacted %s from %d files to %d",
            table.path,
            len(initial_sizes),
            len(sizes),
        )
    return CompactionResult(
        {partition_of(path) for path in initial_sizes.keys() - sizes.keys()},
        len(initial_sizes),
        len(sizes),
    )


def expire_files(table: PublishedTable, retention: timedelta) -> ExpirationResult:
    """Find the files that were superseded at least ``retention`` ago, and delete those that this run wrote.

    Current data and pending writes are retained regardless of age. Only unreferenced files are deleted, so an
    interrupted run is safe to retry.
    """
    if retention < timedelta(0):
        raise ValueError("the retention period cannot be negative")
    expired = table.files_superseded_by(table.clock() - retention)
    deleted = table.delete_own(expired)
    return ExpirationResult(
        *(
            [f"{table.data_uri}/{path}" for path in sorted(paths)]
            for paths in (deleted, expired - deleted)
        )
    )


def _bin_pack_files(sizes: Mapping[str, int], target_bytes: int) -> list[list[str]]:
    """Group each partition's files into bins of up to ``target_bytes``, omitting single-file bins."""
    bins: list[list[str]] = []
    remaining_bytes = 0
    for path in sorted(
        sizes, key=lambda path: (str(partition_of(path)), sizes[path], path)
    ):
        if (
            not bins
            or sizes[path] > remaining_bytes
            or partition_of(path) != partition_of(bins[-1][0])
        ):
            bins.append([])
            remaining_bytes = target_bytes
        bins[-1].append(path)
        remaining_bytes -= sizes[path]
    return [paths for paths in bins if len(paths) > 1]
