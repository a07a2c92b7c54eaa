"""Upsert by key into Parquet tables, which do not support ``MERGE INTO``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.fingerprints import FingerprintSet
from cabstand.operators.joins import join_null_safe
from cabstand.sources.published import FILE_COLUMN, PublishedTable, TableVersion
from cabstand.sources.tables import materialize

# About 50 MB of trip IDs.
MAX_BROADCAST_KEYS = 1_000_000


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, which would make the merge nondeterministic."""


@dataclass(frozen=True)
class MergeResult:
    """A merge whose data files have been written. It takes effect when ``after`` is published."""

    before: TableVersion
    batch: TableVersion
    after: TableVersion
    inserted: int
    updated: int
    updated_keys: DataFrame

    @property
    def replaced(self) -> TableVersion:
        """The existing files that the merge rewrote."""
        return self.after.only(self.before.paths - self.after.paths)


class _KeyMatches:
    """Key matches between a staged batch and existing rows. Only keys sharing a fingerprint are shuffled and compared.

    ``stored_files`` and ``batch_files`` map each file that contains a match to its matched row count.
    """

    def __init__(
        self,
        table: PublishedTable,
        before: TableVersion,
        staged: TableVersion,
        key: Sequence[str],
    ):
        self._table, self._key = table, key
        self.stored_files: dict[str, int] = {}
        self.batch_files: dict[str, int] = {}
        self.batch_has_repeats = False

        keys_df = table.read_with_files(staged).select(
            *key, FILE_COLUMN, F.lit(True).alias("_is_new")
        )
        candidates = before.plus(staged).only(before.overlapping(staged).paths)
        if candidates.paths:
            stored_df = table.read_with_files(candidates).where(
                table.at_times_of(table.read(staged))
            )
            keys_df = keys_df.union(stored_df.select(*key, FILE_COLUMN, F.lit(False)))
        duplicate_hashes = FingerprintSet.repeated_in(keys_df, key)
        counts_df = (
            duplicate_hashes.pick(keys_df, key)
            .groupBy(*keys_df.columns)
            .agg(F.count("*").alias("_rows"))
        )
        sum_exprs = {
            "_in_batch": "sum(IF(_is_new, _rows, 0))",
            "_in_table": "sum(IF(_is_new, 0, _rows))",
        }
        key_window = Window.partitionBy(*key)
        self._places = counts_df.withColumns(
            {name: F.expr(expr).over(key_window) for name, expr in sum_exprs.items()}
        )
        if not duplicate_hashes.count:
            return
        self._places = materialize(self._places, "matched-keys")
        aggs = F.expr("sum(IF(_in_batch > 0 AND _in_table > 0, _rows, 0))"), F.max(
            "_in_batch"
        )
        for file, is_new, match_count, max_copies in (
            self._places.groupBy(FILE_COLUMN, "_is_new").agg(*aggs).collect()
        ):
            self.batch_has_repeats |= max_copies > 1
            if match_count:
                (self.batch_files if is_new else self.stored_files)[file] = match_count

    def keys_in(self, files: Sequence[str]) -> DataFrame:
        matched_df = self._places.where("_in_batch > 0 AND _in_table > 0")
        return matched_df.where(F.col(FILE_COLUMN).isin(files)).select(*self._key)

    def taken_out(
        self,
        version: TableVersion,
        file_counts: Mapping[str, int],
        max_broadcast_keys: int,
    ) -> TableVersion:
        """Rewrite the given files without their matched rows and return the resulting table version."""
        table = self._table
        for chunk in _chunk_files(file_counts, max_broadcast_keys):
            stale = version.only(map(table.relative_path, chunk))
            df = table.read(stale)
            keys_df = self.keys_in(chunk)
            if sum(file_counts[file] for file in chunk) <= max_broadcast_keys:
                unmatched_df = join_null_safe(
                    df, F.broadcast(keys_df), self._key, "left_anti"
                )
            else:
                unmatched_df = table.clustered(
                    join_null_safe(df, keys_df, self._key, "left_anti")
                )
            version = (
                table.file_by_file(version, stale)
                .without(stale)
                .plus(table.stage(unmatched_df))
            )
        return version


def _chunk_files(match_counts: Mapping[str, int], limit: int) -> list[list[str]]:
    """Group files into chunks of at most ``limit`` matches. A file over the limit gets its own chunk."""
    chunks: list[list[str]] = []
    remaining_capacity = 0
    for file in sorted(match_counts):
        if match_counts[file] > remaining_capacity:
            chunks.append([])
            remaining_capacity = limit
        chunks[-1].append(file)
        remaining_capacity -= match_counts[file]
    return chunks


def prepare_merge(
    table: PublishedTable,
    batch_df: DataFrame,
    key: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> MergeResult:
    """Write the data files for an upsert of the batch without publishing the new table version.

    The key must determine a row's partition and timestamp. The batch is computed and written once. Matching uses only
    the key columns, within the batch's partitions and time ranges, and only files that contain a match are rewritten.
    These are filtered with a broadcast anti join, up to ``max_broadcast_keys`` matches at a time; a single file over
    that limit is shuffled instead.
    """
    before = table.current()
    staged = table.stage(batch_df)
    combined = before.plus(staged)
    if not staged.paths:
        return MergeResult(
            before, staged, combined, 0, 0, table.read(staged).select(*key)
        )
    matches = _KeyMatches(table, before, staged, key)
    if matches.batch_has_repeats:
        raise DuplicateKeyError(f"the batch holds a {', '.join(key)} more than once")

    before = table.file_by_file(
        before, combined.only(map(table.relative_path, matches.stored_files))
    )
    after = matches.taken_out(
        before.plus(staged), matches.stored_files, max_broadcast_keys
    )
    updated_count = sum(matches.stored_files.values())
    inserted_count = table.read(staged).count() - updated_count
    return MergeResult(
        before,
        staged,
        after,
        inserted_count,
        updated_count,
        matches.keys_in(list(matches.batch_files)),
    )


def merge_into(
    table: PublishedTable, batch_df: DataFrame, key: Sequence[str]
) -> MergeResult:
    """Upsert the batch atomically. On failure, the table is left unchanged."""
    merge = prepare_merge(table, batch_df, key)
    table.publish(merge.after)
    return merge


def insert_new_rows(
    table: PublishedTable, batch_df: DataFrame, key: Sequence[str]
) -> None:
    """Insert rows whose key is not in the table. Only batch files that contain an existing key are written twice."""
    before = table.current()
    staged = table.stage(batch_df)
    if not before.overlapping(staged).paths:
        table.publish(before.plus(staged))
        return
    matches = _KeyMatches(table, before, staged, key)
    table.publish(
        before.plus(matches.taken_out(staged, matches.batch_files, MAX_BROADCAST_KEYS))
    )
    table.delete_own(set(map(table.relative_path, matches.batch_files)))


def label_merge_actions(
    table: PublishedTable, merge: MergeResult, key: Sequence[str]
) -> DataFrame:
    """Return the table after :func:`merge_into` with a ``merge_action`` column: 'inserted', 'updated' or 'kept'."""
    batch = merge.after.only(merge.batch.paths)
    overlapping = batch.overlapping(merge.replaced)

    def read_with_action(version: TableVersion, action: str) -> DataFrame:
        return table.read(version).withColumn("merge_action", F.lit(action))

    updated_keys_df = merge.updated_keys.withColumn("merge_action", F.lit("updated"))
    if merge.updated <= MAX_BROADCAST_KEYS:
        updated_keys_df = F.broadcast(updated_keys_df)
    return (
        join_null_safe(table.read(overlapping), updated_keys_df, key, "left")
        .fillna({"merge_action": "inserted"})
        .unionByName(read_with_action(batch.without(overlapping), "inserted"))
        .unionByName(read_with_action(merge.after.without(batch), "kept"))
    )
