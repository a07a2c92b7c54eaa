from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabstand.operators.merge import (
    DuplicateKeyError,
    label_merge_actions,
    merge_into,
    prepare_merge,
)
from cabstand.sources.catalog import register_published_table
from cabstand.sources.files import Folder
from cabstand.sources.published import PublishedTable, partition_of
from cabstand.sources.tables import create_local_df
from cabstand.sources.upkeep import compact, expire_files
from tests.support import SimulatedCrash, collect_sorted_rows, stopping_at

COLUMNS = {"id": "int", "part": "string", "value": "bigint"}
INITIAL_ROWS = [(1, "a", 10), (2, "a", 20), (3, "b/ c", 30), (4, None, 40)]


@pytest.fixture
def table(spark, tmp_path):
    published_table = PublishedTable(spark, str(tmp_path / "a table"), ["part"])
    published_table.replace(create_local_df(spark, INITIAL_ROWS, COLUMNS).coalesce(1))
    return published_table


def test_staged_table_is_not_readable_before_publish(spark, tmp_path):
    unpublished_table = PublishedTable(spark, str(tmp_path), ["part"])
    unpublished_table.stage(create_local_df(spark, INITIAL_ROWS, COLUMNS).coalesce(1))
    with pytest.raises(FileNotFoundError):
        unpublished_table.read()
    assert len(unpublished_table.unused_files()) == 3


def test_merge_upserts_and_rewrites_only_matched_files(spark, table):
    merge = merge_into(
        table,
        create_local_df(
            spark, [(2, "a", None), (4, None, 41), (5, "b/ c", 50)], COLUMNS
        ),
        ["id"],
    )
    assert (merge.inserted, merge.updated) == (1, 2)
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 10),
        (2, "a", None),
        (3, "b/ c", 30),
        (4, None, 41),
        (5, "b/ c", 50),
    ]
    actions = collect_sorted_rows(
        label_merge_actions(table, merge, ["id"]), "id", "merge_action"
    )
    assert actions == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
        (4, "updated"),
        (5, "inserted"),
    ]
    assert {
        partition_of(folder) for folder in merge.before.paths & merge.after.paths
    } == {("b/ c",)}


def test_merge_above_broadcast_limit_produces_same_rows(spark, table):
    batch_df = create_local_df(spark, [(2, "a", None), (4, None, 41)], COLUMNS)
    table.publish(prepare_merge(table, batch_df, ["id"], max_broadcast_keys=1).after)
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 10),
        (2, "a", None),
        (3, "b/ c", 30),
        (4, None, 41),
    ]


def test_compaction_consolidates_partition_folders_and_preserves_rows(spark, table):
    new_rows = [(5, "a", 50), (6, None, 60), (7, "d", 70)]
    uncompacted_version = merge_into(
        table, create_local_df(spark, new_rows, COLUMNS), ["id"]
    ).after
    with stopping_at(PublishedTable, "publish"), pytest.raises(SimulatedCrash):
        compact(table)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows
    assert compact(table) == ({("a",), (None,)}, 6, 4)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows
    assert len(table.current().paths) == 4
    assert {
        partition_of(folder)
        for folder in uncompacted_version.paths & table.current().paths
    } == {("b/ c",), ("d",)}
    assert compact(table) == (set(), 4, 4)


def make_small_files_df(spark, num_files: int, rows_per_file: int = 10):
    ids_df = spark.range(num_files * rows_per_file, numPartitions=num_files)
    return ids_df.selectExpr("int(id) AS id", "'b/ c' AS part", "id AS value")


def test_compaction_writes_files_near_target_size(spark, table):
    table.replace(
        make_small_files_df(spark, 12, 5000).withColumn("value", F.xxhash64("id"))
    )
    target_bytes = int(4.5 * max(table.file_sizes(table.current()).values()))
    assert compact(table, target_bytes)[1:] == (12, 3)
    assert max(table.file_sizes(version := table.current()).values()) <= target_bytes
    assert (
        compact(table, target_bytes).partitions == set() and table.current() == version
    )
    assert table.read().distinct().count() == table.read().count() == 60_000


def test_single_row_update_rewrites_only_one_file(spark, table):
    table.replace(make_small_files_df(spark, 8))
    expected = {row_id: row_id for row_id in range(80)}
    for updated_id in (33, 55):
        files_before = set(table.file_sizes(table.current()))
        merge_into(
            table, create_local_df(spark, [(updated_id, "b/ c", -1)], COLUMNS), ["id"]
        )
        assert len(files_before - set(table.file_sizes(table.current()))) == 1
        expected[updated_id] = -1
    register_published_table("restated", table)
    for df in (table.read(), spark.table("restated")):
        assert collect_sorted_rows(df, "id", "value") == sorted(expected.items())


def test_expiry_deletes_only_own_superseded_files_past_retention(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), ["part"])
    retention = timedelta(days=30)

    def advance_to_day(day: int) -> PublishedTable:
        table.clock = lambda: datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=day)
        return table

    advance_to_day(0).replace(make_small_files_df(spark, 2))
    advance_to_day(10).replace(make_small_files_df(spark, 3))
    merge_into(
        advance_to_day(20), create_local_df(spark, [(0, "b/ c", -1)], COLUMNS), ["id"]
    )
    staged_write = table.stage(make_small_files_df(spark, 1))
    expected_rows = collect_sorted_rows(table.read())
    assert expire_files(advance_to_day(39), retention) == ([], [])
    with stopping_at(Folder, "delete_file", call=2), pytest.raises(SimulatedCrash):
        expire_files(advance_to_day(40), retention)
    assert len(expire_files(advance_to_day(40), retention).deleted) == 1

    later_run_result = expire_files(
        PublishedTable(spark, str(tmp_path), ["part"]), retention
    )
    assert later_run_result.deleted == [] and len(later_run_result.due) == 1
    assert expire_files(advance_to_day(50), retention) == (later_run_result.due, [])
    assert set(table.stored_files()) == set(
        table.file_sizes(table.current().plus(staged_write))
    )
    assert collect_sorted_rows(table.read()) == expected_rows


def test_rejected_or_failed_merge_leaves_table_unchanged(spark, table):
    with pytest.raises(DuplicateKeyError):
        merge_into(
            table, create_local_df(spark, [(7, "a", 1), (7, "d", 2)], COLUMNS), ["id"]
        )
    with pytest.raises(ValueError, match="type"):
        merge_into(
            table,
            create_local_df(spark, [(1, "a", "ten")], {**COLUMNS, "value": "string"}),
            ["id"],
        )
    with pytest.raises(PySparkException):
        merge_into(
            table,
            table.read().withColumn(
                "value", F.expr("IF(id = 3, raise_error('lost'), 0L)")
            ),
            ["id"],
        )
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_readers_keep_their_snapshot_and_stale_commit_is_rejected(spark, table):
    snapshot_df = table.read()
    stale_merge = prepare_merge(
        table, create_local_df(spark, [(1, "a", 11)], COLUMNS), ["id"]
    )
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    table.replace(table.read().where("id = 3"))
    with pytest.raises(FileExistsError):
        table.publish(stale_merge.after)
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[2]]
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_schema_evolution_appends_columns_and_never_drops_them(spark, table):
    merge_into(
        table,
        create_local_df(
            spark, [(9, "a", "new")], {"id": "int", "part": "string", "note": "string"}
        ),
        ["id"],
    )
    assert collect_sorted_rows(table.read()) == [
        *((*row, None) for row in INITIAL_ROWS),
        (9, "a", None, "new"),
    ]


def test_replace_partitions_clears_those_without_new_rows_and_rejects_out_of_scope_rows(
    spark, table
):
    is_target_partition = {("a",), (None,)}.__contains__
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(
            create_local_df(spark, [(8, "d", 80)], COLUMNS), is_target_partition
        )
    table.replace_partitions(
        create_local_df(spark, [(8, "a", 80)], COLUMNS), is_target_partition
    )
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[2], (8, "a", 80)]
