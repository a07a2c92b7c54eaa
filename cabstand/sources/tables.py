"""Plain Parquet tables for fully rebuilt models and intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.schemas import Columns, to_ddl
from cabstand.sources.files import Folder, new_scratch_folder

# Keep row groups small: once decoded for a sort, rows take over ten times their on-disk size.
ROW_GROUP_BYTES = 16 << 20

LARGE_TABLE = {
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "compression": "zstd",
    "parquet.writer.version": "v2",
}
"""Write options for trip-level tables. Uses zstd because Snappy does not compress hexadecimal ids."""

# Entries that Spark creates in a table directory during a completed or interrupted write.
_TABLE_ENTRIES = "{part-*,_SUCCESS,_temporary}"
_VISIBLE_ENTRIES = "[^_.]*"


def read_table(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read Parquet with an explicit schema. Names are case-insensitive; columns missing from a file are null."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def replace_table(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    storage: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table.

    Raises ``FileExistsError`` if the path holds something other than a table, so a mistyped path cannot destroy data.
    ``storage`` holds Hadoop settings for this table.
    """
    spark, storage = rows.sparkSession, storage or {}
    folder = Folder(spark, path, storage)
    if (
        folder.is_file()
        or folder.last(_VISIBLE_ENTRIES)
        and not folder.last(_TABLE_ENTRIES)
    ):
        raise FileExistsError(f"{path} holds something other than a table")
    writer = rows.write.options(**storage, partitionOverwriteMode="static").partitionBy(
        *partition_by
    )
    writer.mode("overwrite").parquet(path)
    return spark.read.options(**storage).schema(rows.schema).parquet(path)


def refresh_table(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`replace_table`, for a small table with downstream readers.

    The new rows are materialized before the overwrite, so they can be derived from the existing table, which stays
    intact if the computation fails.
    """
    table_exists = Folder(rows.sparkSession, path).exists()
    return replace_table(
        materialize(rows, "next-table") if table_exists else rows, path
    )


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def truncate_partition(spark: SparkSession, path: str) -> None:
    """Truncate a partition of a lines table, if it exists. :func:`replace_partitions` cannot empty a partition."""
    if Folder(spark, path).exists():
        replace_table(create_local_df(spark, [], {"line_id": "bigint"}), path)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write the rows to shared scratch storage and read them back, so they are computed only once.

    The result survives executor loss and has a truncated lineage. Its size is known, so Spark can tell whether it is
    small enough to broadcast.
    """
    path = new_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so its size is known and it needs no Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
