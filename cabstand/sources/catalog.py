"""Register stored tables so that every session sharing the catalog can query them by name.

Each table is exposed as a view, which is replaced atomically and can be dropped without affecting the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession

from cabstand.schemas import to_ddl, quoted
from cabstand.sources.files import Folder
from cabstand.sources.published import (
    WRITE_COLUMN,
    PublishedTable,
    folder_of,
    parse_path_values,
)


def register_table(spark: SparkSession, view_name: str, path: str) -> None:
    """Create or replace a view over the plain Parquet table at ``path``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{quoted(Folder(spark, path).uri)}"
    )


def register_published_table(view_name: str, table: PublishedTable) -> None:
    """Create or replace a view over the table's current version.

    An external table covers all data folders, including superseded ones. The view filters it to the version's files.
    """
    spark, version = table.spark, table.current()
    partition_cols = [quoted(column) for column in (WRITE_COLUMN, *table.partition_by)]
    table_ddl = (
        f"({to_ddl({**version.columns, WRITE_COLUMN: 'string'})}) USING parquet"
        f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_quote_literal(table.data_uri)}"
    )
    # Include a hash of the DDL in the name so a schema or location change never reuses a stale catalog entry.
    external_table = (
        f"{view_name}_folders_{hashlib.sha256(table_ddl.encode()).hexdigest()[:8]}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")
    spark.catalog.recoverPartitions(external_table)

    folder_key_expr = " || '/' || ".join(
        f"ifnull(string({column}), '')" for column in partition_cols
    )
    files = sorted(path for path in version.paths if path != folder_of(path))
    version_filter = _in_predicate(folder_key_expr, map(_folder_key, version.paths))
    if files:
        file_keys = (f"{_folder_key(file)}/{file.rpartition('/')[2]}" for file in files)
        file_filter = _in_predicate(
            f"{folder_key_expr} || '/' || _metadata.file_name", file_keys
        )
        version_filter += f" AND (NOT {_in_predicate(folder_key_expr, map(_folder_key, files))} OR {file_filter})"
    select_list = ", ".join(map(quoted, table.read(version.only([])).columns))
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {external_table} WHERE {version_filter}"
    )


def _folder_key(path: str) -> str:
    return "/".join(value or "" for value in parse_path_values(path))


def _in_predicate(expr: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(_quote_literal, sorted(set(values))))
    return f"{expr} IN ({literals})" if literals else "false"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
