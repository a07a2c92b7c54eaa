"""Discover externally converted monthly Parquet files and validate their values against the raw table schemas."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.labels import matching_condition_names
from cabstand.ingest.deliveries import Expected
from cabstand.operators.conform import conform_to_schema
from cabstand.operators.joins import union_all
from cabstand.schemas import GREEN, SERVICES_BY_NAME, Service
from cabstand.sources.files import Folder, to_metadata_path, to_plain_uri
from cabstand.sources.lake import (
    SOURCE_FILE,
    group_files_by_schema,
    list_files,
    scan_files,
    find_partially_read_files,
)
from cabstand.sources.tables import create_local_df

log = logging.getLogger(__name__)

RECORD_COLUMNS = {
    GREEN.time_names.get(name, name): dtype for name, dtype in GREEN.columns.items()
}
"""Column types for a record from either service, with standardized timestamp column names."""

_SERVICE_PATTERN = f"({'|'.join(SERVICES_BY_NAME)})"
_MONTH_PATTERN = "([12][0-9]{3}-(?:0[1-9]|1[0-2]))"
_MONTHLY_PATH_PATTERN = rf"(?:.*/)?(?:service=)?{_SERVICE_PATTERN}(?:_tripdata_|/file_month=){_MONTH_PATTERN}(?:\.parquet|-01)(?:/|$)"


@dataclass(frozen=True)
class ParquetMonths:
    """A batch of one service's files. ``files`` maps each to its month; ``by_types`` groups them by schema."""

    spark: SparkSession
    service: Service
    files: Mapping[str, Expected]
    by_types: Mapping[str, Sequence[str]]

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, processed_names: Collection[str]
    ) -> list[ParquetMonths]:
        """Find months whose file name is not in ``processed_names``, skipping any with an unreadable Parquet footer.

        A month is a file or folder named ``SERVICE_tripdata_YYYY-MM.parquet``, or a ``service=NAME/file_month=DATE``
        partition.
        """
        root = Folder(spark, folder).uri
        files_by_service = defaultdict(dict)
        for file in list_files(spark, folder):
            match = re.match(_MONTHLY_PATH_PATTERN, file.removeprefix(root))
            month = match and Expected(match[1], date.fromisoformat(f"{match[2]}-01"))
            if month and month.file_name not in processed_names:
                files_by_service[SERVICES_BY_NAME[month.service]][file] = month
        batches = []
        for service, files in files_by_service.items():
            files_by_schema, unreadable_files = group_files_by_schema(
                spark, list(files), service.columns
            )
            batches.append(
                cls(spark, service, files, files_by_schema).without(unreadable_files)
            )
        return [batch for batch in batches if batch.files]

    def without(self, corrupt_files: Collection[str]) -> ParquetMonths:
        """Return a copy that excludes every month containing one of ``corrupt_files``."""
        for file in sorted(corrupt_files):
            log.warning("cannot read %s", file)
        corrupt_months = {self.files[file] for file in corrupt_files}
        files = {
            file: month
            for file, month in self.files.items()
            if month not in corrupt_months
        }
        groups = {
            schema: [file for file in group if file in files]
            for schema, group in self.by_types.items()
        }
        return replace(
            self,
            files=files,
            by_types={schema: group for schema, group in groups.items() if group},
        )

    def without_torn_files(self) -> ParquetMonths:
        return self.without(find_partially_read_files(self.spark, self.by_types))

    def checked(self) -> DataFrame:
        """Return all rows cast to the service's schema, with ``source_file``, ``file_month`` and ``bad_columns``.

        Non-null values that fail to cast become null, and their columns are listed in ``bad_columns``. ``original``
        holds all source values as strings. Strings are trimmed of spaces before casting; empty strings count as null.
        """
        df = union_all(
            self._check(scan_files(self.spark, *group))
            for group in self.by_types.items()
        )
        months = [
            (to_metadata_path(uri), self.files[to_plain_uri(uri)].file_month)
            for uri in df.inputFiles()
        ]
        return df.join(
            create_local_df(
                self.spark, months, {SOURCE_FILE: "string", "file_month": "date"}
            ),
            SOURCE_FILE,
        )

    def _check(self, source_df: DataFrame) -> DataFrame:
        columns = self.service.columns
        aliases = self.service.time_names
        drifted = {
            name: dtype
            for name, dtype in source_df.dtypes
            if columns.get(name, dtype) != dtype
        }
        trimmed = {
            name: F.nullif(F.trim(name), F.lit(""))
            for name, dtype in drifted.items()
            if dtype == "string"
        }
        original = F.expr(
            f"map({', '.join(f'{name!r}, string({name})' for name in columns)})"
        )
        df = source_df.withColumn("original", original).withColumns(trimmed)
        df = df.withColumns({f"_has_{name}": F.isnotnull(name) for name in drifted})
        df = conform_to_schema(df, {**dict(df.dtypes), **columns})
        checks = dict(
            sorted(
                (aliases.get(name, name), f"_has_{name} AND {name} IS NULL")
                for name in drifted
            )
        )
        bad_columns = (
            matching_condition_names(checks)
            if checks
            else F.array().cast("array<string>")
        ).alias("bad_columns")
        return df.select(*columns, SOURCE_FILE, bad_columns, "original")
