"""Readers for externally written Parquet data that handle schema drift and corrupt files."""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.conform import conform_to_schema
from cabstand.operators.joins import union_all
from cabstand.schemas import GREEN, YELLOW, Columns, to_ddl
from cabstand.session import (
    JOB_ERRORS,
    is_read_failure,
    session_setting,
    run_concurrently,
)
from cabstand.shipping import ship_package
from cabstand.sources.files import resolve_arrow_path, to_metadata_path, to_plain_uri
from cabstand.sources.tables import create_local_df, materialize, replace_table

log = logging.getLogger(__name__)

SOURCE_FILE = "source_file"

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
_FOOTERS_PER_TASK = 200
# Spark part file names contain the task number and the write's UUID.
_SPARK_FILE = re.compile(r"(.*)/part-[0-9]+-([0-9a-f-]{36})[^/]*")


def list_files(
    spark: SparkSession, path: str, storage: Mapping[str, str] | None = None
) -> list[str]:
    """List non-hidden files recursively. Spark parallelizes the listing when there are many subfolders."""
    files_df = (
        spark.read.options(**(storage or {}), recursiveFileLookup=True)
        .format("binaryFile")
        .load(path)
    )
    return [
        to_plain_uri(uri)
        for uri in files_df.inputFiles()
        if not uri.rpartition("/")[2].startswith("_")
    ]


def group_files_by_schema(
    spark: SparkSession,
    files: Sequence[str],
    columns: Columns,
    storage: Mapping[str, str] | None = None,
) -> tuple[dict[str, list[str]], list[str]]:
    """Return the files grouped by their read schema for ``columns``, and the files with unreadable footers.

    A single job reads all footers to find matching schemas. Spark then infers the schema of one file per group, and of
    any file the tasks could not access. Not thread-safe, because it temporarily changes a session setting.
    """

    def infer_read_schema(group: list[str]) -> str | None:
        try:
            dtypes = spark.read.options(**(storage or {})).parquet(group[0]).dtypes
        except JOB_ERRORS as error:
            if not is_read_failure(error):
                raise
            return None
        file_types = {name.lower(): dtype for name, dtype in dtypes}
        # Reading a timezone-aware timestamp as TIMESTAMP_NTZ returns the wall-clock time that was written.
        type_overrides = {
            name: file_types[name]
            for name in columns
            if file_types.get(name) not in (None, "void", "timestamp")
        }
        return to_ddl({**columns, **type_overrides})

    digests = (
        _read_schema_digests(spark, files) if len(files) > 1 and not storage else {}
    )
    files_by_digest = defaultdict(list)
    files_by_schema = defaultdict(list)
    for file in sorted(files):
        files_by_digest[digests.get(file) or file].append(file)
    with session_setting(spark, _NANOS_AS_LONG, "true"):
        for schema, group in zip(
            run_concurrently(spark, infer_read_schema, files_by_digest.values()),
            files_by_digest.values(),
        ):
            files_by_schema[schema] += group
    unreadable_files = files_by_schema.pop(None, [])
    return dict(files_by_schema), unreadable_files


def scan_files(
    spark: SparkSession, schema: str, files: Sequence[str], **options
) -> DataFrame:
    """Read files that share a schema and add a ``source_file`` column."""
    df = spark.read.schema(schema).options(**options).parquet(*files)
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def find_partially_read_files(
    spark: SparkSession,
    files_by_schema: Mapping[str, Sequence[str]],
    loaded_df: DataFrame | None = None,
) -> list[str]:
    """Return the files that yield fewer rows than the row count in their footer.

    Spark can skip corrupt files, but does not report them and keeps any rows read before the failure. ``loaded_df`` is
    the result of such a read; if it is omitted, every column of every file is scanned.
    """
    scans = [
        scan_files(spark, *group, ignoreCorruptFiles=True)
        for group in files_by_schema.items()
    ]
    expected_counts_df = (
        union_all(scan.select(SOURCE_FILE) for scan in scans)
        .groupBy(SOURCE_FILE)
        .count()
    )
    if loaded_df is None:
        loaded_df = union_all(
            scan.where(F.pmod(F.hash(*scan.columns), F.lit(1)) == 0).select(SOURCE_FILE)
            for scan in scans
        )
    return [
        to_plain_uri(file)
        for file, _ in expected_counts_df.subtract(
            loaded_df.groupBy(SOURCE_FILE).count()
        ).collect()
    ]


def read_with_schema_drift(
    spark: SparkSession,
    path: str,
    columns: Columns,
    storage: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every Parquet file under ``path`` and conform it to ``columns``, regardless of its stored types.

    Times may be timestamps, strings or epoch nanoseconds; codes may be integers, doubles or strings. Files are grouped
    by schema, with one scan per group. For files from the same Spark write in the same folder, only one footer is
    inspected. ``storage`` holds Hadoop configuration for this read.
    """

    def read_group(schema: str, files: Sequence[str]) -> DataFrame:
        return (
            spark.read.options(**(storage or {}), recursiveFileLookup=True)
            .schema(schema)
            .parquet(*files)
        )

    files_by_write = defaultdict(list)
    for file in list_files(spark, path, storage):
        part_file_match = _SPARK_FILE.fullmatch(file)
        files_by_write[part_file_match.groups() if part_file_match else file].append(
            file
        )
    files_by_sample = {files[0]: files for files in files_by_write.values()}
    samples_by_schema, unreadable_files = group_files_by_schema(
        spark, list(files_by_sample), columns, storage
    )
    if unreadable_files:
        raise OSError(f"cannot read {', '.join(unreadable_files)}")
    paths_by_schema = {
        schema: [file for sample in samples for file in files_by_sample[sample]]
        for schema, samples in samples_by_schema.items()
    }
    if len(paths_by_schema) <= 1:
        paths_by_schema = {next(iter(paths_by_schema), to_ddl(columns)): [path]}
    return union_all(
        conform_to_schema(read_group(*group), columns)
        for group in paths_by_schema.items()
    )


def read_lake_trips(
    spark: SparkSession,
    green_path: str,
    yellow_path: str,
    storage: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union both services' lake data on their common typed columns, adding a lowercase ``service_type``."""
    green_df, yellow_df = (
        read_with_schema_drift(spark, path, service.columns, storage)
        .withColumnsRenamed(service.time_names)
        .withColumn("service_type", F.lit(service.name))
        for service, path in ((GREEN, green_path), (YELLOW, yellow_path))
    )
    return green_df.drop(*(set(green_df.columns) - set(yellow_df.columns))).unionByName(
        yellow_df
    )


class RecoveryResult(NamedTuple):
    rows: DataFrame
    """The output table: rows from the readable files, each with its ``source_file``."""
    files: DataFrame
    """One row per input file: ``source_file``, ``readable`` and the loaded ``row_count``."""


def load_readable_files(
    spark: SparkSession, input_path: str, columns: Columns, output_path: str
) -> RecoveryResult:
    """Load the readable Parquet files in ``input_path`` into the table at ``output_path`` and report corrupt files.

    Column types may vary between files. Each file is loaded in full or skipped entirely. A file is corrupt if its
    footer is unreadable or if fewer rows were loaded than the footer reports.
    """
    input_files = [
        to_metadata_path(uri)
        for uri in spark.read.schema(to_ddl(columns)).parquet(input_path).inputFiles()
    ]
    files_by_schema, unreadable_files = group_files_by_schema(
        spark, [to_plain_uri(uri) for uri in input_files], columns
    )
    target_schema = {**columns, SOURCE_FILE: "string"}
    scans = [
        scan_files(spark, *group, ignoreCorruptFiles=True, basePath=input_path)
        for group in files_by_schema.items()
    ]
    conformed_df = union_all(
        conform_to_schema(scan, target_schema)
        for scan in scans or [create_local_df(spark, [], target_schema)]
    )
    output_df = replace_table(conformed_df, output_path)

    partial_files = (
        find_partially_read_files(spark, files_by_schema, output_df)
        if files_by_schema
        else []
    )
    corrupt_plain_uris = {*unreadable_files, *partial_files}
    corrupt_files = [
        uri for uri in input_files if to_plain_uri(uri) in corrupt_plain_uris
    ]
    is_readable = ~F.col(SOURCE_FILE).isin(corrupt_files)
    if partial_files:
        output_df = replace_table(
            materialize(output_df.where(is_readable), "sound-rows"), output_path
        )
    for file in sorted(corrupt_files):
        log.warning("cannot read %s", file)
    files_df = create_local_df(
        spark, zip(input_files), {SOURCE_FILE: "string"}
    ).withColumn("readable", is_readable)
    counts_df = output_df.groupBy(SOURCE_FILE).agg(F.count("*").alias("row_count"))
    return RecoveryResult(
        output_df, files_df.join(counts_df, SOURCE_FILE, "left").fillna(0)
    )


def _read_schema_digests(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str | None]:
    """Map each file to a digest of its column names and types, or ``None`` if a task cannot read its footer."""

    def compute_schema_digest(uri: str) -> str | None:
        try:
            fs, path = resolve_arrow_path(uri)
            schema = pq.read_metadata(path, filesystem=fs).schema
        except (pa.ArrowException, OSError):
            return None
        column_types = [
            (column.path, column.physical_type, str(column.logical_type))
            for column in schema
        ]
        return hashlib.sha256(repr(column_types).encode()).hexdigest()

    @F.arrow_udf("string")
    def schema_digest_udf(uris: pa.Array) -> pa.Array:
        return pa.array(map(compute_schema_digest, uris.to_pylist()), pa.string())

    ship_package(spark)
    files_df = create_local_df(spark, zip(files), {"uri": "string"}).repartition(
        len(files) // _FOOTERS_PER_TASK + 1
    )
    return dict(files_df.select("uri", schema_digest_udf("uri")).collect())
