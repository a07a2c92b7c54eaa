"""Convert CSV deliveries to the Parquet lake, committing each scheduled month once and atomically."""

from __future__ import annotations

import csv
import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabstand.ingest.deliveries import (
    SCHEDULE,
    Deliveries,
    Expected,
    field_count,
    split_csv_line,
    has_text,
    quoted_field_count,
)
from cabstand.operators.layout import cluster_by
from cabstand.schemas import Columns, to_ddl, quoted
from cabstand.session import run_concurrently
from cabstand.sources.files import CommitLog
from cabstand.sources.tables import (
    truncate_partition,
    create_local_df,
    replace_partitions,
)

log = logging.getLogger(__name__)

_ORIGIN_COLUMNS = {"line_id": "bigint", "service": "string", "file_month": "date"}
_REPORT_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "status": "string",
    "row_count": "bigint",
}
_LINE_COUNT_EXPRS = (
    "count_if(filled) AS lines",
    "count_if(NOT filled) AS blank_lines",
    "count_if(filled AND width IS NULL) AS misquoted",
    "max(width) AS widest",
)


class LakeMonth(NamedTuple):
    """Metadata for a converted delivery. ``columns`` holds the normalized column names in header order."""

    file_name: str
    service: str
    file_month: date
    columns: list[str]
    row_count: int
    blank_lines: int = 0
    delivery: Sequence = ()
    """Sort key of arrival time and ``file_id``. A later delivery compares greater."""
    quoted: bool = False

    @property
    def folder(self) -> str:
        return f"service={self.service}/file_month={self.file_month}"


class Lake:
    """Parquet data partitioned as ``service=NAME/file_month=DATE``, with one raw string column per header field.

    A month is visible only once it is in the commit log. Partial output from an interrupted run is overwritten by the
    next run. Blank line IDs are stored separately so that source line numbers can be derived from IDs alone.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, f"{path}/_converted")

    def months(self) -> list[LakeMonth]:
        entries = self._journal.latest()[1].values()
        return [
            LakeMonth(
                **{**entry, "file_month": date.fromisoformat(entry["file_month"])}
            )
            for entry in entries
        ]

    def read(self, months: Sequence[LakeMonth], columns: Sequence[str]) -> DataFrame:
        """Read the lineage columns and the given string columns for ``months``. Missing columns are null."""
        schema = {**_ORIGIN_COLUMNS, **dict.fromkeys(columns, "string")}
        return self._open(
            self.path, [month for month in months if month.row_count], schema
        )

    def line_ids(self, months: Sequence[LakeMonth]) -> DataFrame:
        """Return the lineage columns for every line in ``months``, including blank lines."""
        months_with_blanks = [month for month in months if month.blank_lines]
        blank_df = self._open(
            f"{self.path}/_blank_lines", months_with_blanks, _ORIGIN_COLUMNS
        )
        return self.read(months, []).unionByName(blank_df)

    def add(
        self, months: Sequence[LakeMonth], df: DataFrame, blank_df: DataFrame
    ) -> None:
        """Write and commit the given months, overwriting any earlier deliveries."""
        version, entries = self._journal.latest()
        tables = {self.path: df}
        if any(month.blank_lines for month in months):
            tables[f"{self.path}/_blank_lines"] = blank_df
        run_concurrently(
            self.spark,
            lambda path: replace_partitions(
                tables[path], path, "service", "file_month"
            ),
            tables,
        )
        for month in months:
            if not month.row_count:
                truncate_partition(self.spark, f"{self.path}/{month.folder}")
        new_entries = {
            month.file_name: {**month._asdict(), "file_month": str(month.file_month)}
            for month in months
        }
        self._journal.write(version + 1, {**entries, **new_entries})

    def _open(
        self, path: str, months: Sequence[LakeMonth], schema: Columns
    ) -> DataFrame:
        if not months:
            return create_local_df(self.spark, [], schema)
        partition_paths = (f"{path}/{month.folder}" for month in months)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", path)
            .parquet(*partition_paths)
        )


def normalize_header(header_line: str, is_quoted: bool = False) -> list[str]:
    """Return trimmed, lowercase column names, replacing invalid, duplicate or reserved ones with positional names."""
    names: list[str] = []
    for pos, field in enumerate(
        next(csv.reader([header_line])) if is_quoted else header_line.split(","),
        start=1,
    ):
        name = field.strip(" ").lower()
        is_valid = (
            re.fullmatch(r"[a-z][a-z0-9_]*", name)
            and name not in names
            and name not in _ORIGIN_COLUMNS
        )
        names.append(name if is_valid else f"_field_{pos}")
    return names


class ConversionPlan(NamedTuple):
    """The planned result of converting a set of deliveries, before anything is written."""

    report: DataFrame
    """One row per delivery: ``file_id``, ``file_name``, ``status`` and the ``row_count`` it adds to the lake."""
    months: dict[int, LakeMonth]
    """The deliveries to convert, keyed by ``file_id``."""
    lines: DataFrame
    """All lines of the deliveries to convert."""


def plan_conversion(
    deliveries: Deliveries,
    schedule: Sequence[Expected] = SCHEDULE,
    converted_months: Sequence[LakeMonth] = (),
    corrections: bool = False,
) -> ConversionPlan:
    """Select the earliest valid delivery for each scheduled month that is not in ``converted_months``.

    With ``corrections``, select the latest valid delivery instead, including newer deliveries of converted months.

    A delivery's status is 'unlisted' (name not in the schedule), 'skipped' (another delivery takes precedence),
    'failed' (unreadable, no header, a misplaced quote, or a line with more fields than the header) or 'converted'.
    Ineligible deliveries are not opened.
    """
    expected = {month.file_name: month for month in schedule}
    stored_keys = {month.file_name: list(month.delivery) for month in converted_months}
    # Safe to collect: there is only one small metadata row per file.
    files = sorted(
        deliveries.files.collect(), key=_delivery_sort_key, reverse=corrections
    )
    candidate_ids = {
        file.file_id
        for file in files
        if file.file_name in expected
        and (
            file.file_name not in stored_keys
            or corrections
            and _delivery_sort_key(file) > stored_keys[file.file_name]
        )
    }
    headers, lines = deliveries.open(
        deliveries.files.where(F.col("file_id").isin(candidate_ids))
    )
    num_fields = (quoted_field_count if deliveries.quoted else field_count)("line_text")
    stats_df = lines.select(
        "file_id", has_text("line_text").alias("filled"), num_fields.alias("width")
    ).groupBy("file_id")
    stats_df = stats_df.agg(*map(F.expr, _LINE_COUNT_EXPRS))
    stats_by_file = {
        row.file_id: row
        for row in headers.join(stats_df, "file_id", "left").fillna(0).collect()
    }

    selected_names = set()
    months = {}
    report_rows = []
    for file in files:
        stats = stats_by_file.get(file.file_id)
        if file.file_name not in expected:
            status = "unlisted"
        elif file.file_name in selected_names or file.file_id not in candidate_ids:
            status = "skipped"
        elif reason := _get_rejection_reason(stats, deliveries.quoted):
            status = "failed"
            log.warning(
                "cannot convert %s (delivery %d): %s",
                file.file_name,
                file.file_id,
                reason,
            )
        else:
            status = "converted"
            selected_names.add(file.file_name)
            columns = normalize_header(stats.header_line, deliveries.quoted)
            metadata = (
                columns,
                stats.lines,
                stats.blank_lines,
                _delivery_sort_key(file),
                deliveries.quoted,
            )
            months[file.file_id] = LakeMonth(
                file.file_name, *expected[file.file_name], *metadata
            )
        report_rows.append(
            (
                file.file_id,
                file.file_name,
                status,
                stats.lines if status == "converted" else None,
            )
        )
    selected_lines = lines.where(F.col("file_id").isin([*months]))
    return ConversionPlan(
        create_local_df(lines.sparkSession, report_rows, _REPORT_COLUMNS),
        months,
        selected_lines,
    )


def convert_deliveries(
    deliveries: Deliveries,
    lake: Lake,
    schedule: Sequence[Expected] = SCHEDULE,
    corrections: bool = False,
) -> DataFrame:
    """Convert scheduled months missing from the lake and return a per-delivery report; see :func:`plan_conversion`.

    Lines are parsed and written without a shuffle.
    """
    report, months, lines = plan_conversion(
        deliveries, schedule, lake.months(), corrections
    )
    if months:
        columns = dict.fromkeys(
            name for month in months.values() for name in month.columns
        )
        blank_df = lines.where(~has_text("line_text")).join(
            _build_header_layouts(lake.spark, months, []), "file_id"
        )
        blank_df = cluster_by(
            blank_df.select(*_ORIGIN_COLUMNS), "service", "file_month"
        )
        lake.add(
            list(months.values()), split_lines(lines, months, list(columns)), blank_df
        )
    return report


def split_lines(
    lines: DataFrame, months: Mapping[int, LakeMonth], columns: Sequence[str]
) -> DataFrame:
    """Parse non-blank lines into the given string columns, plus ``line_id``, ``service`` and ``file_month``.

    All deliveries are parsed in one pass, each using its own header order. Missing fields are null.
    """
    layouts = _build_header_layouts(lines.sparkSession, months, columns)
    field_exprs = (
        f"get(_fields, _places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    return (
        lines.where(has_text("line_text"))
        .withColumn(
            "_fields",
            split_csv_line("line_text", any(month.quoted for month in months.values())),
        )
        .join(layouts, "file_id")
        .selectExpr(*_ORIGIN_COLUMNS, *field_exprs)
    )


def _build_header_layouts(
    spark: SparkSession, months: Mapping[int, LakeMonth], columns: Sequence[str]
) -> DataFrame:
    """Build a lookup of each delivery's service, month and header index for each of ``columns`` (-1 if absent)."""
    rows = [
        (
            file_id,
            m.service,
            m.file_month,
            [m.columns.index(name) if name in m.columns else -1 for name in columns],
        )
        for file_id, m in months.items()
    ]
    schema = {
        "file_id": "bigint",
        "service": "string",
        "file_month": "date",
        "_places": "array<int>",
    }
    return create_local_df(spark, rows, schema)


def _delivery_sort_key(file: Row) -> list:
    return [file.arrived_at.isoformat(timespec="microseconds"), file.file_id]


def _get_rejection_reason(stats: Row | None, is_quoted: bool) -> str | None:
    """Return the reason a delivery cannot be converted, or ``None`` if it is valid."""
    if stats is None or stats.header_line is None:
        return "it cannot be read"
    if not stats.header_line.strip(" "):
        return "its header is blank"
    if stats.misquoted:
        return f"{stats.misquoted} lines have a misplaced quote"
    try:
        num_columns = len(normalize_header(stats.header_line, is_quoted))
    except csv.Error as error:
        return f"its header is malformed: {error}"
    return (
        f"a line has {stats.widest} fields, the header {num_columns}"
        if stats.widest > num_columns
        else None
    )
