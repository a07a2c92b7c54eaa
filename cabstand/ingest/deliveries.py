"""Read delivered CSV files as lines of text.

The standard feeds are unquoted, so every comma is a delimiter. Headers vary between files, which rules out Spark's
CSV reader: it applies the same column order to every file in a scan.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from datetime import date, datetime, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import month_range
from cabstand.ingest.records import CORRUPT_POSITION, read_records
from cabstand.schemas import GREEN, YELLOW
from cabstand.sources.files import Folder
from cabstand.sources.raw import Sources
from cabstand.sources.tables import create_local_df, materialize, read_table

log = logging.getLogger(__name__)

FILE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
}
HEADER_COLUMNS = {"file_id": "bigint", "header_line": "string"}
LINE_COLUMNS = {"file_id": "bigint", "line_id": "bigint", "line_text": "string"}
MANIFEST = "_manifest"

_PART_COLUMNS = {"part": "bigint", "file_id": "bigint", "lines_before": "bigint"}
_QUOTED_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^,"]*+),'


class Expected(NamedTuple):
    """A monthly file in the ingestion schedule."""

    service: str
    file_month: date

    @property
    def file_name(self) -> str:
        return f"{self.service}_tripdata_{self.file_month:%Y-%m}.csv.gz"


SCHEDULE = (
    *(
        Expected(GREEN.name, month)
        for month in month_range(date(2019, 1, 1), date(2020, 12, 1))
    ),
    *(
        Expected(YELLOW.name, month)
        for month in month_range(date(2019, 1, 1), date(2019, 7, 1))
    ),
)


def has_text(name: str) -> Column:
    """Return a predicate that is false when the column is null, empty or contains only spaces."""
    return F.expr(f"coalesce(trim({name}) != '', false)")


def split_csv_line(name: str, quoted: bool = False) -> Column:
    """Split a CSV line into fields. With ``quoted``, unquote the values and treat unquoted empty fields as null."""
    if not quoted:
        return F.expr(f"split({name}, ',')")

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    return F.transform(_extract_quoted_fields(name), unquote_field)


def join_csv_fields(fields: Column, quoted: Column) -> Column:
    """Join fields into a CSV line. Where ``quoted`` is true, quote every non-null value."""

    def quote_field(field: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )

    return F.when(
        quoted, F.array_join(F.transform(fields, quote_field), ",", "")
    ).otherwise(F.array_join(fields, ","))


def quoted_field_count(name: str) -> Column:
    """Count the fields in a quoted CSV line, returning null if the quoting is malformed."""
    fields = _extract_quoted_fields(name)
    return F.when(
        F.octet_length(F.array_join(fields, ",")) == F.octet_length(name),
        F.size(fields),
    )


def _extract_quoted_fields(name: str) -> Column:
    return F.regexp_extract_all(
        F.concat(name, F.lit(",")), F.lit(_QUOTED_FIELD_PATTERN), 1
    )


def field_count(name: str) -> Column:
    """Count the fields in an unquoted CSV line without splitting it."""
    return F.expr(f"octet_length({name}) - octet_length(replace({name}, ',')) + 1")


class DeliveryContents(NamedTuple):
    headers: DataFrame
    """``file_id`` and ``header_line``. An unreadable delivery has a null header or no row."""
    lines: DataFrame
    """``file_id``, ``line_text`` and a ``line_id`` that orders the lines after the header."""


class Deliveries(Protocol):
    files: DataFrame
    """One row per delivery: ``file_id``, ``file_name`` and ``arrived_at``."""
    quoted: bool
    """Whether fields may be double-quoted, allowing embedded commas, line breaks and escaped (doubled) quotes."""

    def open(self, files: DataFrame) -> DeliveryContents:
        """Read the contents of the deliveries whose ``file_id`` is in the given DataFrame."""


class CapturedDeliveries:
    """Deliveries that a transfer tool has stored line by line, in ``trip_csv_files`` and ``trip_csv_lines``."""

    quoted = False

    def __init__(self, sources: Sources):
        self._files = sources.table(
            "trip_csv_files", {**FILE_COLUMNS, **HEADER_COLUMNS}
        )
        self._lines = sources.table("trip_csv_lines", LINE_COLUMNS)
        self.files = self._files.select(*FILE_COLUMNS)

    def open(self, files: DataFrame) -> DeliveryContents:
        file_ids = files.select("file_id")
        headers = self._files.select(*HEADER_COLUMNS).join(
            file_ids, "file_id", "left_semi"
        )
        return DeliveryContents(
            headers, self._lines.join(file_ids, "file_id", "left_semi")
        )


class Inbox:
    """A landing directory of gzip CSV files, each starting with a header line.

    Files are listed recursively, and each is a delivery whose arrival time is its modification time. Alternatively,
    a ``_manifest`` Parquet table in the directory lists the deliveries, with the columns of ``files`` plus ``entry``,
    the name of a file or subdirectory. A subdirectory is one multipart delivery whose parts share the same header.
    Gzip is not splittable, so very large months should be delivered in parts.
    """

    def __init__(self, spark: SparkSession, path: str, quoted: bool = False):
        self._spark = spark
        self.quoted = quoted
        self._folder = Folder(spark, path)
        mtimes = self._folder.modification_times()
        data_files = sorted(
            name
            for name in mtimes
            if not any(part.startswith(("_", ".")) for part in name.split("/"))
        )
        self._parts = defaultdict(list)
        schema = {**FILE_COLUMNS, "entry": "string"}
        if self._folder.exists(MANIFEST):
            self._entries = read_table(spark, f"{path}/{MANIFEST}/*.parquet", schema)
            for name in data_files:
                self._parts[name.split("/")[0]].append(name)
        else:
            rows = [
                (
                    file_id,
                    name.rpartition("/")[2],
                    datetime(1970, 1, 1) + timedelta(milliseconds=mtimes[name]),
                    name,
                )
                for file_id, name in enumerate(
                    sorted(data_files, key=mtimes.get), start=1
                )
            ]
            self._entries = create_local_df(spark, rows, schema)
            self._parts.update({name: [name] for name in data_files})
        self.files = self._entries.select(*FILE_COLUMNS)

    def open(self, files: DataFrame) -> DeliveryContents:
        """Decompress each file once into splittable temporary Parquet so that later passes are fully parallel.

        ``line_id`` is the line number within the delivery, computed from per-part offsets to avoid a shuffle.
        """
        entries = self._entries.join(
            files.select("file_id"), "file_id", "left_semi"
        ).collect()
        parts = [
            (row.file_id, f"{self._folder.uri}/{name}")
            for row in entries
            for name in self._parts[row.entry]
        ]
        if not parts:
            return DeliveryContents(
                create_local_df(self._spark, [], HEADER_COLUMNS),
                create_local_df(self._spark, [], LINE_COLUMNS),
            )
        records = read_records(self._spark, [uri for _, uri in parts], self.quoted)
        lines = materialize(records, "delivered-lines", compression="zstd")
        lines = lines.join(self._locate_parts(lines, parts), "part")

        # Parts with mismatched headers cannot be read as one delivery.
        header = F.expr(
            "IF(min(line_text) = max(line_text), min(line_text), NULL) AS header_line"
        )
        return DeliveryContents(
            lines.where("position = 0").groupBy("file_id").agg(header),
            lines.where("position > 0").selectExpr(
                "file_id", "lines_before + position + 1 AS line_id", "line_text"
            ),
        )

    def _locate_parts(
        self, lines: DataFrame, parts: list[tuple[int, str]]
    ) -> DataFrame:
        """Compute each part's line offset within its delivery, excluding deliveries with a corrupt part."""
        position_ranges = sorted(
            lines.groupBy("part").agg(F.min("position"), F.max("position")).collect()
        )
        corrupt_files = dict(
            parts[part]
            for part, min_pos, _ in position_ranges
            if min_pos == CORRUPT_POSITION
        )
        for uri in corrupt_files.values():
            log.warning("cannot read %s", uri)
        part_offsets, lines_before = [], defaultdict(int)
        for part, _, max_pos in position_ranges:
            if (file_id := parts[part][0]) not in corrupt_files:
                part_offsets.append((part, file_id, lines_before[file_id]))
                lines_before[file_id] += max_pos
        return create_local_df(self._spark, part_offsets, _PART_COLUMNS)
