"""Load monthly Parquet files into the typed raw tables, matching columns by name and quarantining invalid rows."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import parse_timestamp_sql
from cabstand.ingest.convert import ConversionPlan, Lake, LakeMonth, split_lines
from cabstand.ingest.deliveries import Expected, join_csv_fields
from cabstand.ingest.parquet_months import RECORD_COLUMNS, ParquetMonths
from cabstand.operators.conform import conform_to_schema
from cabstand.operators.joins import union_all
from cabstand.operators.layout import cluster_by
from cabstand.operators.ranking import add_running_totals
from cabstand.schemas import SERVICES, SERVICES_BY_NAME, Service, quoted
from cabstand.session import JOB_ERRORS, is_read_failure, run_concurrently
from cabstand.sources.files import Folder, CommitLog, to_plain_uri
from cabstand.sources.lake import SOURCE_FILE
from cabstand.sources.tables import (
    truncate_partition,
    create_local_df,
    read_table,
    replace_partitions,
)

log = logging.getLogger(__name__)

REJECTED_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_number": "bigint",
    "bad_fields": "int",
    "bad_column": "string",
    "bad_value": "string",
    "line_text": "string",
    "service": "string",
    "file_month": "date",
}

LEDGER_COLUMNS = {
    "service": "string",
    "file_month": "date",
    "converted_rows": "bigint",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
}

_MONTH_KEY_COLUMNS = {"service": "string", "file_month": "date"}

REJECTED_RECORD_COLUMNS = {
    **RECORD_COLUMNS,
    SOURCE_FILE: "string",
    "bad_columns": "array<string>",
    "original": "map<string,string>",
    **_MONTH_KEY_COLUMNS,
}

FILE_REPORT_COLUMNS = {
    SOURCE_FILE: "string",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
    **_MONTH_KEY_COLUMNS,
}

_LAYOUT_COLUMNS = {
    "file_month": "date",
    "file_name": "string",
    "is_quoted": "boolean",
    "header": "array<string>",
    "places": "array<int>",
}
_LINE_IDS_PER_BLOCK = 1 << 18

_SHORT_NUMBERS_PATTERN = r"^(?:(?:-?[0-9]{1,18}+(?:\.[0-9]++)?+)?+(?:,|\z))*+\z"
_INVALID_NUMBER_SQL = r"NOT text RLIKE r'^ *(-?[0-9]+(\.[0-9]+)?)? *\z'"
_BIGINT_OVERFLOW_SQL = (
    f"(try_cast(text AS DECIMAL(19, 0)) BETWEEN {-(2**63)} AND {2**63 - 1}) IS NOT TRUE"
)

# Per-type SQL predicates that are true when ``text`` is invalid. Blank values are treated as missing, not invalid.
_INVALID_SQL_BY_TYPE = {
    "double": _INVALID_NUMBER_SQL,
    "bigint": f"{_INVALID_NUMBER_SQL} OR trim(text) != '' AND {_BIGINT_OVERFLOW_SQL}",
    "timestamp_ntz": f"trim(text) != '' AND {parse_timestamp_sql('trim(text)')} IS NULL",
}


class RawLoader:
    """Writes one raw table per service and the quarantine tables to ``base_path``, all partitioned by file month.

    The output directory can be read with :class:`~cabstand.sources.raw.Sources`.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path
        self._journal = CommitLog(spark, f"{base_path}/_loaded")

    def load(self, lake: Lake) -> dict[str, int]:
        """Load the lake's :meth:`pending` months and return each raw table's row count.

        Fields are trimmed, and empty or missing fields become null. A line with an invalid timestamp or plain decimal
        number is quarantined in full. Each month overwrites its own partitions and is committed last, so an
        interrupted run is safe to retry. The lake is not modified.
        """
        version, ledger = self._journal.latest()
        pending = self.pending(lake)
        by_service = {
            service: [month for month in pending if month.service == service.name]
            for service in SERVICES
        }
        self._create_tables()
        run_concurrently(
            self._spark,
            self._empty_month,
            [month for month in pending if month.file_name in ledger],
        )
        if pending:
            write_tasks = [
                partial(self._store_trips, lake, *batch) for batch in by_service.items()
            ]
            run_concurrently(
                self._spark,
                call,
                [*write_tasks, partial(self._store_rejected, lake, by_service)],
            )
            self._journal.write(
                version + 1, {**ledger, **self._ledger_entries(pending)}
            )
        return self._report(len(pending))

    def pending(self, lake: Lake) -> list[LakeMonth]:
        """Return the months that are not loaded yet or have a newer delivery in the lake."""
        loaded = {
            name: entry.get("delivery", [])
            for name, entry in self._journal.latest()[1].items()
        }
        return [
            m
            for m in lake.months()
            if m.file_name not in loaded or list(m.delivery) > loaded[m.file_name]
        ]

    def load_parquet(self, source_path: str) -> dict[str, int]:
        """Like :meth:`load`, but for externally converted Parquet files; see :class:`ParquetMonths`.

        Column types may vary between files. Rows with values that cannot be cast are quarantined in
        :meth:`rejected_records`. A month with a corrupt file is reported and left for a later run.
        """
        version, ledger = self._journal.latest()
        self._create_tables()
        results = run_concurrently(
            self._spark,
            self._store_parquet,
            ParquetMonths.find(self._spark, source_path, ledger),
        )
        new_entries = {
            name: entry
            for service_entries in results
            for name, entry in service_entries.items()
        }
        if new_entries:
            self._journal.write(version + 1, {**ledger, **new_entries})
        return self._report(len(new_entries))

    def table(self, service: Service) -> DataFrame:
        """Read a service's raw table, including each row's source ``line_id``."""
        return read_table(
            self._spark,
            self._path(service.table),
            {"line_id": "bigint", **service.raw_columns},
        )

    def records(self) -> DataFrame:
        """Union both raw tables, with a ``service`` column, common timestamp column names and numeric codes."""
        tables = (
            self.table(s)
            .withColumnsRenamed(s.time_names)
            .withColumn("service", F.lit(s.name))
            for s in SERVICES
        )
        return union_all(
            conform_to_schema(
                df, {"line_id": "bigint", **_MONTH_KEY_COLUMNS, **RECORD_COLUMNS}
            )
            for df in tables
        )

    def rejected_records(self) -> DataFrame:
        """Read rows quarantined by Parquet loads, with their source file, ``bad_columns`` and ``original`` values."""
        return read_table(
            self._spark, self._path("rejected_records"), REJECTED_RECORD_COLUMNS
        )

    def record_outcomes(self) -> DataFrame:
        """Union the raw tables with the rows quarantined by Parquet loads, labeling each 'loaded' or 'rejected'."""
        columns = (*_MONTH_KEY_COLUMNS, *RECORD_COLUMNS)
        rejected_df = self.rejected_records().selectExpr(
            *columns, "'rejected' AS status", "bad_columns"
        )
        return rejected_df.union(
            self.records().selectExpr(*columns, "'loaded'", "array()")
        )

    def file_report(self) -> DataFrame:
        """Return the loaded and rejected row counts for each loaded Parquet file."""
        return read_table(self._spark, self._path("loaded_files"), FILE_REPORT_COLUMNS)

    def rejected(self) -> DataFrame:
        """Read the quarantined lines, each with its source line number and first invalid field."""
        return read_table(self._spark, self._path("rejected_lines"), REJECTED_COLUMNS)

    def ledger(self) -> DataFrame:
        """Return one row per loaded month with its row counts."""
        entries = (
            {**entry, "file_month": date.fromisoformat(entry["file_month"])}
            for entry in self._journal.latest()[1].values()
        )
        return create_local_df(
            self._spark,
            ([entry[name] for name in LEDGER_COLUMNS] for entry in entries),
            LEDGER_COLUMNS,
        )

    def _create_tables(self) -> None:
        for name in (
            *(service.table for service in SERVICES),
            "rejected_lines",
            "rejected_records",
            "loaded_files",
        ):
            Folder(self._spark, self._path(name)).create()

    def _report(self, new_file_count: int) -> dict[str, int]:
        entries = self._journal.latest()[1].values()
        counts = {
            service.table: sum(
                entry["loaded_rows"]
                for entry in entries
                if entry["service"] == service.name
            )
            for service in SERVICES
        }
        log.info("loaded %d new files; the raw tables hold %s", new_file_count, counts)
        return counts

    def _empty_month(self, month: LakeMonth) -> None:
        """Truncate a month's raw and quarantine partitions, since a redelivery may have no rows to overwrite them."""
        table_path = self._path(SERVICES_BY_NAME[month.service].table)
        truncate_partition(self._spark, f"{table_path}/file_month={month.file_month}")
        truncate_partition(
            self._spark, f"{self._path('rejected_lines')}/{month.folder}"
        )

    def _store_parquet(self, months: ParquetMonths) -> dict[str, dict]:
        """Write one service's readable months and return their ledger entries."""
        try:
            self._store_records(months)
        except JOB_ERRORS as error:
            if not is_read_failure(error):
                raise
            if not (months := months.without_torn_files()).files:
                return {}
            self._store_records(months)

        count_exprs = (F.expr(f"count_if(size(bad_columns) {op} 0)") for op in "=>")
        counts_by_file = {
            to_plain_uri(file): counts
            for file, *counts in months.checked()
            .groupBy(SOURCE_FILE)
            .agg(*count_exprs)
            .collect()
        }
        report_rows = [
            (file, *counts_by_file.get(file, (0, 0)), *month)
            for file, month in months.files.items()
        ]
        report_df = cluster_by(
            create_local_df(self._spark, report_rows, FILE_REPORT_COLUMNS),
            *_MONTH_KEY_COLUMNS,
        )
        replace_partitions(report_df, self._path("loaded_files"), *_MONTH_KEY_COLUMNS)
        total_rows, loaded_rows = Counter(), Counter()
        for file, valid_count, rejected_count, *_ in report_rows:
            total_rows[months.files[file]] += valid_count + rejected_count
            loaded_rows[months.files[file]] += valid_count
        return {
            month.file_name: _ledger_entry(month, total_rows[month], loaded_rows[month])
            for month in total_rows
        }

    def _store_records(self, months: ParquetMonths) -> None:
        service = months.service
        df = months.checked()
        is_valid = F.size("bad_columns") == 0
        trips_df = conform_to_schema(df.where(is_valid), service.raw_columns)
        replace_partitions(trips_df, self._path(service.table), "file_month")
        rejected_df = df.where(~is_valid).withColumn("service", F.lit(service.name))
        rejected_df = rejected_df.withColumnsRenamed(service.time_names)
        rejected_df = cluster_by(
            conform_to_schema(rejected_df, REJECTED_RECORD_COLUMNS), *_MONTH_KEY_COLUMNS
        )
        replace_partitions(
            rejected_df, self._path("rejected_records"), *_MONTH_KEY_COLUMNS
        )

    def _store_trips(
        self, lake: Lake, service: Service, months: Sequence[LakeMonth]
    ) -> None:
        valid_df = lake.read(months, service.columns).where(
            f"NOT {_is_invalid_line_sql(service)}"
        )
        cast_exprs = (
            f"{_cast_column_sql(name, service)} AS {name}" for name in service.columns
        )
        trips_df = valid_df.selectExpr("line_id", *cast_exprs, "file_month")
        replace_partitions(trips_df, self._path(service.table), "file_month")

    def _store_rejected(
        self, lake: Lake, by_service: Mapping[Service, Sequence[LakeMonth]]
    ) -> None:
        rejected_df = union_all(
            _rebuild_rejected_lines(lake, service, months)
            for service, months in by_service.items()
        )
        # IDs have gaps, so number lines with a running count over the IDs alone, in blocks to parallelize large files.
        ids_df = lake.line_ids(list(chain.from_iterable(by_service.values())))
        block = floor_div("line_id", _LINE_IDS_PER_BLOCK)
        numbered_df = add_running_totals(
            ids_df, list(_MONTH_KEY_COLUMNS), "line_id", block, {"n": F.lit(1)}
        )
        rejected_df = rejected_df.join(
            numbered_df.selectExpr(*ids_df.columns, "n + 1 AS line_number"),
            ids_df.columns,
        )
        rejected_df = cluster_by(
            rejected_df.select(*REJECTED_COLUMNS), *_MONTH_KEY_COLUMNS
        )
        replace_partitions(
            rejected_df, self._path("rejected_lines"), *_MONTH_KEY_COLUMNS
        )

    def _ledger_entries(self, months: Sequence[LakeMonth]) -> dict[str, dict]:
        """Build ledger entries from the stored tables so that the counts reflect what was actually written."""
        stored_df = union_all(
            self.table(service).select(
                F.lit(service.name).alias("service"), "file_month"
            )
            for service in SERVICES
        )
        stored_df = stored_df.where(
            F.col("file_month").isin([month.file_month for month in months])
        )
        loaded_rows = {
            (service, month): count
            for service, month, count in stored_df.groupBy(*stored_df.columns)
            .count()
            .collect()
        }
        entries = (
            (
                m,
                _ledger_entry(
                    m, m.row_count, loaded_rows.get((m.service, m.file_month), 0)
                ),
            )
            for m in months
        )
        return {
            month.file_name: {**entry, "delivery": list(month.delivery)}
            for month, entry in entries
        }

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"


def expected_ledger(plan: ConversionPlan) -> DataFrame:
    """Compute the ledger that converting and loading would produce, without writing anything."""
    count_dfs = []
    for service in SERVICES:
        months = {
            file_id: month
            for file_id, month in plan.months.items()
            if month.service == service.name
        }
        lines = split_lines(plan.lines, months, list(service.columns))
        rejected_count = F.expr(
            f"count_if({_is_invalid_line_sql(service)}) AS rejected_rows"
        )
        count_dfs.append(lines.groupBy("service", "file_month").agg(rejected_count))
    converted_df = create_local_df(
        plan.lines.sparkSession,
        [
            (month.service, month.file_month, month.row_count)
            for month in plan.months.values()
        ],
        {
            name: LEDGER_COLUMNS[name]
            for name in ("service", "file_month", "converted_rows")
        },
    )
    return (
        converted_df.join(union_all(count_dfs), ["service", "file_month"], "left")
        .fillna(0)
        .withColumn("loaded_rows", F.expr("converted_rows - rejected_rows"))
        .select(*LEDGER_COLUMNS)
    )


def _ledger_entry(
    month: Expected | LakeMonth, total_rows: int, loaded_rows: int
) -> dict:
    return dict(
        zip(
            LEDGER_COLUMNS,
            (
                month.service,
                str(month.file_month),
                total_rows,
                loaded_rows,
                total_rows - loaded_rows,
            ),
        )
    )


def _columns_to_validate(service: Service) -> dict[str, list[str]]:
    """Return the service's columns that need validation, grouped by data type."""
    return {
        dtype: [name for name, col_type in service.columns.items() if col_type == dtype]
        for dtype in _INVALID_SQL_BY_TYPE
    }


def _invalid_flags_sql(service: Service) -> str:
    """Build SQL for a boolean array flagging the invalid values among :func:`_columns_to_validate`; nulls are valid."""
    flag_exprs = (
        f"transform(array({', '.join(names)}), text -> {_INVALID_SQL_BY_TYPE[dtype]})"
        for dtype, names in _columns_to_validate(service).items()
    )
    return f"transform(concat({', '.join(flag_exprs)}), bad -> bad IS TRUE)"


def _is_invalid_line_sql(service: Service) -> str:
    """Build a SQL predicate for invalid lines. A single-regex fast path lets typical lines skip per-field checks."""
    columns = _columns_to_validate(service)
    fast_checks = [
        f"concat_ws(',', {', '.join(columns['double'] + columns['bigint'])}) RLIKE r'{_SHORT_NUMBERS_PATTERN}'"
    ]
    fast_checks += [
        f"{parse_timestamp_sql(name)} IS NOT NULL" for name in columns["timestamp_ntz"]
    ]
    return f"IF({' AND '.join(fast_checks)}, false, array_contains({_invalid_flags_sql(service)}, true))"


def _cast_column_sql(name: str, service: Service) -> str:
    """Build SQL that casts a validated string column to its raw table type."""
    value = f"IF(trim({name}) = '', NULL, trim({name}))"
    if service.columns[name] == "bigint":
        value = f"CAST({value} AS DECIMAL(19, 0))"
    return f"CAST({value} AS {service.raw_columns[name]})"


def _rebuild_rejected_lines(
    lake: Lake, service: Service, months: Sequence[LakeMonth]
) -> DataFrame:
    """Reconstruct the invalid CSV lines in ``months``, using each file's original column order."""
    validated_columns = chain.from_iterable(_columns_to_validate(service).values())
    columns = list(
        dict.fromkeys(
            [*validated_columns, *(name for month in months for name in month.columns)]
        )
    )
    layouts = create_local_df(
        lake.spark,
        [
            (
                m.file_month,
                m.file_name,
                m.quoted,
                m.columns,
                [columns.index(name) for name in m.columns],
            )
            for m in months
        ],
        _LAYOUT_COLUMNS,
    )
    lineage_columns = ("line_id", *_MONTH_KEY_COLUMNS)
    first_invalid_pos = "int(array_position(bad, true))"
    return (
        lake.read(months, columns)
        .where(_is_invalid_line_sql(service))
        .selectExpr(
            *lineage_columns,
            f"{_invalid_flags_sql(service)} AS faults",
            f"array({', '.join(map(quoted, columns))}) AS texts",
        )
        .join(layouts, "file_month")
        .selectExpr(
            "*",
            "transform(places, i -> texts[i]) AS fields",
            "transform(places, i -> get(faults, i)) AS bad",
        )
        .withColumn("line_text", join_csv_fields(F.col("fields"), F.col("is_quoted")))
        .selectExpr(
            *lineage_columns,
            "file_name",
            "size(array_remove(faults, false)) AS bad_fields",
            f"element_at(header, {first_invalid_pos}) AS bad_column",
            f"trim(element_at(fields, {first_invalid_pos})) AS bad_value",
            "line_text",
        )
    )
