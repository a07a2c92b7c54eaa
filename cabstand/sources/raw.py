"""Read the raw trip and lookup tables from a configurable location."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.times import month_of, in_time_range
from cabstand.schemas import (
    GREEN,
    LOOKUP_COLUMNS,
    SERVICES,
    YELLOW,
    ZONE_REVISION_COLUMNS,
    Columns,
    Service,
)
from cabstand.sources.files import CommitLog
from cabstand.sources.published import PublishedTable
from cabstand.sources.tables import read_table

CATALOG_PREFIX = "catalog:"
WAREHOUSE_PREFIX = "warehouse:"

# Subfolders of a built target.
BUILD_LOG = "_builds"
FACT_TABLE = "fct_trips"


@dataclass(frozen=True)
class Sources:
    """Lazily resolves source tables by name.

    ``location`` is a folder containing ``NAME.parquet`` for each table, or ``catalog:NAMESPACE`` for tables in the
    session's catalog. Lookup tables are read from ``lookup_location`` if it is set.

    ``whole_amounts`` rounds every amount and distance to a whole number, to match the results of a warehouse whose
    numeric columns have a scale of zero.
    """

    spark: SparkSession
    location: str
    lookup_location: str | None = None
    whole_amounts: bool = False
    filters: tuple[tuple[Service, Column], ...] = ()
    stored_fact: DataFrame | None = None
    """A fact table already materialized from these sources, which lets analyses skip deduplication."""

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Sources:
        """Resolve the sources at ``location``. For ``warehouse:FOLDER``, use that target's sources and fact table."""
        if not location.startswith(WAREHOUSE_PREFIX):
            return cls(spark, location)
        warehouse_path = location.removeprefix(WAREHOUSE_PREFIX)
        fact_df = PublishedTable(spark, f"{warehouse_path}/{FACT_TABLE}").read()
        _, build = CommitLog(spark, f"{warehouse_path}/{BUILD_LOG}").latest()
        sources = cls(spark, build["sources"], build["lookups"], build["whole_amounts"])
        if build["pickups"]:
            sources = sources.picked_up(*map(date.fromisoformat, build["pickups"]))
        return replace(sources, stored_fact=fact_df)

    @property
    def raw_only(self) -> Sources:
        """A copy without the materialized fact table, for jobs that must reflect the current raw tables."""
        return replace(self, stored_fact=None)

    def table(self, name: str, columns: Columns) -> DataFrame:
        return self._open(self.location, name, columns)

    def lookup(self, name: str) -> DataFrame:
        return self._open(
            self.lookup_location or self.location, name, LOOKUP_COLUMNS[name]
        )

    def trips(self, service: Service) -> DataFrame:
        df = self.table(service.table, service.raw_columns)
        for filter_service, condition in self.filters:
            if filter_service == service:
                df = df.where(condition)
        if self.whole_amounts:
            df = df.withColumns(
                {
                    name: F.round(name)
                    for name, dtype in service.columns.items()
                    if dtype == "double"
                }
            )
        return df

    @property
    def green(self) -> DataFrame:
        return self.trips(GREEN)

    @property
    def yellow(self) -> DataFrame:
        return self.trips(YELLOW)

    @property
    def records(self) -> DataFrame:
        """All raw records from both services; see :func:`union_raw_trips`."""
        return union_raw_trips(self.green, self.yellow)

    @property
    def zones(self) -> DataFrame:
        """The zone lookup table, keyed by ``location_id`` to match the rest of the warehouse."""
        return self.lookup("taxi_zone_lookup").withColumnRenamed(
            "locationid", "location_id"
        )

    @property
    def zone_revisions(self) -> DataFrame:
        return self.table(
            "taxi_zone_revisions", ZONE_REVISION_COLUMNS
        ).withColumnRenamed("locationid", "location_id")

    @property
    def payment_types(self) -> DataFrame:
        return self.lookup("payment_type_lookup")

    def files_through(
        self, month: date, services: tuple[Service, ...] = SERVICES
    ) -> Sources:
        """Filter the given services to rows from monthly files up to and including ``month``."""
        return self._where(
            {service: F.col("file_month") <= month for service in services}
        )

    def files_after(self, month: date) -> Sources:
        """Filter to rows from monthly files after ``month``."""
        return self._where(
            {service: F.col("file_month") > month for service in SERVICES}
        )

    def files_of(self, file_keys: Collection[tuple[str, date]]) -> Sources:
        """Filter to rows from the given monthly files, each identified by ``(service name, month)``."""
        months_by_service = {
            service: [month for name, month in file_keys if name == service.name]
            for service in SERVICES
        }
        return self._where(
            {
                service: F.col("file_month").isin(months)
                for service, months in months_by_service.items()
            }
        )

    def filed_on_time(self) -> Sources:
        """Exclude late-arriving rows, keeping those whose file month is no later than their pickup month."""
        return self._where(
            {
                service: F.col("file_month") <= month_of(service.pickup_time)
                for service in SERVICES
            }
        )

    def picked_up(self, start: date, end: date) -> Sources:
        """Filter to rows with a pickup time in ``[start, end)``, regardless of source file."""
        return self._where(
            {
                service: in_time_range(service.pickup_time, start, end)
                for service in SERVICES
            }
        )

    def _where(self, conditions: dict[Service, Column]) -> Sources:
        return replace(self.raw_only, filters=(*self.filters, *conditions.items()))

    def _open(self, location: str, name: str, columns: Columns) -> DataFrame:
        if location.startswith(CATALOG_PREFIX):
            df = self.spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}")
            return df.select(
                *(
                    F.col(column).cast(dtype).alias(column)
                    for column, dtype in columns.items()
                )
            )
        return read_table(self.spark, f"{location}/{name}.parquet", columns)


def union_raw_trips(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Union both services' raw rows, unfiltered, standardizing timestamp column names and adding ``service_type``.

    Code columns that one service stores as strings are cast to string for both. Also supports streaming DataFrames.
    """
    green_df, yellow_df = (
        df.withColumns(
            {
                name: F.expr(f"string({name})")
                for name in GREEN.text_codes
                if name in service.columns
            }
        )
        .withColumnsRenamed(service.time_names)
        .withColumn("service_type", F.lit(service.label))
        for df, service in ((green_df, GREEN), (yellow_df, YELLOW))
    )
    return green_df.unionByName(yellow_df, allowMissingColumns=True)
