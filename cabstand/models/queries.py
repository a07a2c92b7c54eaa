"""Build individual models from the raw tables at ``location``. Tables are written to ``output`` or a scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.dimensions import vendor_dimension, zone_dimension
from cabstand.models.revenue import monthly_revenue, get_report_trips
from cabstand.models.staging import stage_trips, stage_all_trips
from cabstand.models.trips import deduplicate_trips
from cabstand.schemas import GREEN, YELLOW, Service
from cabstand.sources.files import new_scratch_folder
from cabstand.sources.raw import Sources
from cabstand.sources.tables import replace_table


def stg_green_trips(spark: SparkSession, location: str) -> DataFrame:
    """Standardise the raw green trips and register them as the view ``stg_green_trips``."""
    return _build_staging_view(Sources(spark, location), GREEN)


def stg_yellow_trips(spark: SparkSession, location: str) -> DataFrame:
    """Standardise the raw yellow trips and register them as the view ``stg_yellow_trips``."""
    return _build_staging_view(Sources(spark, location), YELLOW)


def trips_unioned(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the union of the staged green and yellow trips, keeping duplicates."""
    return replace_table(
        stage_all_trips(Sources(spark, location)),
        output or new_scratch_folder(spark, "trips_unioned"),
    )


def trips_deduplicated(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write one row per trip, with a surrogate key and a payment type description."""
    sources = Sources(spark, location)
    trips = deduplicate_trips(stage_all_trips(sources), sources.payment_types)
    return replace_table(
        trips, output or new_scratch_folder(spark, "trips_deduplicated")
    )


def dim_zones(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the zone dimension."""
    zones = zone_dimension(Sources(spark, location).lookup("taxi_zone_lookup"))
    return replace_table(zones, output or new_scratch_folder(spark, "dim_zones"))


def dim_vendors(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the vendors that have trips. Deduplication never removes a vendor, so only one raw column is read."""
    vendors = vendor_dimension(stage_all_trips(Sources(spark, location)))
    return replace_table(vendors, output or new_scratch_folder(spark, "dim_vendors"))


def monthly_zone_revenue(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the main report: revenue, trip counts and averages by pickup zone name, month and service."""
    report = monthly_revenue(get_report_trips(Sources(spark, location)))
    return replace_table(
        report, output or new_scratch_folder(spark, "monthly_zone_revenue")
    )


def _build_staging_view(sources: Sources, service: Service) -> DataFrame:
    staged = stage_trips(sources.trips(service), service)
    staged.createOrReplaceTempView(f"stg_{service.name}_trips")
    return staged
