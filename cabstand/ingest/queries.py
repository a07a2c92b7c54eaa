"""Ingestion jobs and audits over the tables at ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.ingest import audits
from cabstand.ingest.convert import Lake, convert_deliveries, plan_conversion
from cabstand.ingest.deliveries import CapturedDeliveries
from cabstand.ingest.load import RawLoader, expected_ledger
from cabstand.sources.files import new_scratch_folder
from cabstand.sources.lake import read_lake_trips
from cabstand.sources.raw import Sources


def load_raw_trips(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Convert and load the captured deliveries; union both raw tables with standardized timestamp column names."""
    return _convert_and_load(spark, location, output).records()


def load_rejected_rows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Convert and load the captured deliveries; return the quarantined lines with their position and error details."""
    return (
        _convert_and_load(spark, location, output)
        .rejected()
        .drop("service", "file_month")
    )


def ingest_month_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report each expected month's delivery status and its converted, loaded and rejected row counts."""
    deliveries = CapturedDeliveries(Sources(spark, location))
    return audits.month_coverage(
        deliveries, expected_ledger(plan_conversion(deliveries))
    )


def csv_type_inference(spark: SparkSession, location: str) -> DataFrame:
    """Infer each captured delivery's column types from all of its values."""
    return audits.infer_column_types(CapturedDeliveries(Sources(spark, location)))


def csv_header_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find missing and extra columns in each captured delivery relative to its service's schema."""
    return audits.header_drift(CapturedDeliveries(Sources(spark, location)))


def csv_redelivery_changes(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each redelivered file is a duplicate or contains corrections."""
    return audits.redelivery_changes(CapturedDeliveries(Sources(spark, location)))


def lake_type_alignment(spark: SparkSession, location: str) -> DataFrame:
    """Read lake files with nanosecond or string timestamps and floating-point codes into one typed trip table."""
    return read_lake_trips(
        spark,
        f"{location}/green_lake_nanos.parquet",
        f"{location}/yellow_lake_text.parquet",
    )


def _convert_and_load(
    spark: SparkSession, location: str, output: str | None
) -> RawLoader:
    output = output or new_scratch_folder(spark, "ingest")
    lake = Lake(spark, f"{output}/lake")
    convert_deliveries(CapturedDeliveries(Sources(spark, location)), lake)
    loader = RawLoader(spark, f"{output}/raw")
    loader.load(lake)
    return loader
