"""Data quality checks, reconciliations and profiles over the raw tables or the built target at ``location``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.revenue import monthly_revenue, get_report_trips
from cabstand.models.staging import CHARGES, stage_all_trips
from cabstand.models.trips import get_clean_trips, get_full_trips
from cabstand.quality import fares, findings, profiles, reconciliation
from cabstand.quality.echoes import group_near_duplicates
from cabstand.quality.freshness import check_freshness
from cabstand.quality.plausibility import quarantine_implausible_trips
from cabstand.session import limit_split_size
from cabstand.sources.files import new_scratch_folder
from cabstand.sources.raw import Sources
from cabstand.sources.tables import ROW_GROUP_BYTES, materialize

CHECK_TIMES = (
    datetime(2019, 7, 1, 12),
    datetime(2019, 7, 2, 12),
    datetime(2019, 7, 3, 12),
    datetime(2021, 1, 2, 12),
)


def source_freshness(
    spark: SparkSession, location: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check the freshness of each raw table at the check times: a warning after 24 hours, an error after 48."""
    return check_freshness(Sources.at(spark, location), check_times, replay=True)


def check_not_null_rows(spark: SparkSession, location: str) -> DataFrame:
    """List the clean trips that have a null in a required column."""
    trips = get_clean_trips(Sources.at(spark, location), "total_amount")
    # A task that shuffles into many partitions buffers all of its input, so limit the split size.
    # Splits are planned at execution time, so materialize while the limit is in effect.
    with limit_split_size(spark, ROW_GROUP_BYTES):
        return materialize(findings.missing_values(trips), "missing-values")


def check_unique_trip_keys(spark: SparkSession, location: str) -> DataFrame:
    """List the duplicate trip keys before deduplication, distinguishing exact duplicates from conflicting rows."""
    return findings.find_duplicate_trip_keys(
        stage_all_trips(Sources.at(spark, location))
    )


def check_accepted_codes(spark: SparkSession, location: str) -> DataFrame:
    """List the values in the staged trips that are outside the documented code lists."""
    sources = Sources.at(spark, location)
    return findings.find_invalid_codes(stage_all_trips(sources), sources.payment_types)


def check_zone_relationships(spark: SparkSession, location: str) -> DataFrame:
    """List the clean trips that reference a zone missing from the zone dimension."""
    sources = Sources.at(spark, location)
    return findings.find_orphan_zone_ids(
        get_clean_trips(sources, "dropoff_location_id"), sources.zones
    )


def check_report_grain(spark: SparkSession, location: str) -> DataFrame:
    """List the zone, month and service combinations that are duplicated in the revenue report."""
    sources = Sources.at(spark, location)
    return findings.find_duplicate_report_rows(get_clean_trips(sources), sources.zones)


def layer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile raw row counts and amounts: dropped for a null vendor, removed as duplicates, or retained."""
    sources = Sources.at(spark, location).raw_only
    return reconciliation.reconcile_layers(
        sources.records, get_clean_trips(sources, "total_amount")
    )


def revenue_reports_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """List the discrepancies between raw revenue by zone id and clean revenue by zone name."""
    sources = Sources.at(spark, location)
    return reconciliation.reconcile_reports(
        sources.records, monthly_revenue(get_report_trips(sources)), sources.zones
    )


def revenue_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Measure how much late-arriving rows changed each month's revenue, to decide when a month can be closed."""
    sources = Sources.at(spark, location).raw_only
    initial, final = (
        get_clean_trips(snapshot, "total_amount")
        for snapshot in (sources.filed_on_time(), sources)
    )
    return reconciliation.compute_restatements(initial, final)


def incremental_mark_losses(spark: SparkSession, location: str) -> DataFrame:
    """Count the trips per monthly file that a pickup-time watermark would skip, to help choose a load strategy."""
    return reconciliation.count_watermark_losses(Sources.at(spark, location).records)


def revenue_rounding_impact(spark: SparkSession, location: str) -> DataFrame:
    """Measure the rounding error in each charge's monthly revenue if the warehouse stores amounts without decimals."""
    return reconciliation.measure_rounding_impact(
        get_clean_trips(Sources.at(spark, location), *CHARGES)
    )


def fare_total_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check per vendor and file whether the charged totals equal the sum of their line items."""
    return fares.audit_totals(Sources.at(spark, location).records)


def fare_reversal_matching(spark: SparkSession, location: str) -> DataFrame:
    """Match each reversal one-to-one with the charge it cancels, and report unmatched reversals."""
    return fares.match_reversals(Sources.at(spark, location).records)


def fare_outliers_by_route(spark: SparkSession, location: str) -> DataFrame:
    """List the trips whose fare is an outlier for their route."""
    return fares.find_route_outliers(
        get_clean_trips(
            Sources.at(spark, location), "dropoff_location_id", "fare_amount"
        )
    )


def trip_plausibility_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the plausible and quarantined trips, and list each quarantined trip with the rules it violates."""
    trips = get_full_trips(Sources.at(spark, location))
    result = quarantine_implausible_trips(
        trips, output or new_scratch_folder(spark, "screened-trips")
    )
    return result.quarantined.select(
        "trip_id", "service_type", "pickup_datetime", "reasons"
    )


def near_duplicate_trip_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate clean trips, which a meter resent with timestamps a few seconds off."""
    return group_near_duplicates(
        get_clean_trips(
            Sources.at(spark, location), "dropoff_datetime", "dropoff_location_id"
        )
    )


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the numeric columns of every monthly file."""
    return profiles.profile_columns(Sources.at(spark, location).records)


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    """Measure the lag in months between pickup and file arrival, to help choose the lookback window for reloads."""
    return profiles.profile_arrival_lags(Sources.at(spark, location).records)


def file_volume_check(spark: SparkSession, location: str) -> DataFrame:
    """Flag the monthly files that have missing days, or far fewer or more rows than the preceding files."""
    return profiles.check_file_volumes(Sources.at(spark, location).records)


def fare_distribution_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measure the month-over-month distribution drift of each file's fares, totals and distances."""
    return profiles.measure_distribution_drift(Sources.at(spark, location).records)


def safe_cast_losses(spark: SparkSession, location: str) -> DataFrame:
    """Show which raw green code strings staging preserves, rounds or silently casts to null."""
    return profiles.profile_code_casts(Sources.at(spark, location).green)


def vendor_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Compare the meter vendors' market share and data quality by month."""
    return profiles.score_vendors(Sources.at(spark, location).records)
