"""Zone and vendor dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.labels import code_label
from cabstand.operators.ranking import first_per_group
from cabstand.schemas import ZONE_LABEL_COLUMNS

# Meter provider names, keyed by the vendor code in the source feeds.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Return one row per zone with its labels unchanged. Names may repeat; only ``location_id`` is unique."""
    return zone_lookup.select(
        F.col("locationid").alias("location_id"), *ZONE_LABEL_COLUMNS
    )


def vendor_dimension(trips: DataFrame) -> DataFrame:
    """Return one row per vendor in ``trips``. Unknown vendor codes get a null name."""
    return (
        trips.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", code_label("vendor_id", VENDOR_NAMES))
    )


def add_zone_names(df: DataFrame, zones: DataFrame, *prefixes: str) -> DataFrame:
    """Add ``<prefix>_borough`` and ``<prefix>_zone`` for each prefix ('pickup' or 'dropoff'); null if unmatched."""
    for prefix in prefixes:
        zone_names = zones.selectExpr(
            *(
                f"{name} AS {prefix}_{name}"
                for name in ("location_id", "borough", "zone")
            )
        )
        df = df.join(zone_names, f"{prefix}_location_id", "left")
    return df


def build_zone_history(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of zone labels, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null date means unbounded. If a zone has several revisions on one day, the highest ``revision_id`` is kept.
    """
    daily_revisions = first_per_group(
        revisions, ["location_id", "valid_from"], ["revision_id DESC"]
    )
    versions = zones.withColumn("valid_from", F.lit(None).cast("date")).unionByName(
        daily_revisions.select("location_id", *ZONE_LABEL_COLUMNS, "valid_from")
    )
    version_window = Window.partitionBy("location_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return versions.withColumn("valid_to", F.lead("valid_from").over(version_window))


def get_current_zones(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest version of each zone, including zones added by a revision."""
    return (
        build_zone_history(zones, revisions)
        .where("valid_to IS NULL")
        .select("location_id", *ZONE_LABEL_COLUMNS)
    )
