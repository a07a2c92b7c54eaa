"""Validate trips against plausibility rules and quarantine those that fail."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.labels import matching_condition_names
from cabstand.sources.tables import replace_table

RULES = {
    "pickup_time": "pickup_datetime IS NULL OR year(pickup_datetime) NOT BETWEEN 2019 AND 2020",
    "duration": (
        "dropoff_datetime IS NULL OR dropoff_datetime <= pickup_datetime"
        " OR dropoff_datetime > pickup_datetime + INTERVAL '6' HOUR"
    ),
    "distance": "trip_distance <= 0 OR trip_distance > 100",
    "fare": "fare_amount <= 0 OR fare_amount > 500",
    "total": "total_amount IS NULL OR total_amount < 0",
    "passengers": "passenger_count < 1 OR passenger_count > 6",
}
"""The SQL failure condition for each rule. A condition that evaluates to null is not a violation."""


class PlausibilityResult(NamedTuple):
    plausible: DataFrame
    quarantined: DataFrame
    """Full trip records, with the names of all violated rules in ``reasons``."""


def quarantine_implausible_trips(
    trips: DataFrame, output: str, rules: dict[str, str] = RULES
) -> PlausibilityResult:
    """Write each trip to the partition ``output/verdict=plausible`` or ``output/verdict=quarantined``, in one pass."""
    labeled_df = trips.withColumn("reasons", matching_condition_names(rules))
    labeled_df = labeled_df.withColumn(
        "verdict", F.expr("IF(size(reasons) = 0, 'plausible', 'quarantined')")
    )
    output_df = replace_table(labeled_df, output, "verdict")
    return PlausibilityResult(
        plausible=output_df.where("verdict = 'plausible'").drop("verdict", "reasons"),
        quarantined=output_df.where("verdict = 'quarantined'").drop("verdict"),
    )
