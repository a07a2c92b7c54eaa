"""Train and apply the models on the raw tables or the built target at ``location``.

Artifacts are written to ``output``, which defaults to a scratch path.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cabstand.learning.anomalies import anomaly_scores
from cabstand.learning.clusters import cluster_profiles, hourly_profiles, mean_profiles
from cabstand.learning.forecast import daily_pickups, forecast_errors, forecast_pickups
from cabstand.learning.trip_models import DurationModel, FareModel, TipModel
from cabstand.models.dimensions import add_zone_names
from cabstand.models.fact import trip_duration_minutes
from cabstand.models.staging import stage_trips
from cabstand.models.trips import get_clean_trips, trip_id
from cabstand.schemas import YELLOW
from cabstand.sources.files import CommitLog, new_scratch_folder
from cabstand.sources.raw import Sources
from cabstand.sources.tables import replace_table

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2019, 6, 1)


def fare_estimate_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the fare model and return the predicted and actual fare of each trip from ``cutoff`` onward."""
    trips = _select_fact_columns(
        Sources.at(spark, location), "rate_code_id", "fare_amount"
    )
    return (
        FareModel()
        .run_trial(trips, cutoff, output or new_scratch_folder(spark, "fare-model"))
        .scores
    )


def trip_duration_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the duration model on features known at pickup and score each trip from ``cutoff`` onward."""
    trips = _select_fact_columns(Sources.at(spark, location))
    return (
        DurationModel()
        .run_trial(trips, cutoff, output or new_scratch_folder(spark, "duration-model"))
        .scores
    )


def generous_tip_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the tip model and predict the probability of a generous tip for card payments from ``cutoff`` onward."""
    trips = _select_fact_columns(
        Sources.at(spark, location),
        "rate_code_id",
        "fare_amount",
        "tip_amount",
        "payment_type",
    )
    return (
        TipModel()
        .run_trial(trips, cutoff, output or new_scratch_folder(spark, "tip-model"))
        .scores
    )


def zone_demand_forecast(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    history_from: date = date(2019, 1, 1),
    forecast_from: date = date(2019, 7, 1),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily yellow pickups per zone, and record the forecast and baseline errors."""
    sources = Sources.at(spark, location)
    output = output or new_scratch_folder(spark, "demand-forecast")
    last_day = forecast_from + timedelta(days=days - 1)
    daily = daily_pickups(
        stage_trips(sources.yellow, YELLOW), sources.zones, history_from, last_day
    )
    forecast = replace_table(
        forecast_pickups(daily, forecast_from), f"{output}/forecast"
    )
    errors = forecast_errors(forecast)
    CommitLog(spark, f"{output}/metrics").append(errors)
    log.info("demand forecast: %s", errors)
    return forecast.drop("baseline_trips")


def zone_profile_clusters(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Group zones with enough trips into four clusters by hourly profile, and write each cluster's mean profile."""
    clustered = cluster_profiles(
        hourly_profiles(get_clean_trips(Sources.at(spark, location)))
    )
    replace_table(
        mean_profiles(clustered),
        output or new_scratch_folder(spark, "cluster-profiles"),
    )
    return clustered.drop("profile")


def trip_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every trip by how unusual its fare, duration and distance are for its route and time."""
    return anomaly_scores(
        _select_fact_columns(Sources.at(spark, location), "rate_code_id", "fare_amount")
    )


def _select_fact_columns(sources: Sources, *extra_columns: str) -> DataFrame:
    """Select the trip ID, locations, times, distance and ``extra_columns`` without reading or shuffling the rest."""
    trips = get_clean_trips(
        sources,
        "dropoff_datetime",
        "dropoff_location_id",
        "trip_distance",
        *extra_columns,
    )
    return add_zone_names(
        trips.select(trip_id(), "*", trip_duration_minutes()),
        sources.zones,
        "pickup",
        "dropoff",
    )
