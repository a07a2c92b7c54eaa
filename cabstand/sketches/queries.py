"""Approximate queries and samples over the raw tables or the built target at ``location``.

Queries that persist data write it to ``output``, which defaults to a scratch path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.times import month_of
from cabstand.models.dimensions import add_zone_names
from cabstand.models.fact import trip_fact
from cabstand.models.staging import stage_all_trips
from cabstand.models.trips import get_clean_trips, deduplicate_trips, trip_id
from cabstand.sketches import summaries
from cabstand.sketches.sampling import StratifiedSample
from cabstand.sources.files import new_scratch_folder
from cabstand.sources.raw import Sources
from cabstand.sources.tables import materialize, replace_table


def approx_distinct_trips_routes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per monthly file, then estimate distinct trip and route counts from the sketches."""
    sketches = summaries.distinct_sketches(Sources.at(spark, location).records)
    return summaries.estimate_distinct_counts(
        replace_table(
            sketches, output or new_scratch_folder(spark, "distinct-sketches")
        )
    )


def approx_fare_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of fares, totals and distances per service and month."""
    return summaries.estimate_quantiles(Sources.at(spark, location).records)


def approx_heavy_routes(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter routes, which account for at least 0.1% of their service's rows."""
    return summaries.find_frequent_routes(Sources.at(spark, location).records)


def stratified_trip_sample(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a weighted 1% stratified sample of full trip records covering every service, month and borough.

    Return the ID, stratum, total amount and weight of each sampled trip.
    """
    sources = Sources.at(spark, location).raw_only
    sampler = StratifiedSample(
        ("service_type", "pickup_month", "pickup_borough"), "trip_id"
    )
    zones = sources.zones

    def add_sampling_columns(df: DataFrame) -> DataFrame:
        keyed = df.select(
            "*", trip_id(), month_of("pickup_datetime").alias("pickup_month")
        )
        return add_zone_names(keyed, zones, "pickup")

    # The trip ID and stratum are derived from the trip key, so only the few sample candidates need full deduplication.
    quotas = materialize(
        sampler.quotas(add_sampling_columns(get_clean_trips(sources))), "sample-quotas"
    )
    candidates = sampler.candidates(
        add_sampling_columns(stage_all_trips(sources)), quotas
    ).drop("pickup_borough", "pickup_zone")
    sampled_trips = sampler.draw(
        trip_fact(deduplicate_trips(candidates, sources.payment_types), zones)
    )
    sample_table = replace_table(
        sampled_trips, output or new_scratch_folder(spark, "trip-sample")
    )
    return sample_table.select("trip_id", *sampler.strata, "total_amount", "weight")
