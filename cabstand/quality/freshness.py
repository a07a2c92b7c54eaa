"""Freshness checks for the raw source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import HOUR, micros_between, wall_clock
from cabstand.operators.joins import union_all
from cabstand.schemas import SERVICES, Service
from cabstand.sources.raw import Sources


def check_freshness(
    sources: Sources,
    check_times: Sequence[datetime],
    warn_after_hours: float = 24,
    error_after_hours: float = 48,
    replay: bool = False,
) -> DataFrame:
    """Return the age of the latest pickup and a status ('pass', 'warn' or 'error') per raw table and check time.

    By default, a check uses all loaded rows. With ``replay``, it uses only files from months before the check time,
    because each file is delivered after its month ends. A table with no pickup times gets 'error'. Each table is
    scanned once for all check times.
    """
    status = (
        F.when(F.col("age_hours") <= warn_after_hours, "pass")
        .when(F.col("age_hours") <= error_after_hours, "warn")
        .otherwise("error")
    )
    return (
        union_all(
            _get_latest_pickups(sources.trips(service), service, check_times, replay)
            for service in SERVICES
        )
        .withColumn("age_hours", micros_between("newest_pickup", "checked_at") / HOUR)
        .withColumn("status", status)
    )


def _get_latest_pickups(
    raw_df: DataFrame, service: Service, check_times: Sequence[datetime], replay: bool
) -> DataFrame:
    def latest_pickup_as_of(check_time: datetime) -> Column:
        is_available = (
            F.col("file_month") < check_time.date().replace(day=1)
            if replay
            else F.lit(True)
        )
        return F.max(F.when(is_available, F.col("at"))).alias("newest_pickup")

    latest_per_file = raw_df.groupBy("file_month").agg(
        F.max(service.pickup_time).alias("at")
    )
    checks = (
        F.struct(wall_clock(time).alias("checked_at"), latest_pickup_as_of(time))
        for time in check_times
    )
    latest_pickups = latest_per_file.agg(F.array(*checks).alias("checks"))
    return latest_pickups.select(
        F.lit(service.table).alias("source_name"), F.inline("checks")
    )
