"""Overwrite selected months of a table partitioned by service and month, leaving other partitions unchanged."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import in_months, month_of
from cabstand.models.staging import stage_all_trips
from cabstand.sources.published import PublishedTable
from cabstand.sources.raw import Sources

ServiceMonth = tuple[str, date | None]
"""A ``service_type`` and the first day of a pickup month. The month is ``None`` for trips with a null pickup time."""


def get_affected_months(sources: Sources) -> set[ServiceMonth]:
    """Return the distinct (service, pickup month) pairs of the trips in ``sources``."""
    months_df = (
        stage_all_trips(sources)
        .select("service_type", month_of("pickup_datetime"))
        .distinct()
    )
    return set(map(tuple, months_df.collect()))


def in_service_months(
    timestamp_col: str, service_months: Collection[ServiceMonth]
) -> Column:
    """Return a predicate for rows whose ``service_type`` and ``timestamp_col`` month are in ``service_months``."""
    condition = F.lit(False)
    for service_type in sorted({service for service, _ in service_months}):
        months = [month for service, month in service_months if service == service_type]
        condition |= (F.col("service_type") == service_type) & in_months(
            timestamp_col, months
        )
    return condition


def overwrite_months(
    table: PublishedTable, df: DataFrame, service_months: Collection[ServiceMonth]
) -> None:
    """Atomically overwrite the ``service_months`` partitions of the table with ``df``."""
    partitions = {(service, month and str(month)) for service, month in service_months}
    if partitions:
        table.replace_partitions(df, partitions.__contains__)
