"""Deduplicated trips: one row per trip, with a surrogate key and a payment type description."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabstand.functions.labels import surrogate_key
from cabstand.functions.times import MINUTE, day_of, epoch_micros
from cabstand.models.staging import CHARGES, stage_all_trips
from cabstand.operators.joins import join_null_safe
from cabstand.operators.layout import ROWS_PER_TASK
from cabstand.operators.ranking import first_per_group
from cabstand.sources.raw import Sources
from cabstand.sources.tables import create_local_df

TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")
"""Natural key, since the feeds have no trip id. Records that match on these columns (null-safe) are the same trip."""

DEDUP_ORDER = (
    "dropoff_datetime",
    "dropoff_location_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *CHARGES,
    "payment_type",
)
"""Deduplication keeps the record that sorts first on these columns, nulls last, regardless of input order."""

TRIP_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *CHARGES,
    "payment_type",
    "payment_type_description",
)

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
DEFAULT_PAYMENT_TYPE = 0
CARD_PAYMENT = 1
UNKNOWN_PAYMENT_LABEL = "Unknown"

# Spark's sort compares a prefix of the first column before anything else, so the most selective one goes first.
_TRIP_SORT_KEY = ("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")

_SLOT_COLUMNS = {
    "service_type": "string",
    "_day": "int",
    "_first_slot": "int",
    "_slots": "int",
}


def trip_id() -> Column:
    return surrogate_key(*TRIP_KEY).alias("trip_id")


def keep_preferred(
    records: DataFrame, preference: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Keep one whole record per trip. Duplicates are also dropped map-side to avoid skew from a stuck meter."""
    return first_per_group(records, _TRIP_SORT_KEY, _nulls_last(preference))


def keep_preferred_by_time(
    records: DataFrame,
    preference: Sequence[str] = DEDUP_ORDER,
    rows_per_slot: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate like :func:`keep_preferred`, in partitions of bounded size that each cover a short time range.

    An initial scan of the pickup times assigns each service's days to partitions (slots) of up to roughly
    ``rows_per_slot`` records. Nothing is sorted before the single shuffle. Skewed minutes that exceed this size,
    such as those from a stuck meter, fall back to :func:`keep_preferred`.
    """
    spark = records.sparkSession
    with_day = records.withColumn("_day", F.unix_date(day_of("pickup_datetime")))
    daily_counts, is_skewed = _count_rows_per_day(with_day, rows_per_slot)
    plan, num_partitions = _plan_slots(
        daily_counts, rows_per_slot, spark.sparkContext.defaultParallelism
    )
    non_skewed = with_day if is_skewed is None else with_day.where(~is_skewed)
    partitioned = (
        join_null_safe(
            non_skewed,
            F.broadcast(create_local_df(spark, plan, _SLOT_COLUMNS)),
            ["service_type", "_day"],
            "left",
        )
        .select(
            *records.columns,
            (F.col("_first_slot") + F.pmod(F.hash(*TRIP_KEY), "_slots")).alias("_slot"),
        )
        .repartitionById(max(num_partitions, 2), "_slot")
    )
    trips = first_per_group(
        partitioned, (*_TRIP_SORT_KEY, "_slot"), _nulls_last(preference)
    ).drop("_slot")
    return (
        trips
        if is_skewed is None
        else trips.union(keep_preferred(records.where(is_skewed), preference))
    )


def _count_rows_per_day(
    records: DataFrame, rows_per_slot: int
) -> tuple[list[Row], Column | None]:
    """Return non-skewed row counts per service and day, and a predicate for skewed minutes if there are any."""
    minute = F.floor(epoch_micros("pickup_datetime") / MINUTE)
    minute_counts = records.groupBy(
        "service_type", F.col("_day").alias("day"), minute.alias("minute")
    ).count()
    groups = (
        minute_counts.withColumn("is_crowded", F.col("count") > rows_per_slot)
        .groupBy(
            "service_type",
            "day",
            "is_crowded",
            F.expr("IF(is_crowded, minute, NULL) AS minute"),
        )
        .agg(F.sum("count").alias("rows"))
        .withColumn(
            "month", F.unix_date(F.trunc(F.date_from_unix_date("day"), "month"))
        )
        .collect()
    )
    daily_counts = [group for group in groups if not group.is_crowded]
    skewed = {group.minute for group in groups if group.is_crowded}
    if not skewed:
        return daily_counts, None
    return daily_counts, F.when(F.isnull("pickup_datetime"), None in skewed).otherwise(
        minute.isin(skewed - {None})
    )


def _plan_slots(
    daily_counts: Sequence[Row], rows_per_slot: int, parallelism: int
) -> tuple[list[tuple], int]:
    """Return the first partition id and partition count for each service and day, plus the total partition count.

    A month that fits in one partition is not split, so it produces one file. An oversized day gets several partitions.
    """
    days_by_month = defaultdict(list)
    for day in sorted(
        daily_counts, key=lambda day: (str(day.service_type), day.day or 0)
    ):
        days_by_month[day.service_type, day.month].append(day)
    target_rows = min(
        rows_per_slot, sum(day.rows for day in daily_counts) / parallelism
    )
    plan, num_partitions, remaining_capacity = [], 0, 0
    for month in days_by_month.values():
        fits_in_partition = sum(day.rows for day in month) <= rows_per_slot
        for day_group in [month] if fits_in_partition else ([day] for day in month):
            row_count = sum(day.rows for day in day_group)
            num_required = math.ceil(row_count / rows_per_slot)
            if row_count > remaining_capacity:
                num_partitions, remaining_capacity = (
                    num_partitions + num_required,
                    target_rows,
                )
            remaining_capacity -= row_count
            plan += [
                (day.service_type, day.day, num_partitions - num_required, num_required)
                for day in day_group
            ]
    return plan, num_partitions


def _nulls_last(columns: Sequence[str]) -> list[str]:
    return [f"{name} NULLS LAST" for name in columns]


def get_clean_trips(sources: Sources, *columns: str) -> DataFrame:
    """Return one row per trip with its key and the given staged columns, using the stored fact table if available.

    Tie-breakers after the last requested column cannot affect the result, so they are neither read nor shuffled.
    """
    if sources.stored_fact is not None:
        return sources.stored_fact.selectExpr(*TRIP_KEY, *columns)
    tie_breakers = DEDUP_ORDER[
        : max((DEDUP_ORDER.index(name) + 1 for name in columns), default=0)
    ]
    records = stage_all_trips(sources)
    if not tie_breakers:
        return records.selectExpr(*TRIP_KEY).distinct()
    return keep_preferred_by_time(records, tie_breakers).selectExpr(*TRIP_KEY, *columns)


def trip_count_upper_bound(sources: Sources) -> int:
    """Return an upper bound on the number of distinct trips without running deduplication."""
    return (
        sources.records if sources.stored_fact is None else sources.stored_fact
    ).count()


def enrich_trips(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add the trip id and payment type description. Null payment types default to 0. Extra columns pass through."""
    payment_lookup = payment_types.selectExpr("payment_type", "description AS _label")
    description_expr = (
        f"coalesce(_label, '{UNKNOWN_PAYMENT_LABEL}') AS payment_type_description"
    )
    extra_columns = [name for name in trips.columns if name not in TRIP_COLUMNS]
    return (
        trips.withColumns(
            {
                "trip_id": trip_id(),
                "payment_type": F.expr(f"ifnull(payment_type, {DEFAULT_PAYMENT_TYPE})"),
            }
        )
        .join(payment_lookup, "payment_type", "left")
        .selectExpr(*TRIP_COLUMNS[:-1], description_expr, *extra_columns)
    )


def deduplicate_trips(
    staged: DataFrame,
    payment_types: DataFrame,
    extra_columns: tuple[str, ...] = (),
    clustered: bool = False,
) -> DataFrame:
    """Deduplicate and enrich staged trips. If ``clustered``, partition them with :func:`keep_preferred_by_time`.

    ``extra_columns`` lists additional staged columns used as final tie-breakers.
    """
    deduplicate = keep_preferred_by_time if clustered else keep_preferred
    return enrich_trips(deduplicate(staged, DEDUP_ORDER + extra_columns), payment_types)


def get_full_trips(sources: Sources) -> DataFrame:
    """Return deduplicated trips with all columns, using the stored fact table if available."""
    if sources.stored_fact is not None:
        return sources.stored_fact.selectExpr(*TRIP_COLUMNS)
    return deduplicate_trips(
        stage_all_trips(sources), sources.payment_types, clustered=True
    )
