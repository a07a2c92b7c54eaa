"""Storage and load strategies for the trip fact table."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from datetime import datetime
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.labels import matching_condition_names
from cabstand.functions.times import month_of, wall_clock
from cabstand.models.dimensions import add_zone_names
from cabstand.models.fact import FACT_COLUMNS, fact_rows, trip_fact
from cabstand.models.staging import stage_all_trips
from cabstand.models.trips import TRIP_KEY, deduplicate_trips
from cabstand.operators.conform import SchemaMismatchError, enforce_schema
from cabstand.operators.fingerprints import FingerprintSet, fingerprint
from cabstand.operators.layout import repartition_by_row_count
from cabstand.operators.merge import MergeResult, insert_new_rows, merge_into
from cabstand.plans.months import ServiceMonth, in_service_months, overwrite_months
from cabstand.schemas import AMOUNT_TYPE, SERVICES, Columns
from cabstand.session import run_concurrently
from cabstand.sources.published import PublishedTable
from cabstand.sources.tables import create_local_df, materialize

FACT_KEY = ("trip_id",)
CHANGE_COLUMNS = {
    "trip_id": "string",
    "change": "string",
    "service_type": "string",
    "pickup_datetime": "timestamp_ntz",
    "old_total": AMOUNT_TYPE,
    "new_total": AMOUNT_TYPE,
}
_TRIP_ENDS = ("pickup", "dropoff")
_ZONE_NAME_COLUMNS = tuple(
    f"{prefix}_{suffix}" for prefix in _TRIP_ENDS for suffix in ("borough", "zone")
)
_OUTCOME_COLUMNS = {
    "candidate": "string",
    "accepted": "boolean",
    "column_name": "string",
    "problem": "string",
    "rows_written": "bigint",
}


class FactStore(PublishedTable):
    """The fact table at ``path``, partitioned by service and pickup month.

    Both are part of the trip ID, so a trip never moves between partitions and an update touches only its partition.
    Every write validates the schema first and commits atomically. New rows are written without repartitioning, one
    file per task and month; see :func:`~cabstand.models.fact.fact_rows`.
    """

    def __init__(self, spark: SparkSession, path: str):
        derived_cols = {"pickup_month": month_of("pickup_datetime")}
        super().__init__(
            spark, path, ["service_type"], derived_cols, time="pickup_datetime"
        )

    def rebuild(
        self, fact: DataFrame, columns: Columns = FACT_COLUMNS, **metadata: Any
    ) -> None:
        """Overwrite the entire table. ``metadata`` is retained until the next rebuild."""
        self.replace(enforce_schema(fact, columns), **metadata)

    def merge(
        self, batch_df: DataFrame, columns: Columns = FACT_COLUMNS
    ) -> MergeResult:
        """Upsert the batch by trip ID. Raises if the batch contains duplicate IDs.

        If ``columns`` has changed since the table was created, new columns are appended and existing ones are kept.
        """
        return merge_into(self, enforce_schema(batch_df, columns), FACT_KEY)

    def add_unknown(self, batch_df: DataFrame) -> None:
        """Insert trips whose ID is not in the table, including late arrivals. Existing files are not rewritten."""
        insert_new_rows(self, enforce_schema(batch_df, FACT_COLUMNS), FACT_KEY)

    def load_newer(
        self,
        fact: DataFrame,
        columns: Columns = FACT_COLUMNS,
        per_service: bool = False,
        full_refresh: bool = False,
        now: datetime | None = None,
    ) -> None:
        """Merge trips newer than the watermark (the latest stored pickup time), or create the table if it is missing.

        The watermark is pushed down to the scan behind ``fact`` as a literal, so history is not reread. The tradeoff
        is that late-arriving trips are skipped; use :meth:`backfill` to load them. A watermark shared by both services
        also skips a service delivered later than the other; ``per_service`` tracks one for each. A single bad
        timestamp far in the future blocks all further loads unless ``now`` is given. In that case, pickups after
        ``now`` do not advance the watermark, and until a watermark exists every trip with a pickup time is loaded.
        """
        if full_refresh or not self.current().number:
            self.rebuild(fact, columns)
        else:
            self.merge(
                enforce_schema(fact, columns).where(
                    self._after_marks(per_service, now)
                ),
                columns,
            )

    def backfill(self, fact: DataFrame, months: Collection[ServiceMonth]) -> None:
        """Rebuild the given services and pickup months from ``fact``. No other partition is read or written.

        When called with :func:`~cabstand.plans.months.get_affected_months` for each new delivery, this is an
        incremental load that includes late-arriving trips, so the table always matches a full rebuild.
        """
        backfill_df = enforce_schema(fact, FACT_COLUMNS).where(
            in_service_months("pickup_datetime", months)
        )
        overwrite_months(self, backfill_df, months)

    def relabel(self, zones_df: DataFrame) -> DataFrame:
        """Refresh every trip's zone names from ``zones_df`` and return the changed trips with their new names.

        A column-pruned scan finds the changes. Only affected partitions are rewritten, without a shuffle.
        """
        version = self.current()
        old_names = {name: f"old_{name}" for name in _ZONE_NAME_COLUMNS}
        change_flags = {
            f"{end}_changed": F.expr(
                f"NOT ({end}_borough <=> old_{end}_borough AND {end}_zone <=> old_{end}_zone)"
            )
            for end in _TRIP_ENDS
        }
        changes_df = materialize(
            add_zone_names(
                self.read(version).withColumnsRenamed(old_names), zones_df, *_TRIP_ENDS
            )
            .withColumns(change_flags)
            .where(" OR ".join(change_flags))
            .selectExpr(
                *FACT_KEY,
                *_ZONE_NAME_COLUMNS,
                *change_flags,
                "service_type",
                "pickup_datetime",
            ),
            "relabelled-trips",
        )
        affected_partitions = self.partitions_of(changes_df)
        if affected_partitions:
            df = self.read(version.where(affected_partitions.__contains__))
            updated_df = add_zone_names(
                df.drop(*_ZONE_NAME_COLUMNS), zones_df, *_TRIP_ENDS
            ).selectExpr(*df.columns)
            self.replace_partitions(updated_df, affected_partitions.__contains__)
        return changes_df.drop("service_type", "pickup_datetime")

    def newest_pickups(self, cutoff: datetime | None = None) -> dict[str, str]:
        """Return the latest stored pickup time at or before ``cutoff`` for each service that has one.

        Reads only the cutoff month and each service's latest month before it.
        """
        version = self.current()
        cutoff_month = [cutoff.year, cutoff.month, 1] if cutoff else [math.inf]
        partitions = sorted(
            (p for p in version.partitions if p[1]), key=_month_sort_key
        )
        latest_prior_months = dict(
            p for p in partitions if _month_sort_key(p) < cutoff_month
        )
        to_scan = {
            *latest_prior_months.items(),
            *(p for p in partitions if _month_sort_key(p) == cutoff_month),
        }
        df = self.read(version.where(to_scan.__contains__))
        if cutoff:
            df = df.where(F.col("pickup_datetime") <= wall_clock(cutoff))
        return dict(
            df.groupBy("service_type")
            .agg(F.max("pickup_datetime").cast("string"))
            .collect()
        )

    def _after_marks(self, per_service: bool, now: datetime | None) -> Column:
        watermarks = {
            service_type: wall_clock(ts)
            for service_type, ts in self.newest_pickups(now).items()
        }
        pickup = F.col("pickup_datetime")
        if not per_service:
            return (
                pickup > F.array_max(F.array(*watermarks.values()))
                if watermarks
                else pickup.isNotNull() & F.lit(bool(now))
            )
        condition = F.lit(False)
        for service in SERVICES:
            after_watermark = (
                pickup > watermarks[service.label]
                if service.label in watermarks
                else pickup.isNotNull()
            )
            condition |= (F.col("service_type") == service.label) & after_watermark
        return condition


def _month_sort_key(partition: tuple[str, str]) -> list[int]:
    return [int(part) for part in partition[1].rsplit("-", 2)]


def publish_candidates(
    spark: SparkSession, candidates: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Try to publish each candidate build of the fact table under ``output_dir/NAME`` and report the outcomes.

    An accepted candidate produces one row with the number of rows written. A rejected candidate produces one row per
    schema mismatch, and its target is left unchanged.
    """

    def publish(name: str) -> list[tuple]:
        target = FactStore(spark, f"{output_dir}/{name}")
        try:
            target.rebuild(candidates[name])
        except SchemaMismatchError as exc:
            return [(name, False, *difference, 0) for difference in exc.differences]
        return [(name, True, None, None, target.read().count())]

    return create_local_df(
        spark,
        chain.from_iterable(run_concurrently(spark, publish, candidates)),
        _OUTCOME_COLUMNS,
    )


def diff_against_rebuild(
    sources: Sources, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Recompute the full fact table and return the trips with no identical stored row, plus their stored versions.

    Trips are compared on 64-bit hashes of their keys and of all their values, which avoids shuffling full fact rows.
    Hash collisions may add a few unchanged trips to both results.
    """
    hashes = {
        "of_key": fingerprint(TRIP_KEY),
        "of_values": fingerprint(list(FACT_COLUMNS)),
    }
    dfs = (fact_rows(sources, clustered=True), stored_df)
    count = stored_df.count()
    new_df, old_df = (
        repartition_by_row_count(df.withColumns(hashes).select(*hashes), count, *hashes)
        for df in dfs
    )
    changed = FingerprintSet(
        new_df.join(old_df.hint("shuffle_hash"), list(hashes), "left_anti").select(
            "of_key"
        )
    )
    trips_df = deduplicate_trips(
        changed.pick(stage_all_trips(sources), TRIP_KEY),
        sources.payment_types,
        clustered=True,
    )
    return trip_fact(trips_df, sources.zones), changed.pick(stored_df, TRIP_KEY)


def find_missed_trips(rebuilt_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rebuilt trips that are absent from the stored table ('missing') or differ from it ('stale')."""
    value_cols = sorted(set(FACT_COLUMNS) - set(FACT_KEY))
    struct_expr = f"struct({', '.join(value_cols)})"
    change_conditions = {
        name: f"stored IS NOT NULL AND NOT {name} <=> stored.{name}"
        for name in value_cols
    }
    return (
        rebuilt_df.join(
            stored_df.selectExpr(*FACT_KEY, f"{struct_expr} AS stored"),
            list(FACT_KEY),
            "left",
        )
        .where(f"NOT {struct_expr} <=> stored")
        .withColumn("changed_columns", matching_condition_names(change_conditions))
        .selectExpr(
            *FACT_KEY,
            "IF(stored IS NULL, 'missing', 'stale') AS finding",
            "service_type",
            "pickup_datetime",
            "changed_columns",
            "total_amount AS rebuilt_total",
            "stored.total_amount AS stored_total",
        )
    )


def find_changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the trips that differ between two fact snapshots: 'inserted', 'deleted', or 'updated' in any column."""
    values = (
        f"struct({', '.join(name for name in FACT_COLUMNS if name not in FACT_KEY)})"
    )
    old_df, new_df = (
        df.selectExpr(*FACT_KEY, f"{values} AS {name}")
        for df, name in ((before, "old"), (after, "new"))
    )
    return (
        old_df.join(new_df, list(FACT_KEY), "full")
        .where("NOT old <=> new")
        .selectExpr(
            *FACT_KEY,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change",
            "coalesce(new, old).service_type",
            "coalesce(new, old).pickup_datetime",
            "old.total_amount",
            "new.total_amount",
        )
        .toDF(*CHANGE_COLUMNS)
    )
