"""Streaming demand metrics: sliding windows per borough and pickup sessions per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.numbers import amount_sum_or_zero, wide_amount
from cabstand.functions.times import month_number
from cabstand.models.dimensions import add_zone_names
from cabstand.sources.published import PublishedTable, TableVersion
from cabstand.sources.tables import materialize
from cabstand.streaming.landing import (
    Landing,
    make_idempotent_batch_writer,
    rewrite_partitions,
)


class BoroughDemandWindows:
    """Pickups and revenue per borough in windows of ``steps * step_minutes`` minutes, sliding by ``step_minutes``."""

    def __init__(
        self, spark: SparkSession, path: str, step_minutes: int = 15, steps: int = 4
    ):
        self.table = PublishedTable(
            spark, path, derived={"year": F.year("window_start")}
        )
        self._step = f"{step_minutes} minutes"
        self._length = f"{step_minutes * steps} minutes"

    def start(self, landing: Landing, zones: DataFrame) -> StreamingQuery:
        pickups = landing.records.selectExpr(
            "pickup_datetime", "pulocationid AS pickup_location_id", "total_amount"
        )
        write_batch = make_idempotent_batch_writer(
            {
                self.table: lambda batch: self._add(
                    add_zone_names(batch, zones, "pickup")
                )
            }
        )
        return landing.start(
            pickups.writeStream.foreachBatch(write_batch), self.table.path
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, pickups: DataFrame) -> TableVersion:
        """Merge a batch into the window totals, pre-aggregating per step to avoid copying raw rows to each window."""
        step_totals = pickups.groupBy(
            F.window("pickup_datetime", self._step).start.alias("step"),
            "pickup_borough",
        ).agg(
            F.count("*").alias("pickups"),
            amount_sum_or_zero(wide_amount("total_amount")).alias("revenue"),
        )
        step_totals = materialize(step_totals, "demand-steps")
        windows = step_totals.withColumn(
            "window_start", F.window("step", self._length, self._step).start
        )
        return rewrite_partitions(
            self.table,
            self.table.folders_touched_by(windows),
            windows.drop("step"),
            self._sum_windows,
        )

    def _sum_windows(self, partial_totals: DataFrame) -> DataFrame:
        sums = F.sum("pickups").alias("pickups"), amount_sum_or_zero("revenue").alias(
            "revenue"
        )
        return self.table.clustered(
            partial_totals.groupBy("window_start", "pickup_borough").agg(*sums)
        )


class ZonePickupSessions:
    """Pickup sessions per zone, in which consecutive pickups are at most ``gap_minutes`` apart.

    Spark's session windows would sort all of a zone's rows in one task. Instead, each batch is pre-aggregated by zone
    into time buckets as long as the gap, since a bucket's pickups always share a session. These partial sessions are
    then merged with the stored sessions of the affected months. Short sessions are stored too, because late-arriving
    rows may extend them.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 10):
        months = {
            "first_month": month_number("first_pickup"),
            "last_month": month_number("last_pickup"),
        }
        self.table = PublishedTable(spark, path, derived=months)
        self._slot = f"{gap_minutes} minutes"
        self._gap = f"INTERVAL '{gap_minutes}' MINUTE"

    def start(self, landing: Landing) -> StreamingQuery:
        pickups = landing.records.selectExpr(
            "pulocationid AS location_id", "pickup_datetime"
        ).dropna()
        return landing.start(
            pickups.writeStream.foreachBatch(
                make_idempotent_batch_writer({self.table: self._add})
            ),
            self.table.path,
        )

    def read(self, min_pickups: int = 3) -> DataFrame:
        return self.table.read().where(F.col("pickups") >= min_pickups)

    def _add(self, pickups: DataFrame) -> TableVersion:
        buckets = pickups.groupBy(
            "location_id", F.window("pickup_datetime", self._slot).start.alias("slot")
        ).agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("pickups"),
        )
        partial_sessions = materialize(buckets.drop("slot"), "busy-slots")
        month_bounds = F.array(
            month_number(f"first_pickup - {self._gap}"),
            month_number(f"last_pickup + {self._gap}"),
        )
        months = [
            month
            for month, in partial_sessions.select(F.explode(month_bounds))
            .distinct()
            .collect()
        ]
        affected = self.table.current().where(
            lambda span: any(int(span[0]) <= m <= int(span[1]) for m in months)
        )
        return rewrite_partitions(
            self.table, affected, partial_sessions, self._join_periods
        )

    def _join_periods(self, partial_sessions: DataFrame) -> DataFrame:
        zone_window = Window.partitionBy("location_id").orderBy("first_pickup")
        max_previous_end = F.max("last_pickup").over(
            zone_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.table.clustered(
            partial_sessions.withColumn(
                "after_gap",
                F.col("first_pickup") > max_previous_end + F.expr(self._gap),
            )
            .withColumn("period", F.count_if("after_gap").over(zone_window))
            .groupBy("location_id", "period")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("pickups").alias("pickups"),
            )
            .drop("period")
        )
