"""Streaming data quality checks on raw rows: not-null constraints and referential integrity of zone ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.labels import matching_condition_names
from cabstand.functions.numbers import share
from cabstand.quality.profiles import FILE_KEY
from cabstand.sources.published import PublishedTable, TableVersion
from cabstand.streaming.landing import (
    Landing,
    make_idempotent_batch_writer,
    rewrite_partitions,
)

FAILURE_CONDITIONS = {
    "no_vendor": "vendorid IS NULL",
    "no_pickup_time": "pickup_datetime IS NULL",
    "no_total": "total_amount IS NULL",
    "orphan_zone": "NOT (pulocationid <=> listed_pulocationid AND dolocationid <=> listed_dolocationid)",
}


class QualityMonitor:
    """Maintains a ``quarantine`` table of failing rows with their ``failed_tests``, and ``counts`` per monthly file."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self.quarantine = PublishedTable(spark, f"{path}/quarantine")
        self.counts = PublishedTable(spark, f"{path}/counts")

    def start(self, landing: Landing, zones: DataFrame) -> StreamingQuery:
        write_batch = make_idempotent_batch_writer(
            {self.quarantine: self._set_aside, self.counts: self._count}
        )
        return landing.start(
            _run_quality_checks(landing.records, zones).writeStream.foreachBatch(
                write_batch
            ),
            self._path,
        )

    def read(self) -> DataFrame:
        return self.counts.read().withColumn(
            "failed_share", share("failed_rows", "row_count")
        )

    def _set_aside(self, batch: DataFrame) -> TableVersion:
        failed_rows = self.quarantine.clustered(batch.where("size(failed_tests) > 0"))
        return self.quarantine.current().plus(self.quarantine.stage(failed_rows))

    def _count(self, batch: DataFrame) -> TableVersion:
        counts = batch.groupBy(*FILE_KEY).agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.array_contains("failed_tests", name)).alias(name)
                for name in FAILURE_CONDITIONS
            ),
            F.count_if(F.size("failed_tests") > 0).alias("failed_rows"),
        )
        sums = [
            F.sum(name).alias(name) for name in counts.columns if name not in FILE_KEY
        ]
        return rewrite_partitions(
            self.counts,
            self.counts.current(),
            counts,
            lambda df: df.groupBy(*FILE_KEY).agg(*sums),
        )


def _run_quality_checks(records: DataFrame, zones: DataFrame) -> DataFrame:
    joined = records
    for name in ("pulocationid", "dolocationid"):
        zone_ids = zones.selectExpr(f"location_id AS listed_{name}")
        joined = joined.join(zone_ids, F.expr(f"{name} = listed_{name}"), "left")
    return joined.withColumn(
        "failed_tests", matching_condition_names(FAILURE_CONDITIONS)
    ).selectExpr(*records.columns, "failed_tests")
