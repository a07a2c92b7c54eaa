"""Streaming aggregation of monthly revenue per pickup zone id and service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.models.revenue import raw_monthly_revenue
from cabstand.session import session_setting
from cabstand.sources.published import PublishedTable
from cabstand.streaming.landing import Landing


class StreamingRevenue:
    """Runs the batch revenue aggregation as a streaming query.

    The state is one row per zone, month and service, regardless of trip volume. Each batch overwrites the full result,
    so replays are idempotent. ``state_partitions`` defaults to one per core and is fixed once the query has first run.
    Every batch commits one state store per partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        self.table = PublishedTable(spark, path)
        self._state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def start(self, landing: Landing) -> StreamingQuery:
        writer = raw_monthly_revenue(landing.records).writeStream.outputMode("complete")
        with session_setting(
            landing.spark, "spark.sql.shuffle.partitions", str(self._state_partitions)
        ):
            return landing.start(writer.foreachBatch(self._publish), self.table.path)

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish(self, report: DataFrame, batch_id: int) -> None:
        self.table.replace(report, batch_id=batch_id)
