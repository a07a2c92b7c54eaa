"""Streaming sources for the landing zone and helpers for exactly-once table updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabstand.schemas import GREEN, YELLOW, Service, to_ddl
from cabstand.sources.files import freeing_scratch
from cabstand.sources.published import PublishedTable, TableVersion
from cabstand.sources.raw import union_raw_trips
from cabstand.sources.upkeep import compact

Update = Callable[[DataFrame], TableVersion]
"""Writes the data for one micro-batch and returns the table's next version, not yet published."""

MAX_FOLDERS = 256


@dataclass(frozen=True)
class Landing:
    """Raw trip Parquet files arriving in ``folder/green`` and ``folder/yellow``. Source files are left in place.

    By default a query processes the available files and stops. With a trigger ``interval`` such as '1 minute' it keeps
    polling for new files.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def trips(self, service: Service) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(service.raw_columns))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{service.name}")

    @property
    def records(self) -> DataFrame:
        return union_raw_trips(self.trips(GREEN), self.trips(YELLOW))

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start a query, checkpointing under ``output`` so that data and checkpoint are kept or deleted together."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


def make_idempotent_batch_writer(
    updates: Mapping[PublishedTable, Update], max_folders: int = MAX_FOLDERS
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that applies each micro-batch to each table exactly once.

    Spark replays the last batch on restart. The batch id is committed atomically with the data, so tables that already
    have it are skipped. Batches add folders, so a partition is compacted once it has more than ``max_folders``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for table, update in updates.items():
            if table.current().note.get("batch_id", -1) < batch_id:
                compact(table, max_folders=max_folders)
                with freeing_scratch(table.spark):
                    table.publish(update(batch).noting(batch_id=batch_id))

    return write_batch


def rewrite_partitions(
    table: PublishedTable,
    affected: TableVersion,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> TableVersion:
    """Stage a table version that replaces the ``affected`` folders with ``combine`` applied to their rows and ``df``.

    Only the columns of ``df`` are read from the existing data.
    """
    if affected.paths:
        df = df.union(table.read(affected).selectExpr(*df.columns))
    return table.current().without(affected).plus(table.stage(combine(df)))
