"""Streaming upserts into the deduplicated trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.models.fact import FACT_COLUMNS, trip_fact
from cabstand.models.staging import stage_trips, union_services
from cabstand.models.trips import (
    DEDUP_ORDER,
    TRIP_KEY,
    enrich_trips,
    keep_preferred_by_time,
)
from cabstand.operators.conform import enforce_schema
from cabstand.operators.fingerprints import FingerprintSet
from cabstand.operators.merge import prepare_merge
from cabstand.plans.fact_store import FACT_KEY, FactStore
from cabstand.schemas import GREEN, YELLOW
from cabstand.sources.published import TableVersion
from cabstand.streaming.landing import (
    MAX_FOLDERS,
    Landing,
    make_idempotent_batch_writer,
)

# Keep the raw payment code for deduplication: the fact table stores null as 0, which would sort first instead of last.
_RAW_PAYMENT_TYPE_COLUMN = "payment_type_as_sent"


class StreamingFactTable:
    """A fact table that always matches a full build over all ingested rows, regardless of batch boundaries.

    A new record replaces a stored one only if it ranks higher in the deduplication order, regardless of arrival time.
    New trips are appended, however late, and only files that contain a replaced trip are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, max_folders: int = MAX_FOLDERS):
        self.table = FactStore(spark, path)
        self._max_folders = max_folders

    def start(
        self, landing: Landing, zones: DataFrame, payment_types: DataFrame
    ) -> StreamingQuery:
        def upsert(batch: DataFrame) -> TableVersion:
            updates = self._winners(batch).withColumn(
                _RAW_PAYMENT_TYPE_COLUMN, F.col("payment_type")
            )
            fact = trip_fact(enrich_trips(updates, payment_types), zones)
            validated = enforce_schema(
                fact, {**FACT_COLUMNS, _RAW_PAYMENT_TYPE_COLUMN: "bigint"}
            )
            return prepare_merge(self.table, validated, FACT_KEY).after

        staged = union_services(
            stage_trips(landing.trips(GREEN), GREEN),
            stage_trips(landing.trips(YELLOW), YELLOW),
        )
        write_batch = make_idempotent_batch_writer(
            {self.table: upsert}, self._max_folders
        )
        return landing.start(
            staged.writeStream.foreachBatch(write_batch), self.table.path
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(_RAW_PAYMENT_TYPE_COLUMN)

    def _winners(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch, keeping only new trips and records that outrank the stored version."""
        if not self.table.current().paths:
            return keep_preferred_by_time(batch)
        stored = self.table.read(self.table.folders_touched_by(batch)).where(
            self.table.at_times_of(batch)
        )
        stored_trips = stored.withColumn(
            "payment_type", F.col(_RAW_PAYMENT_TYPE_COLUMN)
        ).select(*batch.columns)
        # Fingerprint collisions are harmless: a stored trip that matches no new record is filtered out below.
        candidates = FingerprintSet.repeated_in(
            stored_trips.union(batch), TRIP_KEY
        ).pick(stored_trips, TRIP_KEY)
        records = batch.selectExpr("*", "true AS is_new").union(
            candidates.selectExpr("*", "false AS is_new")
        )
        return (
            keep_preferred_by_time(records, (*DEDUP_ORDER, "is_new"))
            .where("is_new")
            .drop("is_new")
        )
