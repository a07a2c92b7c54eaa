"""End-to-end pipeline from delivered CSV files to the tested revenue report."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabstand.ingest.convert import Lake, convert_deliveries
from cabstand.ingest.deliveries import SCHEDULE, Deliveries, Expected, Inbox
from cabstand.ingest.load import RawLoader
from cabstand.plans.warehouse import PRODUCTION, Target, Warehouse
from cabstand.quality.data_tests import SuiteResult


class StorageLayout(NamedTuple):
    """The three storage layers under one root directory: ``lake``, ``raw`` and ``warehouse``."""

    lake: Lake
    loader: RawLoader
    warehouse: Warehouse

    @classmethod
    def at(cls, spark: SparkSession, root: str, lookups: str) -> StorageLayout:
        target = Target.named(
            PRODUCTION, f"{root}/raw", f"{root}/warehouse", lookups=lookups
        )
        return cls(
            Lake(spark, f"{root}/lake"),
            RawLoader(spark, f"{root}/raw"),
            Warehouse(spark, target),
        )

    def take_in(
        self,
        deliveries: Deliveries,
        schedule: Sequence[Expected] = SCHEDULE,
        incremental: bool = False,
    ) -> tuple[DataFrame, dict[str, int]]:
        """Ingest the deliveries and build the warehouse. Return the delivery report and raw table row counts."""
        report_df = convert_deliveries(deliveries, self.lake, schedule)
        raw_row_counts = self.loader.load(self.lake)
        self.warehouse.build(full_refresh=not incremental)
        return report_df, raw_row_counts


class PipelineResult(NamedTuple):
    deliveries: DataFrame
    raw_row_counts: dict[str, int]
    tests: SuiteResult
    report: DataFrame


def run_pipeline(
    spark: SparkSession,
    inbox: str,
    lookups: str,
    root: str,
    schedule: Sequence[Expected] = SCHEDULE,
    incremental: bool = False,
    quoted: bool = False,
) -> PipelineResult:
    """Convert the new deliveries in ``inbox``, load them, build the models and run the data tests.

    Output is written to ``lake``, ``raw`` and ``warehouse`` under ``root``. Conversion and loading track their
    progress, so rerunning after an interruption completes the work without loading anything twice. By default the
    fact table is fully rebuilt to include months delivered out of order; with ``incremental``, only trips after its
    latest pickup time are loaded.
    """
    storage = StorageLayout.at(spark, root, lookups)
    ingest_result = storage.take_in(Inbox(spark, inbox, quoted), schedule, incremental)
    return PipelineResult(
        *ingest_result,
        storage.warehouse.test(),
        storage.warehouse.table("monthly_zone_revenue"),
    )
