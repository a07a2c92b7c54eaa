"""Merge numbered batches into the fact table with exactly-once semantics across job restarts."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import amount_sum_or_zero
from cabstand.models.fact import FACT_COLUMNS
from cabstand.operators.conform import enforce_schema
from cabstand.operators.merge import MergeResult, prepare_merge
from cabstand.plans.fact_store import FACT_KEY, FactStore
from cabstand.schemas import AMOUNT_SUM_TYPE
from cabstand.sources.published import TableVersion
from cabstand.sources.tables import create_local_df

LEDGER_COLUMNS = {
    "batch_number": "int",
    "inserted": "bigint",
    "updated": "bigint",
    "table_rows": "bigint",
    "table_revenue": AMOUNT_SUM_TYPE,
}


class BatchLoader:
    """Stores its ledger in the fact table's version metadata, so a batch and its ledger entry commit atomically."""

    def __init__(self, fact: FactStore):
        self._fact = fact

    def load(self, batches: Mapping[int, DataFrame]) -> list[int]:
        """Merge the batches not yet in the ledger, in batch number order, and return their numbers."""
        committed = {entry["batch_number"] for entry in _entries(self._fact.current())}
        pending = sorted(set(batches) - committed)
        for batch_number in pending:
            self._fact.publish(self.prepare(batch_number, batches[batch_number]))
        return pending

    def prepare(self, batch_number: int, batch_df: DataFrame) -> TableVersion:
        """Stage a batch. It is not visible in the table or the ledger until the returned version is published."""
        merge = prepare_merge(
            self._fact, enforce_schema(batch_df, FACT_COLUMNS), FACT_KEY
        )
        row_count, revenue = self._totals(merge)
        entry = dict(
            zip(
                LEDGER_COLUMNS,
                (batch_number, merge.inserted, merge.updated, row_count, str(revenue)),
            )
        )
        return merge.after.noting(
            ledger=[
                *_entries(merge.before),
                {**entry, "version": merge.before.number + 1},
            ]
        )

    def ledger(self) -> DataFrame:
        """Return each committed batch's insert and update counts and the resulting table row count and revenue."""
        raw_entries = _entries(self._fact.current())
        entries = (
            {**entry, "table_revenue": Decimal(entry["table_revenue"])}
            for entry in raw_entries
        )
        return create_local_df(
            self._fact.spark,
            ([entry[c] for c in LEDGER_COLUMNS] for entry in entries),
            LEDGER_COLUMNS,
        )

    def _totals(self, merge: MergeResult) -> tuple[int, Decimal]:
        """Return the table's row count and revenue after the merge.

        If the latest ledger entry matches the pre-merge version, only the added and removed files are read.
        """
        baseline = TableVersion()
        row_count = 0
        revenue = Decimal(0)
        for entry in _entries(merge.before):
            if entry["version"] == merge.before.number:
                baseline = merge.before
                row_count = entry["table_rows"]
                revenue = Decimal(entry["table_revenue"])
        added_df = self._fact.read(merge.after.without(baseline)).selectExpr(
            "1 AS trips", "total_amount"
        )
        removed_df = self._fact.read(
            merge.after.only(baseline.paths - merge.after.paths)
        )
        delta_df = added_df.union(removed_df.selectExpr("-1", "-total_amount"))
        total_rows = F.coalesce(F.sum("trips"), F.lit(0)) + row_count
        return tuple(
            delta_df.agg(
                total_rows, amount_sum_or_zero("total_amount") + F.lit(revenue)
            ).first()
        )


def _entries(version: TableVersion) -> list[dict]:
    return version.note.get("ledger", [])
