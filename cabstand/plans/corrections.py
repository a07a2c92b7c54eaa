"""Propagate redelivered months through the lake and raw tables to the fact table and the report."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.ingest.convert import convert_deliveries
from cabstand.ingest.deliveries import SCHEDULE, Deliveries, Expected
from cabstand.models.fact import fact_rows
from cabstand.plans.end_to_end import StorageLayout
from cabstand.plans.fact_store import CHANGE_COLUMNS, find_changed_trips
from cabstand.plans.months import ServiceMonth, in_service_months, get_affected_months
from cabstand.sources.files import CommitLog
from cabstand.sources.tables import create_local_df, read_table, replace_table


def apply_corrections(
    spark: SparkSession,
    deliveries: Deliveries,
    lookups: str,
    root: str,
    schedule: Sequence[Expected] = SCHEDULE,
) -> DataFrame:
    """Replace each loaded month with its latest valid delivery and return the changed trips.

    ``root`` must have been built by :func:`~cabstand.plans.end_to_end.run_pipeline`. The resulting fact table matches
    a full rebuild from the raw tables, but only pickup months with a changed trip are rewritten. The changes are also
    saved under ``root/corrections``.

    Each step checkpoints the state that later steps need before overwriting it: the months of the old rows before
    they are replaced, and the changes before they are applied to the fact table. An interrupted run can therefore be
    retried, and rerunning a completed one is a no-op.
    """
    storage = StorageLayout.at(spark, root, lookups)
    commit_log = CommitLog(spark, f"{root}/corrections/_progress")
    warehouse = storage.warehouse
    convert_deliveries(deliveries, storage.lake, schedule, corrections=True)

    def get_pickup_months(files: Collection[ServiceMonth]) -> set[ServiceMonth]:
        return get_affected_months(warehouse.sources.files_of(files))

    _, checkpoint = commit_log.latest()
    files, months = (
        _deserialize_months(checkpoint.get(name, ())) for name in ("files", "months")
    )
    changes_dir = checkpoint.get("changes")
    if pending := {
        (month.service, month.file_month)
        for month in storage.loader.pending(storage.lake)
    }:
        files, months, changes_dir = (
            files | pending,
            months | get_pickup_months(pending),
            None,
        )
        commit_log.append(
            {"files": _serialize_months(files), "months": _serialize_months(months)}
        )
        storage.loader.load(storage.lake)
    if not files:
        return create_local_df(spark, [], CHANGE_COLUMNS)

    if not changes_dir:
        in_scope = in_service_months(
            "pickup_datetime", months | get_pickup_months(files)
        )
        changes_dir = f"changes-{commit_log.latest()[0]:06d}"
        changes_df = find_changed_trips(
            warehouse.fact.read().where(in_scope),
            fact_rows(warehouse.sources).where(in_scope),
        )
        replace_table(changes_df, f"{root}/corrections/{changes_dir}")
        commit_log.append(
            {
                "files": _serialize_months(files),
                "months": _serialize_months(months),
                "changes": changes_dir,
            }
        )
    changes_df = read_table(spark, f"{root}/corrections/{changes_dir}", CHANGE_COLUMNS)
    if changed_months := _deserialize_months(warehouse.fact.partitions_of(changes_df)):
        warehouse.backfill(changed_months)
    commit_log.append({})
    return changes_df


def _serialize_months(months: Collection[ServiceMonth]) -> list[tuple[str, str | None]]:
    return sorted(
        ((service, month and str(month)) for service, month in months), key=str
    )


def _deserialize_months(
    serialized: Collection[Sequence[str | None]],
) -> set[ServiceMonth]:
    return {
        (service, month and date.fromisoformat(month)) for service, month in serialized
    }
