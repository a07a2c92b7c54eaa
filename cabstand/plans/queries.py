"""Run end-to-end jobs on the raw tables at ``location``, writing to ``output`` (default: a new scratch folder).

Incremental jobs are replayed: the raw tables record the monthly source file of each row, so they can be read as of
any delivery. A replay shows how a load strategy would have handled the historical data before that strategy is used
on a production table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.numbers import amount_sum_or_zero
from cabstand.ingest.deliveries import CapturedDeliveries
from cabstand.models.dimensions import get_current_zones
from cabstand.models.fact import FACT_COLUMNS, fact_rows
from cabstand.operators.merge import label_merge_actions
from cabstand.plans.batch_ledger import BatchLoader
from cabstand.plans.corrections import apply_corrections
from cabstand.plans.end_to_end import StorageLayout
from cabstand.plans.fact_store import (
    FACT_KEY,
    FactStore,
    diff_against_rebuild,
    find_missed_trips,
)
from cabstand.plans.months import in_service_months, get_affected_months
from cabstand.plans.report_store import ReportStore
from cabstand.plans.revenue_job import run_revenue_job
from cabstand.plans.scheduled import run_scheduled_update
from cabstand.plans.warehouse import (
    DEVELOPMENT,
    DEVELOPMENT_PICKUPS,
    PRODUCTION,
    Target,
    Warehouse,
)
from cabstand.schemas import AMOUNT_TYPE, AMOUNT_SUM_TYPE, GREEN, YELLOW, Service
from cabstand.sources.files import new_scratch_folder
from cabstand.sources.raw import Sources
from cabstand.sources.tables import create_local_df, replace_table
from cabstand.sources.upkeep import TARGET_FILE_BYTES, compact, expire_files

LOAD_TIMES = {
    datetime(2019, 8, 10): date(2019, 7, 1),
    datetime(2020, 4, 10): date(2020, 3, 1),
    datetime(2021, 1, 10): date.max,
}
"""Maps the run time of each replayed load to the last file month available to it."""

BUILDS = ((date(2019, 3, 10), date(2019, 2, 1)), (date(2019, 5, 10), date(2019, 4, 1)))
"""The run date and last available file month of each replayed full build."""

_EXPIRY_COLUMNS = {
    "expiry_date": "date",
    "table_rows": "bigint",
    "table_revenue": AMOUNT_SUM_TYPE,
    "stored_rows": "bigint",
}


def revenue_by_zone_id(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write monthly revenue per pickup zone id and service from every raw row."""
    green_path, yellow_path = (
        f"{location}/{service.table}.parquet" for service in (GREEN, YELLOW)
    )
    return run_revenue_job(
        spark,
        green_path,
        yellow_path,
        output or new_scratch_folder(spark, "revenue_by_zone_id"),
    )


def build_all_models(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the production warehouse and list its models with their column and row counts."""
    warehouse = _create_warehouse(spark, location, output, PRODUCTION)
    warehouse.build()
    return warehouse.inventory()


def build_dev_target(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pickups: tuple[date, date] = DEVELOPMENT_PICKUPS,
) -> DataFrame:
    """Build the development warehouse for a short pickup date range and return its revenue report."""
    warehouse = _create_warehouse(spark, location, output, DEVELOPMENT, pickups)
    warehouse.build()
    return warehouse.table("monthly_zone_revenue")


def data_test_suite(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the models without publishing them, run all declared data tests and return their violation counts."""
    warehouse = _create_warehouse(spark, location, output, PRODUCTION)
    warehouse.preview()
    return warehouse.test().results


def warehouse_scheduled_run(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    built_through: date = date(2019, 6, 1),
    checked_at: datetime = datetime(2020, 12, 31, 23),
) -> DataFrame:
    """Build the warehouse from the earlier files, run a scheduled update on all files and return the run report."""
    target = Target.named(
        PRODUCTION, location, output or new_scratch_folder(spark, "warehouse")
    )
    Warehouse(spark, target, files_through=built_through).build(full_refresh=True)
    return run_scheduled_update(spark, target, checked_at).report


def apply_corrected_deliveries(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build all tables from each month's first captured delivery, apply the later ones and return the changed trips."""
    deliveries = CapturedDeliveries(Sources(spark, location))
    root = output or new_scratch_folder(spark, "corrections")
    StorageLayout.at(spark, root, location).take_in(deliveries)
    return apply_corrections(spark, deliveries, location, root)


def fct_trips(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build and store the trip fact table with a full refresh."""
    fact = _create_fact_store(spark, output)
    fact.rebuild(fact_rows(Sources(spark, location), clustered=True))
    return fact.read()


def fct_trips_incremental(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    load_cutoffs: Sequence[date] = (date(2019, 3, 1), date(2019, 6, 1)),
) -> DataFrame:
    """Replay an incremental load at each file month cutoff, then one on all files, and return the fact table."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    for snapshot in (*map(sources.files_through, load_cutoffs), sources):
        fact.load_newer(fact_rows(snapshot, clustered=True))
    return fact.read()


def fact_incremental_ignoring_future(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    loads: Mapping[datetime, date] = LOAD_TIMES,
) -> DataFrame:
    """Replay incremental loads whose watermark ignores pickups after the load time, and return the fact table."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    for load_time, cutoff in sorted(loads.items()):
        fact.load_newer(
            fact_rows(sources.files_through(cutoff), clustered=True), now=load_time
        )
    return fact.read()


def fact_compaction(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    load_cutoffs: Sequence[date] = (
        date(2019, 2, 28),
        date(2019, 4, 30),
        date(2019, 6, 30),
    ),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Insert the new trips from each batch of source files, compact the small files and return the fact table."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    middle_batches = (
        sources.files_after(start).files_through(end)
        for start, end in pairwise(load_cutoffs)
    )
    for batch in (
        sources.files_through(load_cutoffs[0]),
        *middle_batches,
        sources.files_after(load_cutoffs[-1]),
    ):
        fact.add_unknown(fact_rows(batch, clustered=True))
    compact(fact, target_bytes)
    return fact.read()


def fact_expire_superseded(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    builds: Sequence[tuple[date, date]] = BUILDS,
    merge_date: date = date(2021, 1, 10),
    expiry_dates: Sequence[date] = (
        date(2019, 5, 20),
        date(2019, 7, 1),
        date(2021, 3, 1),
    ),
    retention: timedelta = timedelta(days=30),
) -> DataFrame:
    """Replay full builds, a merge of the later files and file expiries in date order; return metrics per expiry.

    ``stored_rows`` counts the rows in all files, including superseded ones.
    """
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    metrics = []

    def build(cutoff: date) -> None:
        fact.rebuild(fact_rows(sources.files_through(cutoff), clustered=True))

    def expire_and_record_metrics() -> None:
        expire_files(fact, retention)
        totals = (
            fact.read().agg(F.count("*"), amount_sum_or_zero("total_amount")).first()
        )
        metrics.append(
            (
                fact.clock().date(),
                *totals,
                fact.read(fact.current().only(fact.stored_files())).count(),
            )
        )

    steps = [(day, partial(build, cutoff)) for day, cutoff in builds]
    steps += [
        (
            merge_date,
            lambda: fact.merge(
                fact_rows(sources.files_after(max(builds)[1]), clustered=True)
            ),
        )
    ]
    for day, step in sorted(
        steps + [(day, expire_and_record_metrics) for day in expiry_dates],
        key=lambda x: x[0],
    ):
        fact.clock = partial(datetime.combine, day, time(), UTC)
        step()
    return create_local_df(spark, metrics, _EXPIRY_COLUMNS)


def fact_missed_late_trips(spark: SparkSession, location: str) -> DataFrame:
    """Return the trips that are missing or stale after the replayed incremental loads, compared with a full rebuild."""
    return find_missed_trips(
        *diff_against_rebuild(
            Sources(spark, location), fct_trips_incremental(spark, location)
        )
    )


def fact_incremental_per_service(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    green_through: date = date(2019, 6, 1),
    yellow_through: date = date(2019, 3, 1),
) -> DataFrame:
    """Replay two loads with per-service watermarks, the first while one service lags; tag each trip with its run."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    lagging_sources = sources.files_through(green_through, (GREEN,)).files_through(
        yellow_through, (YELLOW,)
    )
    for run_number, snapshot in enumerate((lagging_sources, sources), start=1):
        trips_df = fact_rows(snapshot, clustered=True).withColumn(
            "loaded_in_run", F.lit(run_number)
        )
        fact.load_newer(
            trips_df, {**FACT_COLUMNS, "loaded_in_run": "int"}, per_service=True
        )
    return fact.read()


def fact_append_new_columns(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    changed_after: date = date(2019, 3, 1),
) -> DataFrame:
    """Replay schema evolution between two loads: the model adds congestion_surcharge and removes store_and_fwd_flag.

    Existing rows are not rewritten and the table keeps both columns; each is null for rows loaded without it.
    """
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    fact.load_newer(fact_rows(sources.files_through(changed_after), clustered=True))
    columns = {**FACT_COLUMNS, "congestion_surcharge": AMOUNT_TYPE}
    del columns["store_and_fwd_flag"]
    fact.load_newer(
        fact_rows(sources, ("congestion_surcharge",), clustered=True).drop(
            "store_and_fwd_flag"
        ),
        columns,
    )
    return fact.read()


def fact_merge_upsert(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    stored_through: date = date(2019, 4, 1),
) -> DataFrame:
    """Build the fact table from the earlier files, upsert the later ones and label each trip with its merge action."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    fact.rebuild(fact_rows(sources.files_through(stored_through), clustered=True))
    return label_merge_actions(
        fact,
        fact.merge(fact_rows(sources.files_after(stored_through), clustered=True)),
        FACT_KEY,
    )


def fact_month_backfill(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    stored_through: date = date(2019, 4, 1),
    service: Service = YELLOW,
    months: Sequence[date] = (date(2019, 3, 1), date(2019, 4, 1)),
) -> DataFrame:
    """Build the fact table from the earlier files, then backfill a service's given pickup months to load late rows."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    fact.rebuild(fact_rows(sources.files_through(stored_through), clustered=True))
    fact.backfill(
        fact_rows(sources, clustered=True), {(service.label, month) for month in months}
    )
    return fact.read()


def fact_refresh_touched_months(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    load_cutoffs: Sequence[date] = (date(2019, 3, 1), date(2019, 6, 1)),
) -> DataFrame:
    """Replay loads that rebuild only the pickup months affected by new files, so no late-arriving trip is missed."""
    sources = Sources(spark, location)
    fact = _create_fact_store(spark, output)
    snapshots = [*map(sources.files_through, load_cutoffs), sources]
    fact.rebuild(fact_rows(snapshots[0], clustered=True))
    for loaded_through, snapshot in zip(load_cutoffs, snapshots[1:]):
        fact.backfill(
            fact_rows(snapshot, clustered=True),
            get_affected_months(snapshot.files_after(loaded_through)),
        )
    return fact.read()


def fact_restart_after_stop(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_cutoffs: tuple[date, date] = (date(2019, 2, 28), date(2019, 5, 31)),
) -> DataFrame:
    """Load three batches, simulating a crash and restart after the second one's data is written; return the ledger."""
    sources = Sources(spark, location)
    output = output or new_scratch_folder(spark, "fct_trips")
    first_cutoff, second_cutoff = batch_cutoffs
    batches = {
        1: fact_rows(sources.files_through(first_cutoff), clustered=True),
        2: fact_rows(
            sources.files_after(first_cutoff).files_through(second_cutoff),
            clustered=True,
        ),
        3: fact_rows(sources.files_after(second_cutoff), clustered=True),
    }
    interrupted_loader = BatchLoader(FactStore(spark, output))
    interrupted_loader.load({1: batches[1]})
    interrupted_loader.prepare(2, batches[2])

    restarted_loader = BatchLoader(FactStore(spark, output))
    restarted_loader.load(batches)
    return restarted_loader.ledger()


def fact_zone_label_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the fact table, apply the zone lookup revisions and return the trips whose zone labels changed."""
    sources = Sources(spark, location)
    output = output or new_scratch_folder(spark, "relabelled")
    fact = FactStore(spark, f"{output}/fct_trips")
    fact.rebuild(fact_rows(sources, clustered=True))
    return fact.relabel(
        replace_table(
            get_current_zones(sources.zones, sources.zone_revisions),
            f"{output}/dim_zones",
        )
    )


def monthly_revenue_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    stored_through: date = date(2020, 6, 1),
) -> DataFrame:
    """Build the report from the earlier files, refresh the months affected by the later ones and flag those rows."""
    sources = Sources(spark, location)
    report = ReportStore(
        spark, output or new_scratch_folder(spark, "monthly_zone_revenue")
    )
    report.rebuild(sources.files_through(stored_through))
    affected_months = get_affected_months(sources.files_after(stored_through))
    report.refresh(sources, affected_months)
    return report.read().withColumn(
        "refreshed",
        in_service_months("revenue_month", affected_months).eqNullSafe(True),
    )


def _create_fact_store(spark: SparkSession, output: str | None) -> FactStore:
    return FactStore(spark, output or new_scratch_folder(spark, "fct_trips"))


def _create_warehouse(
    spark: SparkSession,
    location: str,
    output: str | None,
    target: str,
    pickups: tuple[date, date] | None = None,
) -> Warehouse:
    return Warehouse(
        spark,
        Target.named(
            target, location, output or new_scratch_folder(spark, "warehouse"), pickups
        ),
    )
