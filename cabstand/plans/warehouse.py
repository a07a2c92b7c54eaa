"""Build all models for a target, from the raw tables to the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.dimensions import vendor_dimension, zone_dimension
from cabstand.models.fact import fact_rows, trip_fact
from cabstand.models.revenue import monthly_revenue
from cabstand.models.staging import stage_trips, union_services
from cabstand.models.trips import deduplicate_trips
from cabstand.plans.fact_store import FactStore
from cabstand.plans.months import ServiceMonth, in_service_months
from cabstand.quality.data_tests import SuiteResult, run_data_tests
from cabstand.quality.suite import WAREHOUSE_TESTS
from cabstand.schemas import GREEN, LOOKUP_COLUMNS, SERVICES, YELLOW
from cabstand.session import JOB_ERRORS, run_concurrently
from cabstand.sources.catalog import register_published_table, register_table
from cabstand.sources.files import Folder, CommitLog
from cabstand.sources.raw import BUILD_LOG, CATALOG_PREFIX, FACT_TABLE, Sources
from cabstand.sources.tables import (
    LARGE_TABLE,
    create_local_df,
    materialize,
    refresh_table,
    replace_table,
)
from cabstand.sources.upkeep import TARGET_FILE_BYTES, CompactionResult, compact

log = logging.getLogger(__name__)

PRODUCTION = "prod"
DEVELOPMENT = "dev"
DEVELOPMENT_PICKUPS = (date(2019, 1, 1), date(2019, 2, 1))

# Target settings that determine the contents of the fact table.
_SCOPE_KEYS = ("sources", "pickups", "whole_amounts")
_INVENTORY_COLUMNS = {
    "model_name": "string",
    "stored_as": "string",
    "column_count": "int",
    "row_count": "bigint",
}


@dataclass(frozen=True)
class Target:
    """A build environment: source location, output location and pickup date range (start inclusive, end exclusive)."""

    name: str
    sources: str
    output: str
    pickups: tuple[date, date] | None = None
    lookups: str | None = None
    whole_amounts: bool = False
    namespace: str | None = None
    """Optional namespace in the session catalog in which to register the stored models."""

    @classmethod
    def named(
        cls,
        name: str,
        sources: str,
        root: str,
        pickups: tuple[date, date] | None = None,
        **settings,
    ) -> Target:
        """Create a target that writes to ``root/NAME``. ``{target}`` in ``sources`` is replaced with its name.

        By default, the development target is limited to one month of pickups and other targets are unfiltered.
        """
        pickups = pickups or (DEVELOPMENT_PICKUPS if name == DEVELOPMENT else None)
        return cls(
            name,
            sources.replace("{target}", name),
            f"{root}/{name}",
            pickups,
            **settings,
        )

    def view_name(self, model: str) -> str:
        return model if self.name == PRODUCTION else f"{self.name}_{model}"


class Model(NamedTuple):
    name: str
    stored_as: str
    """Materialization: 'view', 'table' (full refresh), 'incremental' or 'lookup' (copied from the sources)."""
    reads: tuple[str, ...] = ()
    define: Callable[..., DataFrame] | None = None
    costly: bool = False
    """Whether the model requires a shuffle or an aggregation and so should not be recomputed."""


LOOKUPS = tuple(Model(name, "lookup") for name in LOOKUP_COLUMNS)
STAGING = tuple(
    Model(f"stg_{s.name}_trips", "view", (s.table,), partial(stage_trips, service=s))
    for s in SERVICES
)
UNIONED = Model(
    "trips_unioned",
    "table",
    (f"stg_{GREEN.name}_trips", f"stg_{YELLOW.name}_trips"),
    union_services,
)
ZONES = Model("dim_zones", "table", ("taxi_zone_lookup",), zone_dimension)
TRIPS = Model(
    "trips_deduplicated",
    "table",
    (UNIONED.name, "payment_type_lookup"),
    partial(deduplicate_trips, clustered=True),
    costly=True,
)
FACT = Model(FACT_TABLE, "incremental", (TRIPS.name, ZONES.name), trip_fact)
VENDORS = Model("dim_vendors", "table", (FACT.name,), vendor_dimension, costly=True)
REPORT = Model(
    "monthly_zone_revenue", "table", (FACT.name,), monthly_revenue, costly=True
)

LAYERS = ((*LOOKUPS, *STAGING), (UNIONED, ZONES), (TRIPS,), (FACT,), (VENDORS, REPORT))
"""The build order. Models depend only on earlier layers, so those in the same layer are built concurrently."""

MODELS = {model.name: model for model in chain.from_iterable(LAYERS)}


class BuildError(RuntimeError):
    """Raised when some models fail to build, after all models that do not depend on them have been built."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


class Warehouse:
    """The lookups and models of one target. Set ``files_through`` to replay a build as of an earlier file month."""

    def __init__(
        self, spark: SparkSession, target: Target, files_through: date | None = None
    ):
        self._spark = spark
        self.target = target
        sources = Sources(spark, target.sources, target.lookups, target.whole_amounts)
        self.all_sources = (
            sources.files_through(files_through) if files_through else sources
        )
        self.sources = (
            self.all_sources.picked_up(*target.pickups)
            if target.pickups
            else self.all_sources
        )
        self.fact = FactStore(spark, self._path(FACT.name))
        self._log = CommitLog(spark, self._path(BUILD_LOG))
        self._built: dict[str, DataFrame] = {}

    def build(
        self,
        full_refresh: bool = False,
        per_service: bool = False,
        now: datetime | None = None,
        select: Collection[str] = tuple(MODELS),
    ) -> None:
        """Load the lookups, then build every model. Each step is idempotent, so a rerun completes an interrupted build.

        The fact table loads only trips past its watermark; see :meth:`FactStore.load_newer` for the arguments. A
        failure skips only downstream models; :class:`BuildError` is raised at the end. Models that are not
        in ``select`` are read from their last stored version.

        If the fact table was built with different source, pickup or amount settings, all models are fully refreshed.
        """
        if FACT.name in select and self._has_other_scope():
            log.warning(
                "the settings of target %s have changed; rebuilding it in full",
                self.target.name,
            )
            full_refresh, select = True, tuple(MODELS)
        selected_models = {MODELS[name] for name in select}
        layers = [
            [model for model in layer if model in selected_models] for layer in LAYERS
        ]
        self._run_and_log(
            layers,
            partial(
                self._store, full_refresh=full_refresh, per_service=per_service, now=now
            ),
        )

    def preview(self) -> None:
        """Compute the result of a full refresh without modifying any stored model.

        Until the next build, :meth:`table` and :meth:`test` use these results, so new data can be tested before
        it is published.
        """

        def compute(model: Model) -> DataFrame:
            df = self._define(model)
            return materialize(df, model.name) if model.costly else df

        self._run(LAYERS, compute)

    def backfill(self, months: Collection[ServiceMonth]) -> None:
        """Backfill the given services and pickup months of the fact table, then rebuild its downstream models.

        Trips are re-read from the raw tables. Only those months of the report are recomputed, unless an interrupted
        run has left it out of sync with the fact table.
        """

        def refresh_report(fact_df: DataFrame) -> DataFrame:
            unchanged_df = self.table(REPORT.name).where(
                ~in_service_months("revenue_month", months).eqNullSafe(True)
            )
            return unchanged_df.unionByName(
                monthly_revenue(
                    fact_df.where(in_service_months("pickup_datetime", months))
                )
            )

        if self._has_other_scope():
            raise ValueError(
                f"target {self.target.name} was built with other settings; build it first"
            )
        _, last_run = self._log.latest()
        in_sync = (
            REPORT.name in last_run.get("built", ())
            and last_run["fact_version"] == self.fact.current().number
        )
        self.fact.backfill(fact_rows(self.sources, clustered=True), months)
        self._run_and_log(
            [(VENDORS, REPORT._replace(define=refresh_report) if in_sync else REPORT)],
            self._store,
        )

    def relabel(self) -> DataFrame:
        """Propagate zone lookup changes to the dimension, fact table and report, and return the changed trips."""
        self.build(select=(*ZONES.reads, ZONES.name))
        changes_df = self.fact.relabel(self.table(ZONES.name))
        self.build(select=[REPORT.name])
        return changes_df

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact the small files that incremental loads leave in the fact table."""
        compaction = compact(self.fact, target_bytes)
        self._register([FACT])
        return compaction

    def table(self, name: str) -> DataFrame:
        """Return a raw table, lookup or model by name, including those built in an earlier session."""
        for service in SERVICES:
            if name == service.table:
                return self.sources.trips(service)
        if name in self._built:
            return self._built[name]
        model = MODELS[name]
        if model.stored_as == "view":
            return self._define(model)
        return (
            self.fact.read()
            if model is FACT
            else self._spark.read.parquet(self._path(name))
        )

    def register_views(self) -> None:
        """Register every lookup and model as a temp view for ``spark.sql``, using the target's view names."""
        for name in MODELS:
            self.table(name).createOrReplaceTempView(self.target.view_name(name))

    def inventory(self, select: Collection[str] = tuple(MODELS)) -> DataFrame:
        """Return one row per selected model with its materialization, column count and row count."""

        def describe(model: Model) -> tuple:
            df = self.table(model.name)
            return model.name, model.stored_as, len(df.columns), df.count()

        models = [MODELS[name] for name in select if MODELS[name] not in LOOKUPS]
        return create_local_df(
            self._spark,
            run_concurrently(self._spark, describe, models),
            _INVENTORY_COLUMNS,
        )

    def test(self, select: Collection[str] = tuple(MODELS)) -> SuiteResult:
        """Run the declared data tests on the selected models and write the results to the target's output folder."""
        tests = [test for test in WAREHOUSE_TESTS if test.model in select]
        return run_data_tests(
            self._spark, tests, self.table, self._path("data_test_results")
        )

    def _settings(self) -> dict:
        settings = {
            **asdict(self.target),
            "pickups": [str(day) for day in self.target.pickups or ()],
        }
        for name in ("sources", "lookups"):
            if settings[name] and not settings[name].startswith(CATALOG_PREFIX):
                settings[name] = Folder(self._spark, settings[name]).uri
        return settings

    def _scope(self) -> dict:
        return {
            name: value
            for name, value in self._settings().items()
            if name in _SCOPE_KEYS
        }

    def _has_other_scope(self) -> bool:
        current_version = self.fact.current()
        return (
            bool(current_version.number)
            and current_version.note.get("scope") != self._scope()
        )

    def _run_and_log(
        self,
        layers: Collection[Collection[Model]],
        build_model: Callable[[Model], DataFrame],
    ) -> None:
        """Run a build, logging the target's settings before it and the built models and fact table version after it."""
        settings = self._settings()
        self._log.append(settings)
        try:
            self._run(layers, build_model)
        finally:
            self._log.append(
                {
                    **settings,
                    "built": sorted(self._built),
                    "fact_version": self.fact.current().number,
                }
            )
            self._register({FACT, *(MODELS[name] for name in self._built)})

    def _register(self, models: Collection[Model]) -> None:
        namespace = self.target.namespace
        if not namespace:
            return
        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        for model in models:
            if model.stored_as in ("table", "lookup"):
                register_table(
                    self._spark, f"{namespace}.{model.name}", self._path(model.name)
                )
            elif model is FACT and self.fact.current().number:
                register_published_table(f"{namespace}.{model.name}", self.fact)

    def _run(
        self,
        layers: Collection[Collection[Model]],
        build_model: Callable[[Model], DataFrame],
    ) -> None:
        self._built.clear()
        failed: dict[str, Exception] = {}
        skipped: list[str] = []

        def try_build(model: Model) -> None:
            try:
                self._built[model.name] = build_model(model)
                log.info("built %s", model.name)
            except (*JOB_ERRORS, ValueError, OSError) as error:
                log.error("could not build %s: %s", model.name, error)
                failed[model.name] = error

        for layer in layers:
            skipped += [
                model.name
                for model in layer
                if {*failed, *skipped}.intersection(model.reads)
            ]
            run_concurrently(
                self._spark,
                try_build,
                (model for model in layer if model.name not in skipped),
            )
        if failed:
            raise BuildError(failed, skipped) from next(iter(failed.values()))

    def _store(
        self, model: Model, full_refresh: bool = False, **load_options
    ) -> DataFrame:
        df = self._define(model)
        if model.stored_as == "view":
            df.createOrReplaceTempView(self.target.view_name(model.name))
            return df
        if model is FACT:
            if full_refresh or not self.fact.current().number:
                self.fact.rebuild(df, scope=self._scope())
            else:
                self.fact.load_newer(df, **load_options)
            return self.fact.read()
        # Only the build itself reads the two large intermediate tables, so avoid the cost of writing them twice.
        write_table = (
            partial(replace_table, storage=LARGE_TABLE)
            if model in (UNIONED, TRIPS)
            else refresh_table
        )
        return write_table(df, self._path(model.name))

    def _define(self, model: Model) -> DataFrame:
        if model in LOOKUPS:
            return self.sources.lookup(model.name)
        return model.define(*map(self.table, model.reads))

    def _path(self, name: str) -> str:
        return f"{self.target.output}/{name}"
