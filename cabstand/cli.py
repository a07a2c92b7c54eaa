"""Run the jobs from a shell or a scheduler. The exit status is 1 when a check finds a failure."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.times import month_range
from cabstand.ingest.convert import Lake, convert_deliveries
from cabstand.ingest.deliveries import SCHEDULE, Expected, Inbox
from cabstand.ingest.load import RawLoader
from cabstand.plans.corrections import apply_corrections
from cabstand.plans.end_to_end import run_pipeline
from cabstand.plans.months import get_affected_months
from cabstand.plans.revenue_job import run_revenue_job
from cabstand.plans.scheduled import run_scheduled_update
from cabstand.plans.warehouse import MODELS, PRODUCTION, Target, Warehouse
from cabstand.quality.freshness import check_freshness
from cabstand.schemas import SERVICES_BY_NAME
from cabstand.session import build_session
from cabstand.sources.files import freeing_scratch
from cabstand.sources.raw import Sources
from cabstand.sources.seeds import load_seeds
from cabstand.sources.upkeep import TARGET_FILE_BYTES, expire_files
from cabstand.streaming.demand import BoroughDemandWindows, ZonePickupSessions
from cabstand.streaming.fact import StreamingFactTable
from cabstand.streaming.landing import Landing
from cabstand.streaming.monitor import QualityMonitor
from cabstand.streaming.raw import start_raw_load
from cabstand.streaming.revenue import StreamingRevenue

QUERY_PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "reports",
    "traffic",
    "graph",
    "sketches",
    "learning",
)
_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "raw": lambda landing, lookups, output: start_raw_load(landing, output),
    "fact": lambda landing, lookups, output: [
        StreamingFactTable(landing.spark, output).start(
            landing, lookups.zones, lookups.payment_types
        )
    ],
    "revenue": lambda landing, lookups, output: [
        StreamingRevenue(landing.spark, output).start(landing)
    ],
    "demand": lambda landing, lookups, output: [
        BoroughDemandWindows(landing.spark, output).start(landing, lookups.zones)
    ],
    "busy-periods": lambda landing, lookups, output: [
        ZonePickupSessions(landing.spark, output).start(landing)
    ],
    "quality": lambda landing, lookups, output: [
        QualityMonitor(landing.spark, output).start(landing, lookups.zones)
    ],
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    modules = (
        importlib.import_module(f"cabstand.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the new gzip CSV deliveries to the Parquet lake."""
    inbox = Inbox(spark, args.inbox, args.quoted)
    lake = Lake(spark, args.lake)
    _show_or_save(convert_deliveries(inbox, lake, args.expect or SCHEDULE), args.save)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new months of the lake, or of a folder of monthly Parquet files, into the typed raw tables."""
    loader = RawLoader(spark, args.output)
    counts = (
        loader.load(Lake(spark, args.lake))
        if args.lake
        else loader.load_parquet(args.parquet)
    )
    for table, rows in counts.items():
        print(f"{table}: {rows:,} rows")


def seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the zone and payment lists from CSV files."""
    load_seeds(spark, args.seeds, args.output)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the models of a target."""
    warehouse = _build_warehouse(spark, args)
    warehouse.build(
        args.full_refresh,
        args.per_service,
        datetime.now() if args.ignore_future else None,
        args.select,
    )
    _show(warehouse.inventory())


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild some pickup months of one service in the fact, to take in late rows."""
    _build_warehouse(spark, args).backfill(
        {(SERVICES_BY_NAME[args.service].label, month) for month in args.months}
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the pickup months of the fact that the newer monthly files touch."""
    warehouse = _build_warehouse(spark, args)
    warehouse.backfill(
        get_affected_months(warehouse.sources.files_after(args.files_after))
    )


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the stored trips and the report the names of the zone list as it is now."""
    print(f"{_build_warehouse(spark, args).relabel().count():,} trips changed")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the small files that incremental loads leave in the fact."""
    _, before, after = _build_warehouse(spark, args).compact(args.file_mb << 20)
    print(f"{before:,} files before, {after:,} after")


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files of the fact that were superseded long enough ago to be deleted."""
    print(
        *expire_files(
            _build_warehouse(spark, args).fact, timedelta(days=args.retention_days)
        ).due,
        sep="\n",
    )


def update(spark: SparkSession, args: argparse.Namespace) -> bool:
    """The recurring run: judge freshness, bring all models up to date, test them and store a report."""
    now = args.at or datetime.now()
    loading = {
        "per_service": args.per_service,
        "now": now if args.ignore_future else None,
    }
    report, problems = run_scheduled_update(
        spark, _build_warehouse(spark, args).target, now, **loading
    )
    _show(report.orderBy("stage", "name"))
    return not problems


def test(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the data tests on a built target, or on what a build would give."""
    warehouse = _build_warehouse(spark, args)
    if args.preview:
        warehouse.preview()
    results, passed = warehouse.test(args.select)
    _show(results.orderBy("status", "model_name", "test_name"))
    return passed


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the models of a built target; show the first rows, or save them all."""
    _build_warehouse(spark, args).register_views()
    _show_or_save(spark.sql(args.statement), args.save)


def fresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the age of each raw table's newest pickup."""
    ages = check_freshness(
        Sources(spark, args.sources), [args.at or datetime.now()]
    ).collect()
    for age in ages:
        print(f"{age.source_name}: {age.status}, newest pickup {age.newest_pickup}")
    return all(age.status != "error" for age in ages)


def revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write monthly revenue per zone id straight from raw Parquet."""
    run_revenue_job(spark, args.green, args.yellow, args.output, dict(args.storage))


def run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Convert, load, build and test in one go."""
    schedule = args.expect or SCHEDULE
    outcome = run_pipeline(
        spark, args.inbox, args.lookups, args.output, schedule, quoted=args.quoted
    )
    _show_or_save(outcome.deliveries, args.save)
    _show(outcome.tests.results.where("status = 'fail'"))
    return outcome.tests.passed


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace months that were delivered again in everything that run has built, and list the changed trips."""
    inbox = Inbox(spark, args.inbox, args.quoted)
    _show_or_save(
        apply_corrections(
            spark, inbox, args.lookups, args.output, args.expect or SCHEDULE
        ),
        args.save,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the landing folders."""
    landing = Landing(spark, args.landing, args.files_per_batch, args.interval)
    for started in _STREAMS[args.job](
        landing, Sources(spark, args.lookups or args.landing), args.output
    ):
        started.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on raw tables or on warehouse:FOLDER; show its first rows, or save them all."""
    _show_or_save(discover_queries()[args.name](spark, args.sources), args.save)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for name in locations:
            options.add_argument(f"--{name}", required=True, metavar="LOCATION")
        return options

    origin = command(load, "output").add_mutually_exclusive_group(required=True)
    origin.add_argument("--lake", metavar="LOCATION", help="as written by convert")
    origin.add_argument(
        "--parquet",
        metavar="LOCATION",
        help="holds SERVICE_tripdata_YYYY-MM.parquet at any depth",
    )
    command(seed, "seeds", "output")
    from_an_inbox = [command(convert, "inbox", "lake")]
    from_an_inbox += [
        command(action, "inbox", "lookups", "output") for action in (run, correct)
    ]
    for options in from_an_inbox:
        options.add_argument(
            "--expect",
            type=_expected,
            action="extend",
            help="wanted files, as green:2019-01:2020-12",
        )
        options.add_argument(
            "--quoted", action="store_true", help="fields may stand in double quotes"
        )

    on_a_target = (
        build,
        update,
        backfill,
        refresh,
        relabel,
        compact,
        expired,
        test,
        sql,
    )
    targeted = {
        action: command(action, "sources", "warehouse") for action in on_a_target
    }
    for options in targeted.values():
        options.add_argument(
            "--lookups", metavar="LOCATION", help="if not kept with the sources"
        )
        options.add_argument("--target", default=PRODUCTION)
        options.add_argument(
            "--pickups", nargs=2, type=date.fromisoformat, metavar=("FROM", "BEFORE")
        )
        options.add_argument(
            "--namespace",
            help="register the stored models under this name in the catalog",
        )
        options.add_argument(
            "--whole-amounts",
            action="store_true",
            help="round amounts and distances to integers",
        )
    for options in (targeted[build], targeted[test]):
        options.add_argument(
            "--select",
            nargs="+",
            choices=MODELS,
            default=tuple(MODELS),
            metavar="MODEL",
        )
    targeted[build].add_argument(
        "--full-refresh", action="store_true", help="rebuild the fact from scratch"
    )
    for options in (targeted[build], targeted[update]):
        options.add_argument(
            "--per-service",
            action="store_true",
            help="load each service from its own mark",
        )
        options.add_argument(
            "--ignore-future",
            action="store_true",
            help="future pickups do not move the mark",
        )
    targeted[compact].add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="size of a joined file",
    )
    targeted[expired].add_argument("--retention-days", type=float, default=30)
    targeted[backfill].add_argument(
        "--service", required=True, choices=SERVICES_BY_NAME
    )
    targeted[backfill].add_argument(
        "--months", required=True, nargs="+", type=_month, metavar="YYYY-MM"
    )
    targeted[refresh].add_argument(
        "--files-after", required=True, type=_month, metavar="YYYY-MM"
    )
    targeted[test].add_argument(
        "--preview",
        action="store_true",
        help="test the sources as they are now, unpublished",
    )
    targeted[sql].add_argument("statement")

    for options in (command(fresh, "sources"), targeted[update]):
        options.add_argument(
            "--at", type=datetime.fromisoformat, help="wall-clock time; default now"
        )
    options = command(revenue, "green", "yellow", "output")
    options.add_argument(
        "--storage",
        action="append",
        default=[],
        type=_setting,
        metavar="HADOOP_KEY=VALUE",
    )

    options = command(stream, "landing", "output")
    options.add_argument("job", choices=_STREAMS)
    options.add_argument(
        "--lookups", metavar="LOCATION", help="if not kept in the landing folder"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )

    options = command(query, "sources")
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for saving in (options, targeted[sql], *from_an_inbox):
        saving.add_argument(
            "--save",
            metavar="LOCATION",
            help="a new folder for the whole result, as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    spark = build_session(f"cabstand {args.action.__name__}")
    with freeing_scratch(spark):
        passed = args.action(spark, args)
    return 1 if passed is False else 0


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    pickups = tuple(args.pickups) if args.pickups else None
    settings = {
        "lookups": args.lookups,
        "whole_amounts": args.whole_amounts,
        "namespace": args.namespace,
    }
    return Warehouse(
        spark,
        Target.named(args.target, args.sources, args.warehouse, pickups, **settings),
    )


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_or_save(rows: DataFrame, location: str | None) -> None:
    if location:
        rows.write.parquet(location)
    else:
        _show(rows)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _expected(text: str) -> list[Expected]:
    service, first, last = text.split(":")
    if service not in SERVICES_BY_NAME:
        raise ValueError(service)
    return [
        Expected(service, month) for month in month_range(_month(first), _month(last))
    ]


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
