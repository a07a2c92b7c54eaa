"""Scheduled warehouse run: check source freshness, update the models, run data tests and write a run report."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.conform import conform_to_schema
from cabstand.operators.joins import union_all
from cabstand.plans.warehouse import MODELS, BuildError, Target, Warehouse
from cabstand.quality.freshness import check_freshness
from cabstand.sources.tables import create_local_df, replace_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = {
    "stage": "string",
    "name": "string",
    "status": "string",
    "newest_pickup": "timestamp_ntz",
    "row_count": "bigint",
    "violations": "bigint",
}


class RunResult(NamedTuple):
    report: DataFrame
    """One row per source ('freshness'), model ('model') and data test ('test')."""
    problems: list[str]
    """The names of stale sources, failed or skipped models, and tests that did not pass."""


def run_scheduled_update(
    spark: SparkSession, target: Target, checked_at: datetime, **build_options
) -> RunResult:
    """Update a target from its sources and write the report under ``run_reports``, named after ``checked_at``.

    The fact table is loaded incrementally; ``build_options`` are passed to :meth:`Warehouse.build`. A stale source,
    failed model or failed test does not block independent steps. Rerunning produces the same report.
    """
    warehouse, unbuilt = Warehouse(spark, target), {}
    freshness_df = check_freshness(warehouse.all_sources, [checked_at])
    try:
        warehouse.build(**build_options)
    except BuildError as error:
        unbuilt = {
            **dict.fromkeys(error.failed, "failed"),
            **dict.fromkeys(error.skipped, "skipped"),
        }
    inventory_df = warehouse.inventory([name for name in MODELS if name not in unbuilt])
    test_name_expr = "concat_ws('.', model_name, test_name, column_name) AS name"
    stage_dfs = (
        freshness_df.selectExpr(
            "'freshness' AS stage", "source_name AS name", "status", "newest_pickup"
        ),
        inventory_df.selectExpr(
            "'model' AS stage", "model_name AS name", "'built' AS status", "row_count"
        ),
        create_local_df(
            spark,
            [("model", *model) for model in unbuilt.items()],
            dict([*REPORT_COLUMNS.items()][:3]),
        ),
        warehouse.test().results.selectExpr(
            "'test' AS stage", test_name_expr, "status", "violations"
        ),
    )
    combined_df = union_all(
        conform_to_schema(stage_df, REPORT_COLUMNS) for stage_df in stage_dfs
    )
    report_df = replace_table(
        combined_df, f"{target.output}/run_reports/{checked_at:%Y-%m-%dT%H-%M-%S}"
    )
    problems = sorted(
        row.name
        for row in report_df.where("status NOT IN ('pass', 'warn', 'built')").collect()
    )
    if problems:
        log.warning("the run found problems with %s", ", ".join(problems))
    return RunResult(report_df, problems)
