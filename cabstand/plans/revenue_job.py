"""Standalone job that builds the revenue report directly from raw Parquet, without the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.revenue import raw_monthly_revenue
from cabstand.sources.lake import read_lake_trips
from cabstand.sources.tables import replace_table


def run_revenue_job(
    spark: SparkSession,
    green_input: str,
    yellow_input: str,
    output: str,
    storage: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite ``output`` with monthly revenue per pickup zone id and service, and return the result.

    The inputs may store times as timestamps, strings or epoch nanoseconds. ``storage`` holds Hadoop settings such as
    ``fs.s3a.endpoint``; they apply only to this job's reads and write.
    """
    for input_path in (green_input, yellow_input):
        if _contains_path(output, input_path) or _contains_path(input_path, output):
            raise ValueError(f"the output {output} overlaps the input {input_path}")
    report_df = raw_monthly_revenue(
        read_lake_trips(spark, green_input, yellow_input, storage)
    )
    return replace_table(report_df, output, storage=storage)


def _contains_path(folder: str, path: str) -> bool:
    parent, child = (
        f"{parts.netloc}{parts.path.rstrip('/')}/"
        for parts in map(urlsplit, (folder, path))
    )
    return child.startswith(parent)
