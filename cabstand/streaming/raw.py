"""Exactly-once ingestion of landing zone files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.numbers import amount_sum_or_zero, wide_amount
from cabstand.operators.joins import union_all
from cabstand.schemas import SERVICES
from cabstand.sources.files import CommitLog
from cabstand.sources.raw import Sources
from cabstand.streaming.landing import Landing


def start_raw_load(landing: Landing, output: str) -> list[StreamingQuery]:
    """Append every new row unchanged to its service's raw table under ``output``, with one query per service.

    Runs are numbered from 1, and ``loaded_in_run`` records which run appended each row. Spark's file source and file
    sink track progress across restarts. ``output`` is a valid source location for the batch jobs.
    """
    run_id = CommitLog(landing.spark, f"{output}/_runs").append(
        {"landing": landing.folder}
    )
    queries = []
    for service in SERVICES:
        path = f"{output}/{service.table}.parquet"
        trips = landing.trips(service).withColumn("loaded_in_run", F.lit(run_id))
        queries.append(
            landing.start(
                trips.writeStream.format("parquet").option("path", path), path
            )
        )
    return queries


def loaded_files(spark: SparkSession, output: str) -> DataFrame:
    """Return row counts and revenue for the raw tables under ``output``, by service, file month and load run."""
    columns = {"file_month": "date", "loaded_in_run": "int", "total_amount": "double"}
    trips = union_all(
        Sources(spark, output)
        .table(service.table, columns)
        .withColumn("service_type", F.lit(service.label))
        for service in SERVICES
    )
    return trips.groupBy("service_type", "file_month", "loaded_in_run").agg(
        F.count("*").alias("row_count"),
        amount_sum_or_zero(wide_amount("total_amount")).alias("revenue"),
    )
