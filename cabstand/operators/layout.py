"""Repartition DataFrames for partitioned writes or to limit task size."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

# Sorting this many full trip rows takes about 300 MB.
ROWS_PER_TASK = 500_000


def cluster_by(
    rows: DataFrame, *columns: str, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Rebalance rows by ``columns`` and the ``derived`` expressions.

    When the write is partitioned by the same keys, a small group produces one file and AQE splits a large group.
    """
    derived_keys = {f"_cluster_{name}": expr for name, expr in (derived or {}).items()}
    return (
        rows.withColumns(derived_keys)
        .hint("rebalance", *columns, *derived_keys)
        .drop(*derived_keys)
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and limits each task to about ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def repartition_by_row_count(
    rows: DataFrame, row_count: int | None, *columns: str
) -> DataFrame:
    """Repartition by ``columns``, sizing partitions from the approximate ``row_count``. If None, Spark sizes them.

    Spark sizes partitions by compressed bytes, which greatly underestimates the memory that narrow rows need.
    """
    if row_count is None:
        return rows.repartition(*columns)
    return rows.repartition(
        estimate_num_partitions(rows.sparkSession, row_count), *columns
    )
