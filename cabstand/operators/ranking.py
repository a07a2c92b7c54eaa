"""Top-N rows per group, running totals and exact order statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group by the ``order_by`` SQL expressions, numbered from 1 in ``rank_col``.

    Null keys are treated as equal. Spark applies a small limit both before and after the shuffle, so even a heavily
    skewed group shuffles only ``n`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS {rank_col}").where(f"{rank_col} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first full row of each group, ordered as in :func:`top_n_per_group`."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total (``NAME``) and a group total (``NAME_total``) for each measure.

    A plain window would sort an entire group in one task. Instead, ``block`` splits each group into ranges that are
    summed in parallel, and only one subtotal per block goes through the group-wide window. ``block`` must be
    monotonically non-decreasing in ``order_by``.
    """
    # A struct key makes the join null-safe and lets the window and the join below share one shuffle.
    blocks_df = df.withColumn("_block", F.struct(*keys, block.alias("_number")))
    group_window = Window.partitionBy(*(f"_block.{name}" for name in keys))
    preceding_window = group_window.orderBy("_block._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = blocks_df.groupBy("_block").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = subtotals_df.select(
        "_block",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks_df.withColumns(
            {name: F.sum(measure).over(window) for name, measure in measures.items()}
        )
        .join(offsets_df, "_block")
        .withColumns(
            {name: F.col(name) + F.col(f"_before_{name}") for name in measures}
        )
        .drop("_block", *(f"_before_{name}" for name in measures))
    )


def add_cumulative_ranks(
    hist_df: DataFrame, keys: Sequence[str], column: str, block: Column | None = None
) -> DataFrame:
    """Add each value's highest 1-based rank in ascending order (``place``) and the group's total count (``n``).

    ``hist_df`` is a histogram with a ``count`` per group and value, so a task sorts only a group's distinct values.
    For high-cardinality columns, pass a ``block`` as in :func:`add_running_totals`.
    """
    if block is not None:
        ranked_df = add_running_totals(
            hist_df, keys, column, block, {"place": F.col("count")}
        )
        return ranked_df.withColumnRenamed("place_total", "n")
    group_window = Window.partitionBy(*keys)
    return hist_df.withColumns(
        {
            "place": F.sum("count").over(group_window.orderBy(column)),
            "n": F.sum("count").over(group_window),
        }
    )


def value_at_rank(column: str, rank: Column) -> Column:
    """Aggregate the output of :func:`add_cumulative_ranks` to the value at ``rank``, which may depend on ``n``."""
    return F.min(F.when(F.col("place") >= rank, F.col(column)))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null count ``n`` and named percentiles, using the nearest rank ``ceil(p * n / 100)``.

    Intended for low-cardinality values such as fares and minutes. No interpolation or approximation is used.
    """
    hist_df = df.where(F.isnotnull(column)).groupBy(*keys, column).count()
    aggs = (
        value_at_rank(column, F.expr(f"({p} * n + 99) DIV 100")).alias(name)
        for name, p in percentiles.items()
    )
    return (
        add_cumulative_ranks(hist_df, keys, column)
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), *aggs)
    )


def explode_range(
    df: DataFrame, start: str, end: str, output_col: str, chunk: int = 100_000
) -> DataFrame:
    """Return one row per integer in ``[start, end]``, in ``output_col``. Long ranges are split across tasks."""
    chunks_df = df.where(f"{start} <= {end}").withColumn(
        "_start", F.explode(F.sequence(start, end, F.lit(chunk)))
    )
    # An explicit partition count stops AQE from coalescing these few rows back into one task.
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (chunk - 1), F.col(end))
    )
    return repartitioned_df.withColumn(output_col, F.explode(chunk_values)).drop(
        "_start"
    )
