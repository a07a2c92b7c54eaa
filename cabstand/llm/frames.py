"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.session import session_setting
from cabstand.sources.tables import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def hidden(df: DataFrame) -> list[Column]:
    """Alias every column by position so it can pass through an operator without name collisions."""
    return [
        F.col(f"`{name.replace('`', '``')}`").alias(f"_{index}")
        for index, name in enumerate(df.columns)
    ]


def restore_columns(df: DataFrame, **overrides: Column) -> list[Column]:
    """Restore the original names of the :func:`hidden` columns of ``df``. ``overrides`` replace or add columns."""
    columns = [
        overrides.pop(name.lower(), F.col(f"_{index}")).alias(name)
        for index, name in enumerate(df.columns)
    ]
    return columns + [column.alias(name) for name, column in overrides.items()]


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a non-null sort key that orders null ids last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(_MAX_ID))


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of the text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes Spark delete a write's shuffle files as soon as the write finishes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, so only one step's shuffle files are on disk at a time."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_with_ids(df: DataFrame, id_column: str, label: str) -> DataFrame:
    """Add a unique row id and materialize with :func:`store`, so ids stay stable across downstream task retries."""
    return store(df.withColumn(id_column, F.monotonically_increasing_id()), label)


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with an aggregate grouped by the join key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a shuffle, which an
    aggregate prevents. Materializing the aggregate first avoids this, and also tells Spark whether it is small enough
    to broadcast.
    """
    return df.join(store(summary_df, "summary"), on, how)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Catalyst inlines a plain projection into the filters and lambdas that use it, where it would be re-evaluated for
    every array element. Wrapping the expressions in a generator prevents this.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
