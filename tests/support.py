"""Test helpers for locating shared test data and comparing results with DuckDB reference queries."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_data_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each ``NAME.parquet`` in the folder registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, folder))


def assert_equal_frames(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans, original_write = [], ClassicDataFrame.write

    def explain_and_write(df: DataFrame) -> DataFrameWriter:
        plans.append(
            df._sc._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(explain_and_write)):
        yield plans


def extract_shuffles(plan: str) -> list[str]:
    """Return the input columns and partitioning keys of each shuffle in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\n(Input .*\nArguments.*)", plan, re.MULTILINE)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise :class:`SimulatedCrash` just before, or just ``after``, the nth call to a method that returns None."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def run_or_crash(*args, **kwargs) -> None:
        should_crash = next(call_counter) == call
        if after or not should_crash:
            original_method(*args, **kwargs)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(owner, method, run_or_crash):
        yield
