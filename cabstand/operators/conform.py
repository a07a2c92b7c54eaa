"""Conform a DataFrame to a declared schema: strict validation for outputs, lenient casting for inputs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import integer_from_double, integer_from_text
from cabstand.functions.times import time_from_nanos, time_from_text
from cabstand.schemas import Columns, quoted

_CONVERSIONS = {
    ("bigint", "timestamp_ntz"): time_from_nanos,
    ("string", "timestamp_ntz"): time_from_text,
    ("double", "bigint"): integer_from_double,
    ("float", "bigint"): integer_from_double,
    ("string", "bigint"): integer_from_text,
}


class SchemaDifference(NamedTuple):
    column_name: str
    problem: str
    """'missing', 'unexpected' or 'wrong_type'."""


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""

    def __init__(self, differences: list[SchemaDifference]):
        super().__init__(
            "; ".join(f"{name}: {problem}" for name, problem in differences)
        )
        self.differences = differences


def diff_schema(df: DataFrame, schema: Columns) -> list[SchemaDifference]:
    """Return the column name and type differences from ``schema``, ignoring column order and nullability."""
    differences = [
        SchemaDifference(name, "missing") for name in schema if name not in df.columns
    ]
    remaining = dict(schema)
    for name, dtype in df.dtypes:
        if name not in remaining:
            differences.append(SchemaDifference(name, "unexpected"))
        elif remaining.pop(name) != dtype:
            differences.append(SchemaDifference(name, "wrong_type"))
    return differences


def enforce_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Return ``df`` with its columns in schema order. Raises on a name or type mismatch before any data is read."""
    differences = diff_schema(df, schema)
    if differences:
        raise SchemaMismatchError(differences)
    return df if df.columns == list(schema) else df.select(*map(quoted, schema))


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the columns in ``schema``, matching names case-insensitively and casting to the declared types.

    Missing columns and values that cannot be cast become null. Extra columns are dropped. All rows are preserved.
    """
    source_columns = {name.lower(): (quoted(name), dtype) for name, dtype in df.dtypes}

    def cast_column(name: str, target_type: str) -> Column:
        if name.lower() not in source_columns:
            return F.lit(None).cast(target_type)
        source_col, source_type = source_columns[name.lower()]
        if source_type == target_type:
            return F.col(source_col)
        if (source_type, target_type) in _CONVERSIONS:
            return _CONVERSIONS[source_type, target_type](source_col)
        return F.col(source_col).cast("string").try_cast(target_type)

    casts = {
        name: cast_column(name, dtype)
        for name, dtype in schema.items()
        if (name, dtype) not in df.dtypes
    }
    return df.withColumns(casts).selectExpr(*map(quoted, schema))
