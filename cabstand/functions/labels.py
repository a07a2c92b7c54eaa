"""Identifiers and labels derived from other columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null key column. Trip IDs in existing warehouses depend on this exact value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*names: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and concatenated with '-'. Never null."""
    parts = ", ".join(
        f"coalesce(CAST({name} AS STRING), '{NULL_KEY_PART}')" for name in names
    )
    return F.expr(f"md5(concat_ws('-', {parts}))")


def code_label(name: str, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or to null if the code is unmapped."""
    return F.coalesce(
        *(F.when(F.col(name) == code, label) for code, label in labels.items())
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the names of the SQL conditions that evaluate to true, in input order. Null is treated as false."""
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', '')" for name, condition in conditions.items()
    )
    return F.expr(f"array_remove(array({name_exprs}), '')")
