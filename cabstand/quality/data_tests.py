"""Declarative data tests. Each test returns its violations and passes if there are none."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.fingerprints import FingerprintSet
from cabstand.session import JOB_ERRORS, run_concurrently
from cabstand.sources.tables import create_local_df, replace_table

log = logging.getLogger(__name__)

_RESULT_COLUMNS = {
    "model_name": "string",
    "test_name": "string",
    "column_name": "string",
    "violations": "bigint",
    "status": "string",
}

Tables = Callable[[str], DataFrame]
"""Resolves a table name to a DataFrame."""


@dataclass(frozen=True)
class DataTest:
    """A constraint on one column of a model, or on a comma-separated list of columns."""

    model: str
    column: str
    name: ClassVar[str]

    def violations(self, tables: Tables) -> DataFrame:
        raise NotImplementedError


class RowTest(DataTest):
    """A row-level constraint. All row tests on the same model share a single scan."""

    def prepared(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return the input rows with any helper columns that :meth:`broken` needs."""
        return df

    def broken(self) -> Column:
        raise NotImplementedError

    def count(self) -> Column:
        """Return an aggregate expression that counts the violations in the prepared rows."""
        return F.count_if(self.broken())

    def violations(self, tables: Tables) -> DataFrame:
        df = tables(self.model)
        return self.prepared(df, tables).where(self.broken()).select(*df.columns)


class NotNull(RowTest):
    """Reports each row in which the column is null."""

    name = "not_null"

    def broken(self) -> Column:
        return F.isnull(self.column)


class Unique(DataTest):
    """Reports each non-null value that occurs more than once."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        key = [self.column]
        values = tables(self.model).select(*key).where(F.isnotnull(self.column))
        return repeated(FingerprintSet.repeated_in(values, key).pick(values, key), key)


class UniqueCombination(DataTest):
    """Reports each combination of column values that occurs more than once, treating nulls as equal."""

    name = "unique_combination"

    def violations(self, tables: Tables) -> DataFrame:
        return repeated(tables(self.model), self.column.split(","))


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Reports each distinct non-null value that is not in ``values``."""

    values: tuple
    name = "accepted_values"

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def count(self) -> Column:
        return F.count_distinct(F.when(self.broken(), F.col(self.column)))

    def violations(self, tables: Tables) -> DataFrame:
        return super().violations(tables).select(self.column).distinct()


@dataclass(frozen=True)
class Relationships(RowTest):
    """Checks referential integrity: reports each row whose non-null foreign key is missing from the parent table."""

    parent: str
    parent_column: str
    name = "relationships"

    def prepared(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys = (
            tables(self.parent)
            .select(F.col(self.parent_column).alias(self._match))
            .distinct()
        )
        return df.join(parent_keys, F.col(self.column) == F.col(self._match), "left")

    def broken(self) -> Column:
        return F.isnotnull(self.column) & F.isnull(self._match)

    @property
    def _match(self) -> str:
        return f"_{self.column}_in_{self.parent}_{self.parent_column}"


def repeated(df: DataFrame, columns: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return the duplicate keys over ``columns``, with their ``row_count`` and any additional aggregates."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .where("row_count > 1")
    )


class SuiteResult(NamedTuple):
    results: DataFrame
    """One row per test, with its ``violations`` and a ``status``: 'pass', 'fail', or 'error' if it could not run."""
    passed: bool


def run_data_tests(
    spark: SparkSession, tests: Sequence[DataTest], tables: Tables, output: str
) -> SuiteResult:
    """Run all tests concurrently, continuing past failures and errors, and write the results to ``output``."""
    tests_by_scan = defaultdict(list)
    for test in tests:
        tests_by_scan[test.model if isinstance(test, RowTest) else test].append(test)
    groups = list(tests_by_scan.values())
    counts = run_concurrently(
        spark, partial(_count_violations, tables=cache(tables)), groups
    )
    results = [
        (
            test.model,
            test.name,
            test.column,
            violations,
            {None: "error", 0: "pass"}.get(violations, "fail"),
        )
        for test, violations in zip(
            chain.from_iterable(groups), chain.from_iterable(counts)
        )
    ]
    results_df = replace_table(
        create_local_df(spark, results, _RESULT_COLUMNS).coalesce(1), output
    )
    return SuiteResult(results_df, all(status == "pass" for *_, status in results))


def _count_violations(
    group: Sequence[DataTest], tables: Tables
) -> Sequence[int | None]:
    """Count the violations of a single test, or of all row tests on one model. On error, every count is ``None``."""
    first_test = group[0]
    try:
        if isinstance(first_test, RowTest):
            prepared_df = reduce(
                lambda df, test: test.prepared(df, tables),
                group,
                tables(first_test.model),
            )
            return prepared_df.agg(*(test.count() for test in group)).first()
        return [first_test.violations(tables).count()]
    except (*JOB_ERRORS, OSError) as error:
        log.error("could not test %s: %s", first_test.model, error)
        return [None] * len(group)
