"""Load seeds: manually maintained lookup tables stored as version-controlled CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cabstand.schemas import LOOKUP_COLUMNS, Columns, to_ddl
from cabstand.sources.tables import refresh_table


def read_seed(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a seed CSV with a header row, preserving labels verbatim. Fails on a header mismatch or malformed row.

    Only an unquoted empty field is null: ``""`` is an empty string, and 'NULL' and 'n/a' are ordinary strings.
    """
    return spark.read.csv(
        path,
        schema=to_ddl(columns),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # With the default nullValue (an empty string), Spark would also read quoted empty fields as null.
        nullValue=uuid.uuid4().hex,
    )


def load_seeds(
    spark: SparkSession, seed_folder: str, output_path: str
) -> dict[str, DataFrame]:
    """Load each lookup's ``NAME.csv`` into ``NAME.parquet`` under ``output_path``, overwriting any existing table.

    If a seed cannot be read, its existing table is left unchanged.
    """
    return {
        name: refresh_table(
            read_seed(spark, f"{seed_folder}/{name}.csv", columns),
            f"{output_path}/{name}.parquet",
        )
        for name, columns in LOOKUP_COLUMNS.items()
    }
