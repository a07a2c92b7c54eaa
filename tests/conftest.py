from __future__ import annotations

import itertools
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from cabstand.session import build_session
from cabstand.sources.raw import Sources
from tests.made_up import add_edge_case_rows, write_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cabstand tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder with the smallest shared dataset plus synthetic edge-case rows."""
    return add_edge_case_rows(
        get_data_folder("sf0.001"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture
def sources_of(spark: SparkSession, tmp_path) -> Callable[..., Sources]:
    """Return a factory that builds ``Sources`` from lists of raw rows."""
    counter = itertools.count()

    def make_sources(yellow=(), green=(), **other_tables) -> Sources:
        folder = tmp_path / f"sources-{next(counter)}"
        return Sources(
            spark,
            write_tables(
                folder, yellow_tripdata=yellow, green_tripdata=green, **other_tables
            ),
        )

    return make_sources
