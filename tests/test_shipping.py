import zipfile
from pathlib import Path

from pyspark import SparkFiles

from cabstand.shipping import ship_package


def test_ships_full_package_to_executors_once(spark):
    for _ in range(2):
        ship_package(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("*.zip")
    assert {"cabstand/__init__.py", "cabstand/ingest/records.py"} <= set(
        zipfile.ZipFile(archive).namelist()
    )
