"""Distribute this package so that Python workers can import it even if it is not installed on the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from cabstand.sources.files import Folder, get_application_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "cabstand-tasks.zip"

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application.

    Call this before defining a task that runs code from the package. It is a no-op if the package was imported from
    an archive, since ``--py-files`` has then already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        folder = Folder(spark, get_application_folder(spark))
        folder.create_file(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.uri.removeprefix('file:')}/{_ARCHIVE}")
        _shipped_app_ids.add(sc.applicationId)
