"""Distribution of the library to executors, so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from labledger.storage.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "labledger-sources.zip"

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's sources to current and future executors, once per application.

    Skipped if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    with _lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        folder = get_application_folder(spark)
        folder.add_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path_of(_ARCHIVE_NAME))
        _shipped_app_ids.add(spark.sparkContext.applicationId)
