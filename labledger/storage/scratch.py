"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of loops, lets later readers skip
columns, and tells the optimizer its true size. Each application keeps its working tables in
a folder of its own, which goes away when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from labledger.storage.folders import HadoopFolder, OwnedFolder

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_current_scratch_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "working_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch folder."""
    return _get_scratch_folder(spark).path_of(f"{label}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, label: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a scan of that table.

    The scan belongs to ``read_session``, which defaults to the session of ``df``.
    """
    read_session = read_session or df.sparkSession
    path = new_scratch_path(read_session, label)
    df.write.parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


class ScratchTable:
    """Eagerly materializes ``df`` as ``rows``, in storage that a loop can free each iteration."""

    def __init__(self, df: DataFrame, label: str) -> None:
        self._folder = OwnedFolder(_get_scratch_folder(df.sparkSession), label)
        df.write.parquet(self._folder.path_of("rows"))
        self.rows = df.sparkSession.read.schema(df.schema).parquet(
            self._folder.path_of("rows")
        )

    def release(self) -> None:
        self._folder.remove()

    def replaced_by(self, df: DataFrame, label: str) -> ScratchTable:
        """Materialize ``df``, which may read from this table, and then release this table."""
        new_table = ScratchTable(df, label)
        self.release()
        return new_table


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch tables on exit, so long-running jobs don't leak storage."""
    folder = OwnedFolder(_get_scratch_folder(spark), "short-lived")
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        folder.remove()


def get_application_folder(spark: SparkSession) -> OwnedFolder:
    """Return this application's folder under the scratch root, creating it on first use."""
    scratch_root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = OwnedFolder(
            HadoopFolder(spark, scratch_root), "labledger"
        )
        _application_folders[key].remove_at_exit()
    return _application_folders[key]


def _get_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return _current_scratch_folder.get() or get_application_folder(spark)
