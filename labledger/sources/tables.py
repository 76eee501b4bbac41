"""Catalog of the input tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from labledger.storage.folders import HadoopFolder


@dataclass(frozen=True)
class TableCatalog:
    """Lazily loads input tables, each stored as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def dump(self) -> DataFrame:
        """The order export: one row per ordered test, with no primary key."""
        return self.read("order_dump")

    @cached_property
    def creators(self) -> DataFrame:
        """The territory lookup by order-entry account."""
        return self.read("creator_lookup")

    @cached_property
    def physicians(self) -> DataFrame:
        """The fallback territory lookup by physician."""
        return self.read("physician_lookup")

    @cached_property
    def cancelled(self) -> DataFrame | None:
        """The patients whose open orders were cancelled, or ``None`` if the table is missing."""
        table_exists = HadoopFolder(self.spark, self.folder).has(
            "cancelled_patients.parquet"
        )
        return self.read("cancelled_patients") if table_exists else None

    @cached_property
    def updates(self) -> DataFrame:
        """The change feed: a full order row for each change made after the dump."""
        return self.read("order_updates")

    @cached_property
    def dump_files(self) -> DataFrame:
        """CSV order exports from branch laboratories, one file's text per row."""
        return self.read("dump_files")

    @cached_property
    def lookup_files(self) -> DataFrame:
        """CSV territory sheets, one file's text per row."""
        return self.read("lookup_files")
