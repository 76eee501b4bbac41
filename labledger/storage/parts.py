"""Merge-on-read for stored tables written in multiple parts.

A table without keys is the union of its parts. In a keyed table, rows in a later part supersede
all earlier rows with the same key, so an upsert only has to write the changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from labledger.operators.columns import union_by_name
from labledger.operators.joins import semi_join, join_lookup
from labledger.operators.sieve import split_by_bloom_filter
from labledger.operators.sizing import fits_broadcast
from labledger.storage.folders import HadoopFolder
from labledger.storage.formats import read_options
from labledger.storage.scratch import materialize

# True for a tombstone, which only deletes earlier rows with its key; null for all other rows.
TOMBSTONE_COLUMN = "_retracted"
_PART_COLUMN = "_part"


@dataclass(frozen=True)
class MultipartTable:
    """Table metadata: schema, format, keys and each part folder's size in bytes, oldest first."""

    schema: dict
    fmt: str = "parquet"
    keys: Sequence[str] = ()
    parts: dict[str, int] = field(default_factory=dict)

    def rows(self, root: HadoopFolder) -> DataFrame:
        return self._without_retractions(self._without_hidden(self._all_versions(root)))

    def rows_matching(
        self, root: HadoopFolder, batch: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return the rows matching ``batch`` on a subset of the keys, projected to its columns.

        The semi join runs first, so versions are resolved only for the matching rows rather
        than for the whole table.
        """
        metadata_columns = [TOMBSTONE_COLUMN, _PART_COLUMN] if self.keys else []
        versions = self._all_versions(root).select(*batch.columns, *metadata_columns)
        matching = materialize(semi_join(versions, batch, on), "stored-rows")
        return self._without_retractions(self._without_hidden(matching))

    def latest_versions(self, root: HadoopFolder) -> DataFrame:
        """Return the rows and tombstones not superseded by a later part, for compaction.

        Rows in the oldest part whose key appears in no later part pass through without a shuffle.
        """
        versions = self._all_versions(root)
        if not self.keys or fits_broadcast(versions):
            return self._without_hidden(versions)
        base = versions.filter(col(_PART_COLUMN) == 0)
        deltas = versions.filter(col(_PART_COLUMN) > 0)
        key_hash = xxhash64(*self.keys)
        candidates, unchanged = split_by_bloom_filter(
            base, key_hash, deltas.select(key_hash.alias("key"))
        )
        return union_by_name(
            [
                unchanged.drop(_PART_COLUMN),
                self._without_hidden(union_by_name([candidates, deltas])),
            ]
        )

    def _all_versions(self, root: HadoopFolder) -> DataFrame:
        reader = root.spark.read.format(self.fmt).options(**read_options(self.fmt))
        reader = reader.schema(StructType.fromJson(self.schema))
        paths = [root.path_of(part) for part in self.parts]
        if not self.keys:
            return reader.load(paths)
        return union_by_name(
            reader.load(path).withColumn(_PART_COLUMN, lit(n))
            for n, path in enumerate(paths)
        )

    def _without_hidden(self, versions: DataFrame) -> DataFrame:
        if not self.keys:
            return versions
        if len(self.parts) > 1:
            deltas = versions.filter(col(_PART_COLUMN) > 0)
            latest_parts = deltas.groupBy(*self.keys).agg(
                F.max(_PART_COLUMN).alias("_newest")
            )
            versions = join_lookup(versions, latest_parts, self.keys)
            versions = versions.filter(
                col(_PART_COLUMN) == coalesce("_newest", _PART_COLUMN)
            )
        return versions.drop(_PART_COLUMN, "_newest")

    def _without_retractions(self, versions: DataFrame) -> DataFrame:
        return (
            versions.filter(isnull(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if self.keys
            else versions
        )
