"""A file-based table store with atomic multi-table commits.

Restartable jobs need transactions and ``MERGE``, which plain files do not support. A job
therefore writes its new files alongside the current ones and then adds one small commit file
that lists the files of every table::

    root/_commits/00000002.json
    root/00000002-<unique>/<table>/part-*.parquet

Readers use the latest commit, so they never see a partial or inconsistent state. A single writer
is assumed: if two run concurrently, the second to commit fails.

A job that overwrites all its tables publishes them as a release. The release folder is renamed
to ``root/current``, so that external tools can find it without reading the commit log.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from labledger.operators.columns import rename_columns
from labledger.storage.folders import HadoopFolder, OwnedFolder
from labledger.storage.formats import write_options
from labledger.storage.parts import TOMBSTONE_COLUMN, MultipartTable
from labledger.storage.places import ARCHIVE_FOLDER, archive_existing
from labledger.storage.scratch import new_scratch_path

# When a table exceeds this many parts, its newest parts are compacted into one.
MAX_PARTS = 12
CURRENT = "current"

_TRANSACTION_FOLDER_PATTERN = re.compile(r"\d{8}-[0-9a-f]{32}")


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    tables: dict[str, MultipartTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Store:
    """The committed tables under ``root``. Use ``draft()`` to modify them in a transaction.

    Files written by this instance are deleted once none of its last ``keep_commits`` commits
    references them. Retain several commits if readers run concurrently with a streaming writer.
    """

    def __init__(self, spark: SparkSession, root: str, keep_commits: int = 1) -> None:
        if keep_commits < 1:
            raise ValueError("at least the newest commit must be kept")
        self.spark = spark
        self.root = HadoopFolder(spark, root)
        self._commits = HadoopFolder(spark, self.root.path_of("_commits"))
        self._own_folders: list[OwnedFolder] = []
        self._recently_used: deque[set[str]] = deque(maxlen=keep_commits)
        commit_numbers = [
            int(name[:-5]) for name in self._commits.names() if name.endswith(".json")
        ]
        self._seen = self._load(max(commit_numbers)) if commit_numbers else _Commit()

    @classmethod
    def at(cls, spark: SparkSession, place: Store | str | None) -> Store:
        """Return ``place`` if it is a store, open it if a path, or use a temp store if ``None``."""
        if isinstance(place, Store):
            return place
        return cls(spark, new_scratch_path(spark, "output") if place is None else place)

    def __contains__(self, name: str) -> bool:
        return name in self._newest().tables

    def tables(self) -> list[str]:
        return list(self._newest().tables)

    def note(self, name: str, default=None):
        """Return a metadata value from the latest commit, such as a batch number."""
        return self._newest().notes.get(name, default)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self._table(name).rows(self.root)

    def read_matching(
        self, name: str, batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read rows matching ``batch`` on ``keys``, in its columns; empty if the table is missing."""
        if name not in self:
            return batch.limit(0)
        return self._table(name).rows_matching(self.root, batch, keys)

    def paths(self, name: str) -> list[str]:
        """Return a table's part folders. A table written in full has one, readable by any tool."""
        return [self.root.path_of(part) for part in self._table(name).parts]

    def superseded(self) -> list[str]:
        """List folders from previous or aborted runs that no table references.

        A store deletes only the folders it created, so these are left to the output folder
        owner's retention policy.
        """
        archive = HadoopFolder(self.spark, self.root.path_of(ARCHIVE_FOLDER))
        return [
            *map(archive.path_of, archive.names()),
            *map(self.root.path_of, self._unused()),
        ]

    def draft(self) -> Transaction:
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        base = self._newest()
        folder = OwnedFolder(self.root, f"{base.number + 1:08d}")
        self._own_folders.append(folder)
        return Transaction(self, base, folder)

    @contextmanager
    def release(self) -> Iterator[Transaction]:
        """Begin a transaction that starts with no tables and publishes to ``root/current/<table>``.

        The previous release and any aborted attempts are archived in ``root/_earlier``.
        """
        with self.draft() as txn:
            for name in self.tables():
                txn.drop(name)
            txn.note(CURRENT, txn.folder_name)
            yield txn
        archive_existing(self.root, [CURRENT, *self._unused()])
        self.root.move(txn.folder_name, CURRENT)

    def _table(self, name: str) -> MultipartTable:
        latest = self._newest()
        if name not in latest.tables:
            raise KeyError(f"{self.root.path} has no table {name!r}")
        table = latest.tables[name]
        release_folder = latest.notes.get(CURRENT)
        # If a run stopped between commit and rename, the release folder keeps its original name.
        if release_folder is None or self.root.has(release_folder):
            return table
        renamed_parts = {
            part.replace(release_folder, CURRENT): size
            for part, size in table.parts.items()
        }
        return replace(table, parts=renamed_parts)

    def _unused(self) -> list[str]:
        latest = self._newest()
        unreferenced = set(
            filter(_TRANSACTION_FOLDER_PATTERN.fullmatch, self.root.names())
        ) - _referenced_folders(latest)
        return sorted(name for name in unreferenced if int(name[:8]) <= latest.number)

    def _newest(self) -> _Commit:
        while self._commits.has(_commit_file_name(self._seen.number + 1)):
            self._seen = self._load(self._seen.number + 1)
        return self._seen

    def _load(self, number: int) -> _Commit:
        manifest = json.loads(self._commits.read_text(_commit_file_name(number)))
        tables = {
            name: MultipartTable(**table) for name, table in manifest["tables"].items()
        }
        return _Commit(number, tables, manifest["notes"])

    def _save(self, commit: _Commit) -> None:
        self._commits.add_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )
        self._seen = commit
        self._recently_used.append(_referenced_folders(commit))
        referenced = set().union(*self._recently_used)
        for folder in [
            folder for folder in self._own_folders if folder.name not in referenced
        ]:
            folder.remove()
            self._own_folders.remove(folder)


class Transaction:
    """Staged changes to a store, at most one per table, invisible to readers until ``commit()``."""

    def __init__(self, store: Store, base: _Commit, folder: OwnedFolder) -> None:
        self.store = store
        self.folder_name = folder.name
        self._folder = folder
        self._next = _Commit(base.number + 1, dict(base.tables), dict(base.notes))

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def replace(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        csv_headers: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite a table with ``df``. ``csv_headers`` renames the headers in CSV output."""
        output_df = (
            rename_columns(df, csv_headers) if csv_headers and fmt == "csv" else df
        )
        parts = self._write(name, output_df, fmt, partition_by)
        self._next.tables[name] = MultipartTable(
            df.schema.jsonValue(), fmt, parts=parts
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        self._add_part(name, df, keys=[])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        retract: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows that have a matching key.

        Stored rows whose key is in ``retract`` are deleted, whether or not ``df`` replaces them.
        """
        df = df.withColumn(TOMBSTONE_COLUMN, lit(None).cast("boolean"))
        if retract is not None:
            tombstones = retract.select(*keys, lit(True).alias(TOMBSTONE_COLUMN))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._add_part(name, df, list(keys))

    def compact(self, name: str) -> None:
        """Rewrite a table as a single part, so that reads need no merge."""
        if len(self._next.tables[name].parts) > 1:
            self._next.tables[name] = self._fold(
                name, self._next.tables[name], spared=0
            )

    def drop(self, name: str) -> None:
        self._next.tables.pop(name, None)

    def note(self, name: str, value) -> None:
        """Store a small JSON-serializable value in the commit metadata."""
        self._next.notes[name] = value

    def commit(self) -> None:
        self.store._save(self._next)

    def _write(
        self, name: str, df: DataFrame, fmt: str, partition_by: Sequence[str] = ()
    ) -> dict[str, int]:
        writer = df.write.format(fmt).options(**write_options(fmt))
        writer.partitionBy(list(partition_by)).save(self._folder.path_of(name))
        return self._written(name)

    def _written(self, name: str) -> dict[str, int]:
        return {f"{self._folder.name}/{name}": self._folder.bytes_in(name)}

    def _add_part(self, name: str, df: DataFrame, keys: list[str]) -> None:
        table = self._next.tables.get(name) or MultipartTable(
            df.schema.jsonValue(), keys=keys
        )
        if list(table.keys) != keys:
            raise ValueError(f"table {name!r} has the keys {table.keys}, not {keys}")
        stored_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if stored_dtypes != dict(df.dtypes):
            raise ValueError(
                f"table {name!r} has the columns {stored_dtypes}, not {dict(df.dtypes)}"
            )
        table = replace(table, parts=table.parts | self._write(name, df, table.fmt))
        if len(table.parts) > MAX_PARTS:
            table = self._fold(
                name, table, _count_parts_to_skip(list(table.parts.values()))
            )
        self._next.tables[name] = table

    def _fold(self, name: str, table: MultipartTable, spared: int) -> MultipartTable:
        """Compact all parts except the oldest ``spared`` into a single part."""
        parts = list(table.parts.items())
        df = replace(table, parts=dict(parts[spared:])).latest_versions(self.store.root)
        if table.keys and not spared:
            df = df.filter(isnull(TOMBSTONE_COLUMN))
        compacted = self._write(f"{name}-folded", df, table.fmt)
        return replace(table, parts=dict(parts[:spared]) | compacted)


def _count_parts_to_skip(sizes: list[int]) -> int:
    """Count the oldest parts that each exceed all later ones combined, leaving 2+ to compact."""
    n_skipped = 0
    while n_skipped < len(sizes) - 2 and sizes[n_skipped] > sum(sizes[n_skipped + 1 :]):
        n_skipped += 1
    return n_skipped


def _commit_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _referenced_folders(commit: _Commit) -> set[str]:
    return {
        part.split("/")[0] for table in commit.tables.values() for part in table.parts
    }
