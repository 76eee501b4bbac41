"""Test the transactional output store and scratch tables."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from labledger import Store
from labledger.storage import scratch
from labledger.storage import store as store_module
from tests.helpers import collect_rows, shuffled_rows, table


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, rows, "key string, value int").coalesce(1)


def test_uncommitted_writes_are_not_visible(spark, store, pairs):
    reader = Store(spark, store.root.path)
    with store.draft() as txn:
        txn.replace("a", pairs(("old", 1)))
    with pytest.raises(InterruptedError), store.draft() as txn:
        txn.replace("a", pairs(("new", 2)))
        txn.replace("b", pairs(("new", 2)))
        txn.note("batch", 2)
        raise InterruptedError
    assert reader.tables() == ["a"]
    assert reader.note("batch") is None
    assert collect_rows(reader.read("a")) == {("old", 1): 1}


def test_second_concurrent_commit_fails(spark, store, pairs):
    first_txn = store.draft()
    second_txn = Store(spark, store.root.path).draft()
    first_txn.replace("a", pairs(("faster", 1)))
    second_txn.replace("a", pairs(("slower", 1)))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert collect_rows(store.read("a")) == {("faster", 1): 1}


def test_store_cleans_up_only_its_own_files(spark, store, pairs):
    def write(target_store):
        with target_store.draft() as txn:
            txn.replace("a", pairs(("x", 1)))
        return Path(target_store.paths("a")[0]).parent

    previous_run_dir = write(Store(spark, store.root.path))
    user_file = Path(store.root.path_of("00000001-notes.txt"))
    user_file.write_text("kept by a user")
    superseded_dir = write(store)
    current_dir = write(store)
    assert previous_run_dir.exists() and user_file.exists() and current_dir.exists()
    assert not superseded_dir.exists()
    assert store.superseded() == [str(previous_run_dir)]


def test_retained_snapshot_is_readable_after_next_commit(spark, tmp_path, pairs):
    store = Store(spark, str(tmp_path), keep_commits=2)
    snapshots = []
    for value in range(3):
        with store.draft() as txn:
            txn.replace("a", pairs(("x", value)))
        snapshots.append(store.read("a"))
    assert collect_rows(snapshots[1]) == {("x", 1): 1}
    assert len(list(tmp_path.glob("0*"))) == 2


def test_compaction_preserves_upserts_and_appends(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng = random.Random(1)
    keys = [None, "", *"abcdef"]
    expected_current, expected_log = [], []
    for step in range(9):
        rows = [
            (rng.choice(keys), rng.randrange(10**6)) for _ in range(3 if step else 900)
        ]
        deleted_key = rng.choice(keys)
        with store.draft() as txn:
            txn.upsert(
                "current", pairs(*rows), ["key"], retract=pairs((deleted_key, 0))
            )
            txn.append("log", pairs(*rows))
        changed_keys = {deleted_key, *(key for key, _ in rows)}
        expected_current, expected_log = [
            row for row in expected_current if row[0] not in changed_keys
        ] + rows, expected_log + rows
        assert collect_rows(store.read("current")) == Counter(expected_current)
        assert len(store.paths("current")) <= 3
    assert collect_rows(store.read("log")) == Counter(expected_log)

    with store.draft() as txn:
        txn.compact("current")
    assert collect_rows(store.read("current")) == Counter(expected_current)
    assert len(store.paths("current")) == 1


def test_compaction_does_not_shuffle_unchanged_rows(spark, at_scale, store, pairs):
    unchanged_rows = [(f"k{n}", n) for n in range(5000)] * 2
    changed_rows = [("old", 2), (None, 2), ("new", 2)]
    for rows in ([*unchanged_rows, ("old", 1), ("old", 1), (None, 1)], changed_rows):
        with store.draft() as txn:
            txn.upsert("a", pairs(*rows), ["key"])
    with shuffled_rows(spark) as shuffle_counts, store.draft() as txn:
        txn.compact("a")
    assert collect_rows(store.read("a")) == Counter(unchanged_rows + changed_rows)
    assert sum(shuffle_counts) < len(unchanged_rows) / 10


def test_rejects_write_with_mismatched_keys_or_columns(store, pairs):
    with store.draft() as txn:
        txn.upsert("a", pairs(), ["key"])
    with pytest.raises(ValueError, match="keys"):
        store.draft().append("a", pairs())
    with pytest.raises(ValueError, match="columns"):
        store.draft().upsert("a", pairs().drop("value"), ["key"])


def test_scratch_tables_use_scratch_root_and_are_cleaned_up(spark, pairs):
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    with scratch.short_lived_tables(spark):
        df = scratch.materialize(pairs(("a", 1)), "test")
        (file,) = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        assert file.is_relative_to(scratch_root) and file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
