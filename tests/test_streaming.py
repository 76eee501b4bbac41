"""Test exactly-once processing across stream restarts and the handling of late data."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from labledger import Options, Store
from labledger.catalog import discover_queries
from labledger.definitions import sql_definition
from labledger.schema import UPDATE_SCHEMA
from labledger.sources.dump import REQUIRED_HEADERS
from labledger.storage.store import Transaction
from labledger.streaming import inputs, orders, overdue, revenue, updates
from tests.helpers import (
    assert_same_table,
    collect_rows,
    run_sql,
    stop_at_call,
    update,
    make_updates,
    collect_values,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends updates to the source directory and runs a job on them.

    Each call uses a new Store instance to simulate a process restart.
    """
    source_dir = str(tmp_path / "arrivals")

    def run(job, *rows):
        make_updates(spark, *rows).coalesce(1).write.mode("append").parquet(source_dir)
        stream = inputs.read_parquet_stream(spark, source_dir, UPDATE_SCHEMA)
        job(stream, Store(spark, store.root.path)).awaitTermination()

    return run


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, name
):
    def run():
        return STREAMING_QUERIES[name](
            spark, str(awkward_dir), Options(output=str(tmp_path))
        )

    with stop_at_call(Transaction, "commit", 2):
        run()
    with stop_at_call(Transaction, "commit", 1, after=True):
        run()
    assert_same_table(run(), run_sql(sql_definition(name), awkward_dir))


def test_alert_is_raised_on_timeout_and_retracted_by_late_update(deliver, store):
    def get_alerts_after(row):
        deliver(overdue.watch_samples, row)
        return list(
            collect_rows(
                store.read(overdue.OVERDUE_SAMPLES), "due_at", "accessioned_at"
            )
        )

    assert get_alerts_after(update(1, "2026-02-01", accession_status="collected")) == []
    assert get_alerts_after(update(2, "2026-02-04", order_number=None)) == []
    past_due_update = update(3, "2026-02-04 00:00:01", order_number=None)
    assert get_alerts_after(past_due_update) == [(datetime(2026, 2, 4), None)]
    assert (
        get_alerts_after(
            update(4, "2026-02-02", "2026-02-09", accession_status="Reported")
        )
        == []
    )


def test_running_stream_processes_new_files(spark, store, tmp_path):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    stream = inputs.read_parquet_stream(spark, str(source_dir), UPDATE_SCHEMA)
    query = updates.track_latest_status(stream, store, interval="100 milliseconds")
    try:
        for row in [
            update(2, "2026-02-02", accession_status="on-hold"),
            update(1, "2026-02-01"),
        ]:
            make_updates(spark, row).write.mode("append").parquet(str(source_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    latest_status = collect_rows(
        store.read(updates.LATEST_STATUS), "status_clean", "n_updates"
    )
    assert latest_status == {("On-Hold", 2): 1}


def test_late_updates_are_written_to_side_output_once(deliver, store):
    on_time_update = update(1, "2026-02-01 10:59", "2026-02-02 10:59")
    late_update = update(2, "2026-02-01 10:00", "2026-02-02 10:00:01")
    deliver(updates.count_hourly_activity, on_time_update, late_update)
    deliver(updates.count_hourly_activity, late_update)
    assert collect_values(store.read(updates.LATE_UPDATES), "update_id") == [2]
    hourly_activity = collect_rows(store.read(updates.HOURLY_ACTIVITY))
    assert hourly_activity == {(datetime(2026, 2, 1, 10), "Ordered", 1, 100, 1): 1}


def test_summary_is_up_to_date_after_each_batch(example, deliver, store):
    def get_adjusted_total_after(row):
        deliver(
            lambda stream, target_store: revenue.track_revenue(
                example, stream, target_store
            ),
            row,
        )
        return store.read(revenue.REVENUE_SUMMARY).first().adjusted_total

    order_line = {"order_number": "O01", "patient_name": "P01"}
    assert (
        get_adjusted_total_after(
            update(2, "2026-02-02", accession_status="Reported", **order_line)
        )
        == 510
    )
    assert (
        get_adjusted_total_after(
            update(1, "2026-02-01", accession_status="Accessioned", **order_line)
        )
        == 510
    )


def test_ingests_csv_directory_incrementally(spark, store, tmp_path):
    source_dir = tmp_path / "exports"
    source_dir.mkdir()
    header = ",".join(REQUIRED_HEADERS)
    batches = [
        {
            "export 12.csv": f"{header}\n001\n001\n002",
            "broken export.csv": "Order Number\n003",
        },
        {"export 3 [résent+].csv": f"{header}\r\n001\r\n"},
        {"export 4.csv": ""},
        {"export 5.csv": header},
    ]
    for files in batches:
        for name, content in files.items():
            (source_dir / name).write_bytes(content.encode())
        orders.ingest_export_folder(str(source_dir), store).awaitTermination()
    rows = collect_rows(
        orders.exported_rows(store), "order_number", "first_file_id", "n_files"
    )
    assert rows == {("001", 3, 2): 1, ("002", 12, 1): 1}
    assert collect_values(store.read(orders.QUARANTINE), "reason") == [
        "empty",
        "missing_columns",
    ]


def test_migrates_quarantine_table_without_line_offset(spark, store, tmp_path):
    source_dir = tmp_path / "exports"
    source_dir.mkdir()
    # These synthetic exports deliberately omit most required columns.
    (source_dir / "export 1.csv").write_text("Order Number\n001")
    orders.ingest_export_folder(str(source_dir), store).awaitTermination()
    with store.draft() as txn:
        txn.replace(
            orders.QUARANTINE, store.read(orders.QUARANTINE).drop("line_offset")
        )
    (source_dir / "export 2.csv").write_text("Order Number\n002")
    orders.ingest_export_folder(str(source_dir), store).awaitTermination()
    quarantine_df = store.read(orders.QUARANTINE)
    assert collect_rows(quarantine_df, "file_id", "line_offset") == {
        (1, 0): 1,
        (2, 0): 1,
    }


@pytest.mark.parametrize(
    "name",
    [
        "billable_orders",
        "dump_folder",
        "patient_alerts",
        "latest_status",
        "overdue_samples",
    ],
)
def test_micro_batch_does_not_read_unbounded_tables(spark, awkward_dir, name):
    tables_read, original_read = [], Store._table

    def spy_read(store, table_name):
        tables_read.append(table_name)
        return original_read(store, table_name)

    with patch.object(Store, "_table", spy_read):
        STREAMING_QUERIES[f"stream_{name}"](spark, str(awkward_dir))
    assert set(tables_read[:-1]) <= {overdue.WAITING_SAMPLES}


def test_replays_multiple_files_in_place_and_rejects_changed_input(
    spark, store, tmp_path
):
    def append_and_replay(*update_ids):
        for update_id in update_ids:
            make_updates(spark, update(update_id, "2026-02-01")).coalesce(
                1
            ).write.parquet(path, "append")
        inputs.replay(
            path, store, lambda stream: updates.track_latest_status(stream, store)
        )

    path = str(tmp_path / "updates")
    append_and_replay(1, 2, 3)
    assert store.note("last_batch") == 2 and not list(
        Path(store.root.path).glob("replay-*")
    )
    assert collect_values(store.read(updates.LATEST_STATUS), "n_updates") == [3]
    with pytest.raises(ValueError, match="built from other files"):
        append_and_replay(4)
