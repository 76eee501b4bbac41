"""Test that incremental merges are idempotent and independent of batch boundaries and order."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql.functions import lit

from labledger import Period
from labledger.definitions import sql_definition
from labledger.incremental import open_revenue, patient_ledger, status_history, updates
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Transaction
from tests.helpers import (
    assert_same_table,
    make_dump,
    order,
    collect_rows,
    run_sql,
    stop_at_call,
    update,
    make_updates,
)


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, store
):
    tables = TableCatalog(spark, str(awkward_dir))
    early_batch, late_batch = updates.split_by_export_time(tables.updates, 2)
    updates.initialize_orders_table(tables.dump, store)
    with stop_at_call(Transaction, "commit", 1):
        updates.merge_updates(late_batch, store)
    for batch in (late_batch, early_batch, late_batch):
        updates.initialize_orders_table(tables.dump, store)
        updates.merge_updates(batch, store)

    expected = run_sql(sql_definition("upsert_order_updates"), awkward_dir)
    assert_same_table(store.read(updates.ORDERS_TABLE).drop("changed_at"), expected)
    unassigned_df = tables.updates.filter(
        "order_number IS NULL OR test_ordered IS NULL"
    )
    assert collect_rows(store.read(updates.UNASSIGNED_UPDATES_TABLE)) == collect_rows(
        unassigned_df.distinct()
    )


def test_merge_writes_only_changed_order_lines(spark, store):
    dump = make_dump(spark, order(), order(), order(test_ordered="T2"))
    updates.initialize_orders_table(dump.withColumn("Ref. No", lit("7")), store)
    updates.merge_updates(
        make_updates(spark, update(1, "2026-01-23", amount=None)), store
    )
    assert spark.read.parquet(store.paths(updates.ORDERS_TABLE)[-1]).count() == 1
    merged = collect_rows(
        store.read(updates.ORDERS_TABLE), "test_ordered", "amount", "`Ref. No`"
    )
    assert merged == {("T1", None, None): 1, ("T2", 100, "7"): 1}


def test_late_arriving_update_splits_existing_status_interval(spark, store):
    on_time_batch = [
        update(1, "2026-01-01"),
        update(2, "2026-01-03"),
        update(3, "2026-01-04"),
    ]
    late_batch = [update(4, "2026-01-02", accession_status=None), on_time_batch[0]]
    for batch in (on_time_batch, late_batch):
        status_history.merge_into_history(make_updates(spark, *batch), store)
    jan_1, jan_2, jan_3 = (datetime(2026, 1, day) for day in (1, 2, 3))
    assert collect_rows(store.read(status_history.STATUS_HISTORY_TABLE)) == {
        ("001", "T1", 1, "Ordered", jan_1, jan_2, 1): 1,
        ("001", "T1", 2, None, jan_2, jan_3, 1): 1,
        ("001", "T1", 3, "Ordered", jan_3, None, 2): 1,
    }


def test_remerging_month_overwrites_its_ledger_entries(example, store):
    def merge_and_read_ledger(billable_df):
        patient_ledger.merge_months(billable_df, store)
        ledger_df = patient_ledger.read_ledger(store, example.period)
        return collect_rows(
            ledger_df, "patient_name", "n_months", "amount_total", "is_repeat"
        )

    merge_and_read_ledger(example.prior_months)
    full_ledger = merge_and_read_ledger(example.current_month)
    assert {row for row in full_ledger if row[-1]} == {
        ("P02", 2, 840, True),
        ("P05", 2, 770, True),
    }
    assert merge_and_read_ledger(example.current_month) == full_ledger

    first_day_run = replace(example, period=replace(example.period, cutoff_day=1))
    assert merge_and_read_ledger(first_day_run.current_month) == {
        ("P01", 1, 1000, False): 1,
        ("P02", 1, 40, False): 1,
        ("P05", 1, 70, False): 1,
    }


def test_ledger_picks_up_orders_after_previous_cutoff_and_can_roll_back(example, store):
    def update_and_read_totals(month, cutoff_day):
        period = Period(2025, month, cutoff_day, example.period.as_of)
        patient_ledger.update_ledger(replace(example, period=period), store)
        ledger_df = store.read(patient_ledger.LEDGER_TABLE)
        return dict(ledger_df.select("patient_name", "amount_total").collect())

    assert update_and_read_totals(11, 9) == {"P02": 40}
    # P05's order on 30 November falls after the first cutoff.
    expected = {
        "P01": 1500,
        "P02": 840,
        "P03": 1000,
        "P05": 770,
        "P06": 800,
        "P07": 900,
    }
    assert update_and_read_totals(12, 9) == expected
    assert update_and_read_totals(11, 30) == {"P02": 40, "P05": 70}


def test_open_revenue_daily_rollforward(spark):
    dump = make_dump(
        spark, order(), order(), order(amount=50), order(order_number="002", amount=7)
    )
    updates_df = make_updates(
        spark,
        update(1, "2026-02-01", amount=120),
        update(2, "2026-02-01", order_number="003", amount=1000),
        update(3, "2026-02-03", accession_status="reported", amount=1),
        update(4, "2026-02-03", order_number="002", payment_status="FOC"),
    )
    daily_rows = sorted(
        open_revenue.compute_rollforward(dump, updates_df.union(updates_df)).collect()
    )
    assert [row[1:] for row in daily_rows] == [
        (157, 1000, -30, 0, 0, 1127),
        (1127, 0, 0, 120, 7, 1000),
    ]


def test_deduction_outcomes_use_latest_update(spark, example):
    updates_df = make_updates(
        spark,
        update(2, "2026-02-02", order_number="O06", accession_status="Accessioned"),
        update(1, "2026-02-01", order_number="O06"),
        update(3, "2026-02-01", order_number="O08", accession_status=None),
    )
    assert set(
        collect_rows(open_revenue.summarize_deduction_outcomes(example, updates_df))
    ) == {
        ("cancelled", "other", 1, 700, 1.0),
        ("surplus_copy", "realised", 1, 500, 1.0),
        ("none", "realised", 1, 500, 0.2),
        ("none", "no_update", 4, 510, 0.8),
    }
