"""Test physical plan properties that only affect performance at scale."""

import re

import pytest

from labledger.incremental.queries import upsert_order_updates
from labledger.plans.reconciliation import REPORT_DATASETS, Reconciliation
from labledger.session import temporary_settings


@pytest.fixture
def run(spark, data_root):
    return Reconciliation.from_folder(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_monthly_run_has_no_python_udfs_windows_or_cartesian_joins(run, plan_of):
    for df in [
        run.summary,
        *map(run.report, REPORT_DATASETS),
        *run.audit_lists.values(),
    ]:
        assert not re.search("Python|Window|Cartesian|NestedLoop", plan_of(df))


def test_no_broadcast_above_threshold(at_scale, run, plan_of):
    for df in [run.summary, run.enriched, run.repeat_patients]:
        assert "Broadcast" not in plan_of(df)


def test_summary_scans_dump_once_with_predicate_pushdown(run, plan_of):
    plan = plan_of(run.summary)
    assert plan.count("order_dump.parquet") == 1
    assert "StringContains(order_created_raw,12-2025)" in plan


def test_history_scan_prunes_unused_columns_and_lookups(run, plan_of):
    assert not re.search("remarks|accession_raw|_lookup", plan_of(run.repeat_patients))


def test_reading_merged_orders_requires_no_shuffle_or_join(
    spark, at_scale, awkward_dir, plan_of
):
    assert not re.search(
        "Exchange|Join", plan_of(upsert_order_updates(spark, str(awkward_dir)))
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, run, plan_of):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in [run.summary, run.billable, run.cohorts, run.report("enriched")]:
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) < 8000
