"""Test publishing, republishing and backfilling, including recovery from injected failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from labledger import SchemaError, Store, reconcile_month
from labledger.cli import main
from labledger.operators.audits import AUDIT_NAMES
from labledger.plans import backfill, publish, regional, sheets
from labledger.sources.csv_files import CsvFiles
from labledger.sources.dump import ingest_dump_files
from labledger.storage.folders import HadoopFolder
from labledger.storage.store import Transaction
from tests.helpers import collect_rows, stop_at_call, collect_values

EXPECTED_PUBLISHED_REPORTS = [
    ("accessioned", 1, True, 4, 1820),
    ("ordered", 2, True, 7, 2210),
    ("problem_case", 3, True, 1, 900),
    ("on_hold", 4, True, 1, 800),
    ("raw_dump", 5, True, 26, 6679),
    ("enriched", 6, True, 28, 7579),
    ("cancelled", 7, True, 1, 700),
]


def get_report_metadata(store):
    return sorted(collect_rows(publish.describe_reports(store)), key=lambda row: row[1])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_release_contains_reports_audits_and_summary(example, tmp_path, fmt):
    inputs = example.dump, example.creators, example.physicians
    output = str(tmp_path / "new" / "folder")
    store = reconcile_month(
        *inputs, output, example.period, cancelled=example.cancelled, fmt=fmt
    )
    assert get_report_metadata(store) == EXPECTED_PUBLISHED_REPORTS
    assert set(store.tables()) == {
        *publish.REPORT_DATASETS,
        *AUDIT_NAMES,
        publish.SUMMARY,
    }
    assert store.read(publish.SUMMARY).first().adjusted_total == -990
    if fmt == "csv":
        reloaded = ingest_dump_files(
            CsvFiles.from_paths(store.spark, f"{output}/current/raw_dump")
        )
        assert collect_rows(reloaded.rows, *example.dump.columns) == collect_rows(
            example.dump
        )


def test_interrupted_rerun_preserves_previous_release_and_can_be_retried(
    spark, example, store
):
    publish.publish(example, store)
    rerun = replace(
        example, period=replace(example.period, cutoff_day=5), cancelled=None
    ).shared()
    with stop_at_call(Transaction, "replace", 4):
        publish.publish(rerun, Store(spark, store.root.path))
    assert get_report_metadata(store) == EXPECTED_PUBLISHED_REPORTS

    publish.publish(rerun, Store(spark, store.root.path))
    assert get_report_metadata(store) == [
        ("accessioned", 1, True, 2, 1400),
        ("ordered", 2, True, 4, 1500),
        ("problem_case", 3, False, 0, 0),
        ("on_hold", 4, False, 0, 0),
        *EXPECTED_PUBLISHED_REPORTS[4:6],
        ("cancelled", 7, False, 0, 0),
    ]
    root = Path(store.root.path)
    assert {path.name for path in root.iterdir()} == {"current", "_commits", "_earlier"}
    assert spark.read.parquet(str(root / "current/ordered")).count() == 4
    assert not (root / "current/cancelled").exists()
    assert len(list(root.glob("_earlier/*/*"))) == 2 and len(store.superseded()) == 1


@pytest.mark.parametrize("n_moves", [1, 2])
def test_release_is_readable_after_interrupted_move(spark, store, n_moves):
    def publish_release(n_rows):
        with Store(spark, store.root.path).release() as txn:
            txn.replace("rows", spark.range(n_rows))

    publish_release(1)
    with stop_at_call(HadoopFolder, "move", n_moves):
        publish_release(2)
    assert store.read("rows").count() == 2
    publish_release(3)
    assert spark.read.parquet(store.root.path_of("current/rows")).count() == 3


def test_sheets_have_stable_paths_and_headers_and_round_trip(spark, example, tmp_path):
    def publish_and_list_outputs(run):
        reports = {name: run.report(name) for name in sheets.SHEET_NAMES}
        sheets.publish_sheets(spark, reports, str(tmp_path))
        return {path.name for path in tmp_path.glob("[!_.]*")}

    (tmp_path / "notes.txt").write_text("kept by a user")
    expected_names = {*sheets.SHEET_NAMES.values(), "notes.txt"}
    assert publish_and_list_outputs(example.shared()) == expected_names
    dump = example.dump.withColumns(
        {"remarks": lit(' "a",\r\nb '), "Ref. No": lit("7")}
    )
    assert publish_and_list_outputs(
        replace(example, dump=dump, cancelled=None).shared()
    ) == expected_names - {"Cancelled"}

    column_stats = {
        row[:2]: row[2:]
        for row in sheets.describe_sheets(spark, str(tmp_path)).collect()
    }
    assert len(column_stats) == 4 * 10 + 17 + 26
    assert column_stats["Ordered", 1] == ("Order Date V2", 7, 7, 77)
    assert column_stats["Ordered", 9] == ("Total Payable Amount", 7, 6, 35)
    assert column_stats["Cleaned Sheet", 17] == ("Ref. No", 28, 28, 28)
    reloaded = ingest_dump_files(CsvFiles.from_paths(spark, str(tmp_path / "Raw Dump")))
    assert collect_rows(reloaded.rows.drop("file_id")) == collect_rows(dump)


def test_large_sheet_is_split_into_files_for_parallel_reads(spark, tmp_path):
    report_df = spark.range(250_000, numPartitions=1).select(
        lit("a\nb").alias("remarks")
    )
    sheets.publish_sheets(spark, {"raw_dump": report_df}, str(tmp_path))
    rows_per_file = [
        file.read_text().count('"a\nb"') for file in tmp_path.glob("Raw Dump/*.csv")
    ]
    assert sum(rows_per_file) == 250_000 and max(rows_per_file) <= 100_000
    (column_stats,) = sheets.describe_sheets(spark, str(tmp_path)).collect()
    assert column_stats[3:] == (250_000, 250_000, 750_000)


def test_invalid_schema_fails_before_anything_is_written(example, tmp_path):
    inputs = example.dump, example.creators.drop("region"), example.physicians
    with pytest.raises(
        SchemaError, match="creator lookup lacks required columns: region"
    ):
        reconcile_month(*inputs, str(tmp_path / "reports"), example.period)
    assert not list(tmp_path.iterdir())


def test_run_without_valid_exports_publishes_zero_totals_and_exits_with_error(
    example_files, store
):
    creators = example_files["creators"]
    physicians = example_files["physicians"]
    file_args = ["--dump", creators, "--creators", creators, "--physicians", physicians]
    with pytest.raises(SystemExit, match=publish.REJECTED_EXPORTS):
        main(
            ["reconcile", *file_args, "--month", "2025-12", "--output", store.root.path]
        )
    assert tuple(store.read(publish.SUMMARY).first()) == (0,) * 7
    assert collect_values(store.read(publish.REJECTED_EXPORTS), "reason") == [
        "missing_columns"
    ]


def test_unsupported_date_format_is_reported_and_exits_with_error(
    example_files, store, tmp_path, capsys
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        Path(example_files["dump"]).read_text().replace("-202", ".202")
    )
    paths = example_files | {
        "dump": str(export_path),
        "sheets": str(tmp_path / "sheets"),
    }
    file_args = [arg for name, path in paths.items() for arg in (f"--{name}", path)]
    with pytest.raises(SystemExit, match="unreadable_order_dates"):
        main(
            ["reconcile", *file_args, "--month", "2025-12", "--output", store.root.path]
        )
    assert "26 rows have no readable order date" in capsys.readouterr().out
    (check_row,) = store.read("unreadable_order_dates").collect()
    assert check_row == (1, 26, 0, 26, 6671, "99-99.9999 99:99:99", "undated")
    assert (tmp_path / "sheets" / "Raw Dump").is_dir()


def test_output_is_partitioned_by_region_and_rerun_drops_stale_partitions(
    spark, example, store
):
    def list_region_partitions():
        paths = Path(store.root.path).glob("*/*/region_folder=*")
        return {path.name.split("=")[1].split("-")[0]: path for path in paths}

    regional.publish_by_region(example.cohorts, store)
    assert set(list_region_partitions()) == {
        "East",
        "North",
        "South",
        "West",
        "unassigned",
    }
    east_df = spark.read.parquet(
        str(list_region_partitions()["East"] / "cohort=ordered")
    )
    assert collect_values(east_df, "order_number") == ["O03", "O06"]

    west_df = example.cohorts.filter("region = 'West'")
    regional.publish_by_region(west_df, Store(spark, store.root.path))
    assert set(list_region_partitions()) == {"West"}


def test_backfill_resumes_after_interruption_and_reruns_single_months(example, store):
    def read_monthly_totals():
        summaries_df = store.read(backfill.MONTHLY_SUMMARIES)
        return sorted(
            collect_rows(summaries_df, "order_month", "adjusted_total").elements()
        )

    months = [
        date(2024, 12, 1),
        date(2025, 10, 1),
        date(2025, 11, 1),
        date(2025, 12, 1),
    ]
    with stop_at_call(Transaction, "commit", 2):
        backfill.backfill(example, store, n_commits=2)
    assert backfill.backfill(example, store, n_commits=2) == months[2:]
    assert read_monthly_totals() == list(zip(months, [0, 0, 0, -390]))

    backfill.rerun_month(replace(example, cancelled=None), store)
    assert read_monthly_totals() == list(zip(months, [0, 0, 0, 310]))
    backfill.rerun_month(example.on(example.dump.limit(0)), store)
    assert read_monthly_totals() == list(zip(months, [0, 0, 0]))


def test_backfill_reprocesses_previously_open_month(example, store):
    earlier_run = replace(
        example, period=replace(example.period, as_of=date(2025, 12, 3))
    )
    backfill.backfill(earlier_run, store, n_commits=1)
    assert backfill.backfill(example, store) == [date(2025, 12, 1)]
    assert collect_values(store.read(backfill.MONTHLY_SUMMARIES), "adjusted_total") == [
        -390,
        0,
        0,
        0,
    ]


def test_cli_reconciles_files_without_printing_patient_names(
    example_files, store, capsys
):
    file_args = [
        arg for name, path in example_files.items() for arg in (f"--{name}", path)
    ]
    period_args = ["--month", "2025-12", "--cutoff-day", "9", "--as-of", "2026-01-22"]
    main(["reconcile", *file_args, *period_args, "--output", store.root.path])
    stdout = capsys.readouterr().out
    assert "₹-990.00" in stdout and "P01" not in stdout
    assert get_report_metadata(store) == EXPECTED_PUBLISHED_REPORTS


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "revenue_statement" in capsys.readouterr().out
    data_dir = str(data_root / "sf0.001")
    main(["query", "revenue_statement", "--data", data_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 6
