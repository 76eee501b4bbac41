"""Test the worked example's sales views and data quality checks against hand-calculated values."""

from datetime import date

import pytest

from labledger.catalog import discover_queries
from tests.awkward_tables import write_tables
from tests.helpers import order, collect_rows, shuffled_rows

QUERIES = discover_queries()
OCTOBER, NOVEMBER, DECEMBER = (date(2025, month, 1) for month in (10, 11, 12))

# Query name -> a filter condition, followed by the leading column values of each expected row.
EXPECTED = {
    "month_to_date_summaries": (
        "day(run_date) IN (3, 31)",
        (date(2025, 12, 3), 1000, 200, 1200, 0, 0, 1200, -1000),
        (date(2025, 12, 31), 1820, 2810, 1500, 700, 1000, 3200, -390),
    ),
    "regional_revenue_summaries": (
        "true",
        ("North", 1020, 210, 1200, 0, 0, 1200, -990),
        ("East", 0, 800, 0, 0, 0, 0, 800),
        ("West", 400, 500, 0, 0, 0, 0, 500),
        ("South", 0, 700, 0, 700, 0, 700, 0),
        (None, 400, 0, 0, 0, 0, 0, 0),
    ),
    "deductions_by_patient": (
        "true",
        ("P01", 500, 1500, 0, 500, 2, -1500),
        ("P03", 1000, 0, 0, 500, 1, 500),
        ("P05", 700, 0, 700, 0, 1, 0),
    ),
    "netted_open_revenue": (
        "true",
        ("cancelled", 1, 700),
        ("surplus_copy", 1, 500),
        ("expected", 5, 1010),
    ),
    "dump_to_report_bridge": (
        "true",
        ("no_order_date", 1, 1),
        ("after_cutoff", 1, 600),
        ("not_service", 6, 6),
        ("not_billable_payment", 2, 2),
        ("repeat", 2, 1100),
        ("earlier_month", 3, 140),
        ("accessioned", 4, 1820),
        ("ordered", 7, 2210),
        ("problem_case", 1, 900),
        ("on_hold", 1, 800),
    ),
    "territory_revenue_rollup": (
        "depth = 0 OR region = 'East' AND depth < 3",
        (0, None, None, None, 13, 1820, 2210, 900, 800),
        (1, "East", None, None, 2, 0, 800, 0, 0),
        (2, "East", "M2", None, 1, 0, 300, 0, 0),
        (2, "East", "M5", None, 1, 0, 500, 0, 0),
    ),
    "leading_physicians_by_region": (
        "true",
        ("North", 1, "D1", 2, 1, 1020),
        ("West", 1, "D2", 1, 1, 400),
        (None, 1, "D9", 1, 1, 400),
    ),
    "open_order_aging": (
        "asm IN ('M1', 'M2')",
        ("M1", "Ordered", "31-90", 5, 880),
        ("M1", "On-Hold", "31-90", 1, 800),
        ("M1", "Problem Case", "31-90", 1, 900),
        ("M2", "Collected", "31-90", 1, 300),
    ),
    "business_mix_by_month": (
        "year(order_month) = 2025 AND business = 'Service' AND payment_type = 'B2B'",
        (OCTOBER, "Service", "B2B", 1, 30, 1.0, None),
        (NOVEMBER, "Service", "B2B", 1, 70, 1.0, 30),
        (DECEMBER, "Service", "B2B", 10, 4930, 10 / 21, 70),
    ),
    "patient_retention": (
        "true",
        (date(2024, 12, 1), 0, 1, 40, 1.0),
        (date(2024, 12, 1), 12, 1, 800, 1.0),
        (NOVEMBER, 0, 1, 70, 1.0),
        (NOVEMBER, 1, 1, 700, 1.0),
        (DECEMBER, 0, 4, 4200, 1.0),
    ),
    "turnaround_by_test": (
        "true",
        ("T1", "order_to_accession", 1, 0, *[297 * 3600] * 3),
    ),
    "profile_dump_columns": (
        "column_name IN ('patient_name', 'accession_status')",
        ("patient_name", 4, 16, 0, 0, 3),
        ("accession_status", 0, 6, 0, 1, 12),
    ),
    "first_lookup_rows": (
        "n_rows > 1",
        ("creator", "a@example.com", 1, "M1", "North", 2, 2),
        ("physician", "D2", 2, "M4", "West", 2, 1),
        ("physician", "D3", 4, "M5", "East", 2, 2),
    ),
    "fanout_overcount": ("true", ("D3", 1, 1, 500)),
    "unmapped_territory_keys": (
        "true",
        ("creator", "c@example.com", "absent", 1, 400),
        ("physician", "D9", "absent", 1, 400),
    ),
    "territory_disagreements": (
        "true",
        ("North", "East", 16, 1, 3675),
        ("Central", "East", 1, 1, 1),
    ),
}


@pytest.fixture(scope="module")
def folder(example, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example-tables")
    tables = {
        "order_dump": example.dump,
        "creator_lookup": example.creators,
        "physician_lookup": example.physicians,
        "cancelled_patients": example.cancelled,
    }
    write_tables(
        data_dir, {name: df.toArrow().to_pylist() for name, df in tables.items()}
    )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_view_matches_expected_rows(spark, folder, name):
    condition, *expected = EXPECTED[name]
    actual = QUERIES[name](spark, folder).filter(condition).collect()
    assert len(actual) == len(expected)
    assert {row[: len(expected[0])] for row in actual} == set(expected)


def test_flags_suspect_orders_and_repeat_tests(spark, folder):
    suspects_df = QUERIES["quarantine_suspect_orders"](spark, folder).select(
        "order_number", "reasons"
    )
    assert dict(suspects_df.collect()) == {
        **dict.fromkeys(["O13", "O15", "O16"], "no_patient_name"),
        "O04": "bad_accession_date",
        "O14": "no_patient_name|no_amount",
        "O24": "no_payment_type",
        "O25": "bad_order_date",
    }
    repeats_df = QUERIES["repeat_test_orders"](spark, folder)
    gaps = collect_rows(
        repeats_df, "previous_order_number", "order_number", "gap_seconds"
    )
    assert set(gaps) == {("O04", "O05", 134 * 3600 - 1), ("O09", "O08", 178 * 3600 + 1)}


def test_name_variant_causes_order_number_conflict_and_missed_cancellation(
    spark, tmp_path
):
    orders = [order(patient_name="Ana Roy"), order(patient_name="ana  roy", amount=7)]
    write_tables(tmp_path, {"order_dump": orders, "cancelled_patients": [("Ana Roy",)]})
    (conflict,) = QUERIES["order_number_conflicts"](spark, str(tmp_path)).collect()
    (missed,) = QUERIES["missed_cancellations"](spark, str(tmp_path)).collect()
    assert conflict[:4] == ("001", 2, 2, 1) and missed == ("ana  roy", "Ana Roy", 1, 7)


def test_non_conflicting_order_numbers_are_shuffled_once(spark, tmp_path):
    orders = [order(order_number=str(n), patient_name=f"P{n}") for n in range(1000)]
    orders += [
        order(order_number="1", patient_name=None, order_created_raw="junk"),
        order(order_number="2", patient_name="P2", order_created_raw="2/12/2025 10:00"),
        order(order_number="03", patient_name=None),
        order(order_number="03", patient_name=None, order_created_raw="03-12-2025"),
    ]
    write_tables(tmp_path, {"order_dump": orders})
    with shuffled_rows(spark) as shuffle_counts:
        (conflict,) = QUERIES["order_number_conflicts"](spark, str(tmp_path)).collect()
    assert conflict[:4] == ("03", 2, 0, 2)
    assert sum(shuffle_counts) < 1.1 * len(orders)
