"""Test the monthly reconciliation against manually calculated results."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from labledger import Period, Reconciliation, Rules, SchemaError
from labledger.operators import audits, revenue
from tests.helpers import make_dump, order, collect_rows, collect_values


def summary(run):
    return tuple(run.summary.first())


def test_enrichment_assigns_labels_and_territories(example):
    default_labels = ("Service", "B2B", "M1", "North")
    rows = collect_rows(
        example.enriched, "order_number", "business", "payment_type", "asm", "region"
    )
    assert rows.total() == 28
    assert {row: n for row, n in rows.items() if row[1:] != default_labels} == {
        ("O02", "Service", "B2C", "M1", "North"): 1,
        ("O03", "Service", "B2C", "M2", "East"): 1,
        ("O04", "Service", "Other", "M4", "West"): 2,
        ("O05", "Service", "B2B", None, None): 1,
        ("O06", "Service", "B2B", "M5", "East"): 1,
        ("O06", "Service", "B2B", "M6", "West"): 1,
        ("O08", "Service", "B2B", "M7", "South"): 2,
        ("O17", "International", "FOC", "M3", "East"): 1,
        ("O18", "Non-Service", "B2B", "M1", "North"): 1,
        ("O19", "Non-Service", "B2C", "M3", "East"): 1,
        ("O20", "Non-Service", "FOC", "M3", "East"): 1,
        ("O21", "Service FOC", "Other", "M0", "Central"): 1,
        ("O22", "Non-Service", "B2B", "M1", "North"): 1,
        ("O23", "Service", "FOC", "M1", "North"): 1,
        ("O24", "Service", "", "M1", "North"): 1,
    }


def test_billable_orders_drop_only_exact_duplicates(example):
    expected_orders = sorted(f"O{n:02d}" for n in [*range(1, 7), 6, *range(8, 17)])
    assert collect_values(example.billable, "order_number") == expected_orders
    assert collect_values(example.prior_months, "order_number") == ["O09", "O10", "O15"]
    assert example.current_month.count() == 13


def test_cohort_reports(example):
    assert sorted(
        collect_rows(example.report("accessioned"), "order_number", "accession_date")
    ) == [
        ("O01", "13-Dec-2025"),
        ("O04", "04-Dec-2025"),
        ("O05", "09-Dec-2025"),
        ("O16", "07-Dec-2025"),
    ]
    open_orders = ["O02", "O03", "O06", "O06", "O08", "O13", "O14"]
    assert collect_values(example.report("ordered"), "order_number") == open_orders
    assert collect_values(example.report("problem_case"), "order_number") == ["O12"]
    assert collect_values(example.report("on_hold"), "order_number") == ["O11"]


def test_audit_lists(example):
    run = example.shared()
    expected = {
        "matched_patient_lines": [
            ("P01", "T1", 1000),
            ("P01", "T2", 200),
            ("P01", "T3", 300),
        ],
        "ordered_duplicates": [
            ("P01", "T2", 200),
            ("P01", "T3", 300),
            ("P03", "T1", 500),
        ],
        "accessioned_duplicates": [("P02", "T1", 400)],
        "cancelled_in_ordered": [("P05", 700)],
        "repeat_patients": [("P02", 40), ("P05", 70), (None, 30)],
        "repeat_in_accessioned": [("P02", 400), (None, 20)],
        "repeat_in_ordered": [("P05", 700), (None, 10), (None, None)],
    }
    actual = {name: collect_rows(df) for name, df in run.audit_lists.items()}
    assert actual == {name: Counter(rows) for name, rows in expected.items()}
    assert collect_values(audits.find_common_patients(run.lines), "patient_name") == [
        "P01"
    ]


def test_overlapping_deductions_can_exceed_open_revenue(example):
    assert summary(example) == (1820, 2210, 1500, 700, 1000, 3200, -990)
    totals = [
        line.total_text for line in revenue.revenue_statement(example.summary).collect()
    ]
    assert totals == [
        "₹1,820.00",
        "₹2,210.00",
        "₹1,500.00",
        "₹700.00",
        "₹1,000.00",
        "₹-990.00",
    ]


def test_summary_without_cancellation_list(example):
    assert summary(replace(example, cancelled=None)) == (
        1820,
        2210,
        1500,
        0,
        1000,
        2500,
        -290,
    )


def test_as_of_date_filters_only_ordered_cohort(example):
    early_run = replace(
        example, period=replace(example.period, as_of=date(2025, 12, 5))
    )
    assert summary(early_run) == (1820, 500, 1500, 0, 500, 2000, -1500)


def test_summary_is_unaffected_by_duplicated_and_repartitioned_input(example, at_scale):
    duplicated_run = replace(
        example,
        dump=example.dump.union(example.dump).repartition(5),
        creators=example.creators.repartition(3),
        cancelled=example.cancelled.union(example.cancelled),
    )
    assert summary(duplicated_run) == (1820, 2210, 1500, 700, 1000, 3200, -990)


def test_extra_columns_are_preserved_and_used_in_deduplication(spark, example):
    dump_df = make_dump(spark, order()).withColumn(
        "Ref. No", explode(lit(["1", "2", "2"]))
    )
    run = example.on(dump_df)
    assert collect_values(run.report("enriched"), "Ref. No") == ["1", "2", "2"]
    assert summary(run) == (0, 200, 0, 0, 100, 100, 100)


def test_territory_columns_are_optional_in_physician_lookup(example):
    run = replace(example, physicians=example.physicians.select("physician_name"))
    assert run.summary.first().ordered_total == 1710


def test_rule_lists_and_date_formats_are_configurable(spark, example):
    dump_df = make_dump(
        spark,
        order(country="Egypt", amount=1),
        order(created_by="robot@example.com", amount=10),
        order(order_created_raw="2025-12-03", amount=100),
    )
    rules = Rules.from_json(
        """{"international_countries": [], "bot_accounts": ["robot@example.com"],
            "extra_date_formats": ["yyyy-MM-dd"]}"""
    )
    assert example.on(dump_df).summary.first().ordered_total == 10
    assert (
        replace(example, dump=dump_df, rules=rules).summary.first().ordered_total == 101
    )


def test_single_digit_month_matches_with_or_without_leading_zero(spark, example):
    raw_dates = ["5-1-2025", "05/01/2025 9:00", "5-11-2025", "1-5-2025"]
    dump_df = make_dump(
        spark, *(order(order_created_raw=raw_date) for raw_date in raw_dates)
    )
    run = replace(
        example, dump=dump_df, period=Period.whole_month(2025, 1, date(2026, 1, 1))
    )
    assert collect_values(run.current_month, "order_created_raw") == sorted(
        raw_dates[:2]
    )


@pytest.mark.parametrize("column", ["Region", "asm", "order_ts"])
def test_rejects_dump_with_derived_column(example, column):
    with pytest.raises(SchemaError, match=column):
        example.on(example.dump.withColumn(column, lit("x")))


def test_schema_error_lists_all_missing_columns(example):
    dump_df = example.dump.drop("country", "amount")
    with pytest.raises(SchemaError, match="country, amount"):
        Reconciliation(dump_df, example.creators, example.physicians, example.period)


def test_rejects_cutoff_day_outside_month():
    with pytest.raises(ValueError, match="no day 30"):
        Period(2025, 2, 30, date(2025, 3, 1))


@pytest.mark.parametrize(
    "text", ['{"bots": []}', '{"bot_accounts": "bot@example.com"}']
)
def test_rejects_invalid_rule_files(text):
    with pytest.raises(ValueError, match="rule list"):
        Rules.from_json(text)
