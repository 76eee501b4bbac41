"""Test column functions against plain Python on hand-picked and generated strings."""

import csv
import io
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, transform

from labledger.functions import dates, money, text
from labledger.functions.csv import first_record, split_fields, split_records
from labledger.session import temporary_settings
from tests.helpers import table

property_test_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, data_type="string"):
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_results(spark, function, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def all_fields(content):
    return transform(split_records(content), split_fields)


@property_test_settings
@given(
    st.lists(st.text("aBzéÉñ -'_2.\t\n\x1c\xa0\N{EM SPACE}", max_size=12), min_size=40)
)
def test_clean_label_matches_python_strip_and_title(spark, labels):
    cleaned = [label.strip().title() for label in labels]
    assert apply(spark, text.clean_label, [*labels, *cleaned, None]) == [
        *cleaned,
        *cleaned,
        None,
    ]


def test_loose_and_bare_form_normalization(spark):
    assert_function_results(
        spark, text.loose_form, {"\tJOSÉ \xa0D'Sa ": "josé d'sa", "\n": "", None: None}
    )
    decomposed = "Jose\N{COMBINING ACUTE ACCENT}"
    assert_function_results(
        spark,
        text.bare_form,
        {"JOSÉ D'Sa": "jose dsa", decomposed: "jose", "A.-B": "a b"},
    )


def test_text_predicates_return_false_for_null_and_can_be_negated(spark):
    assert_function_results(
        spark, lambda v: ~text.in_list(v, ["a"]), {"a": False, "A": True, None: True}
    )
    assert_function_results(
        spark, lambda v: text.in_list(v, []), {"a": False, None: False}
    )
    assert_function_results(
        spark,
        lambda v: text.contains_text(v, "a."),
        {"A.": False, "ba.": True, None: False},
    )
    assert_function_results(
        spark, lambda v: text.contains_text(v, "A.", True), {"a.": True, "ab": False}
    )


def test_parse_day_first_dates(spark):
    valid = {
        "09-12-2025 23:59:59": datetime(2025, 12, 9, 23, 59, 59),
        "9/2/2025 8:05": datetime(2025, 2, 9, 8, 5),
        "29-02-2024": datetime(2024, 2, 29),
        "10-10-1582": datetime(1582, 10, 10),
        "1-1-0001": datetime.min,
    }
    invalid = [
        *[
            None,
            "",
            "pending",
            "2025-12-09",
            "12-13-2025",
            "29-02-2025",
            "0-1-2025",
            "1-1-0000",
        ],
        *[
            "1-1-25",
            "1-1/2025",
            "1.1.2025",
            "001-1-2025",
            "1-1-20255",
            " 1-1-2025",
            "1-1-2025\n",
        ],
        *[
            "1-1-2025 24:00",
            "1-1-2025 1:60",
            "1-1-2025 1:00:60",
            "1-1-2025 1:5",
            "1-1-2025 1",
        ],
        *["1-1-2025 3:40 PM", "1-1-2025 1:00:00.5", "1-1-2025T1:00", "१-१-२०२५"],
    ]
    assert_function_results(
        spark, dates.parse_day_first, valid | dict.fromkeys(invalid)
    )


def test_date_functions_ignore_session_time_zone(spark):
    def apply_date_functions(value):
        ts = dates.parse_day_first(value)
        elapsed = dates.seconds_between(
            dates.timestamp_literal(datetime(2011, 12, 29, 12, 30)), ts
        )
        return struct(ts, dates.format_date(ts), dates.truncate_to_hour(ts), elapsed)

    # This time zone skipped 30 December 2011 entirely.
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        (result,) = apply(spark, apply_date_functions, ["30-12-2011 12:30"])
    noon = datetime(2011, 12, 30, 12)
    assert tuple(result) == (noon.replace(minute=30), "30-Dec-2011", noon, 86400)


def test_extra_date_formats_ignore_session_time_zone(spark):
    def parse(col):
        return dates.parse_day_first(col, ["yyyy-MM-dd HH:mm", "dd-MMM-yyyy"])

    # 02:30 on 9 March 2025 falls in this time zone's daylight saving gap.
    valid = {
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "05-Dec-2025": datetime(2025, 12, 5),
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_function_results(
            spark,
            parse,
            valid | dict.fromkeys([None, "", '"', "2025-02-30 10:00", "2025"]),
        )


def test_bounds_are_whole_seconds_and_inclusive(spark):
    lo = datetime(2025, 12, 1)
    hi = datetime(2025, 12, 9, 23, 59, 59)
    expected = {lo: True, hi: True, hi.replace(microsecond=500_000): False, None: None}
    assert_function_results(
        spark, lambda ts: dates.within_bounds(ts, lo, hi), expected, "timestamp_ntz"
    )


def test_parse_amount(spark):
    valid = {
        " 12.345 ": "12.35",
        "-0.005": "-0.01",
        "+.5": "0.5",
        "7.": "7",
        "1.5E3": "1500",
    }
    valid |= {
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0",
        "0e99": "0",
    }
    invalid = [None, "", ".", "1,200", "₹5", "5d", "Infinity", "१२"]
    invalid += ["1e999999999", "9999999999999999.995"]
    expected = {value: Decimal(number) for value, number in valid.items()}
    assert_function_results(
        spark, money.parse_amount, expected | dict.fromkeys(invalid)
    )


def test_format_currency(spark):
    cases = {
        "1234567.5": "₹1,234,567.50",
        "-990": "₹-990.00",
        "0": "₹0.00",
        "-0.05": "₹-0.05",
    }
    cases["12345678901234567890.12"] = "₹12,345,678,901,234,567,890.12"
    expected = {Decimal(number): formatted for number, formatted in cases.items()}
    assert_function_results(spark, money.format_currency, expected, "decimal(28,2)")


@property_test_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=1, max_size=4),
        min_size=20,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip(spark, records, quoting):
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows(records)
    assert apply(spark, all_fields, [content.getvalue()]) == [records]


def test_csv_edge_cases(spark):
    bom = "\N{BYTE ORDER MARK}"
    assert_function_results(spark, first_record, {"": None, f"{bom}\r\n\n": None})
    assert_function_results(spark, first_record, {f'{bom}\n"a\nb",c\nd': '"a\nb",c'})
    assert_function_results(
        spark, all_fields, {'5" tube,b\n\n,\n ': [['5" tube', "b"], ["", ""], [" "]]}
    )


def test_long_csv_field_is_not_truncated(spark):
    remark = 'say "ah",\n' * 100_000
    escaped = remark.replace('"', '""')
    assert apply(spark, all_fields, [f'a,"{escaped}"\nb']) == [[["a", remark], ["b"]]]
