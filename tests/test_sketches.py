"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, floor, format_string, lit

from labledger.analytics import queries, sketches
from labledger.definitions import sql_definition
from tests.helpers import run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_dir)


@pytest.fixture(scope="module")
def rows(folder):
    return run_sql(sql_definition("timed_dump"), folder).to_pylist()


def visits(rows):
    for row in rows:
        if row["order_ts"] and row["patient_name"] is not None:
            yield row["patient_name"], row["test_ordered"], row[
                "order_ts"
            ].date().replace(day=1)


def test_approx_distinct_patients(spark, folder, rows):
    patients_by_group = defaultdict(set)
    for name, test, month in visits(rows):
        for group in product([test, None], [month, None]) if test is not None else []:
            patients_by_group[group].add(name)
    actual = {
        (t, m): n
        for t, m, n in queries.approx_distinct_patients(spark, folder).collect()
    }
    assert actual == pytest.approx(
        {g: len(patients) for g, patients in patients_by_group.items()}, 0.05, 2
    )


def test_stored_sketches_support_month_range_queries(spark):
    dump_df = spark.range(90_000).select(
        (col("id") % 50_000).cast("string").alias("patient_name"),
        lit("T1").alias("test_ordered"),
        format_string("1-%d-2025", floor(col("id") / 30_000) + 1).alias(
            "order_created_raw"
        ),
    )
    estimates_df = sketches.estimate_distinct_patients(
        sketches.patient_sketches(dump_df), date(2025, 2, 1)
    )
    actual = {month: n for test, month, n in estimates_df.collect() if test}
    expected = {date(2025, 2, 1): 30_000, date(2025, 3, 1): 30_000, None: 50_000}
    assert actual == pytest.approx(expected, rel=0.03)


def test_approx_month_overlap(spark, folder, rows):
    patients_by_month = defaultdict(set)
    for name, _, month in visits(rows):
        patients_by_month[month].add(name)
    actual = queries.approx_month_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(patients_by_month), 2)
    )
    for earlier_month, later_month, n_shared in actual:
        a = patients_by_month[earlier_month]
        b = patients_by_month[later_month]
        assert abs(n_shared - len(a & b)) <= 0.03 * len(a | b) + 2


def test_approx_frequent_names(spark, folder, rows):
    counts = Counter((c, row[c]) for row in rows for c in sketches.NAME_COLUMNS)
    counts = {key: n for key, n in counts.items() if key[1] is not None}
    actual = {
        (c, v): n for c, v, n in queries.approx_frequent_names(spark, folder).collect()
    }
    assert {key for key, n in counts.items() if n > 0.005 * len(rows)} <= set(actual)
    for key, n in actual.items():
        assert counts[key] >= 0.004 * len(rows)
        assert abs(n - counts[key]) <= 0.001 * len(rows)


def test_approx_turnaround_quantiles(spark, folder, rows):
    turnarounds = defaultdict(list)
    for row in rows:
        start, end = row["order_ts"], row["accession_ts"]
        if start and end and start <= end:
            turnarounds[row["facility_name"]].append((end - start).total_seconds())
    actual = queries.approx_turnaround_quantiles(spark, folder).collect()
    assert {row[0]: row.n_rows for row in actual} == {
        f: len(t) for f, t in turnarounds.items()
    }
    for facility, n_rows, *quantiles in actual:
        sorted_turnarounds = sorted(turnarounds[facility])
        tolerance = 0.01 * n_rows + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(sorted_turnarounds, value) + 1
            max_rank = bisect_right(sorted_turnarounds, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_rows <= max_rank + tolerance
            )
