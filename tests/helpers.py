"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labledger.schema import DUMP_SCHEMA, UPDATE_SCHEMA

# Disable broadcast joins and partition coalescing, so that joins are salted and groups are split.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

CREATOR_SCHEMA = "source_row long, created_by string, asm string, region string"
PHYSICIAN_SCHEMA = "source_row long, physician_name string, asm string, region string"
FILE_SCHEMA = "file_id long, file_name string, content string"
SHEET_SCHEMA = "file_id long, kind string, file_name string, content string"

# A billable open order. All people, places and orders in the tests are fictional.
DEFAULT_ORDER = {
    "order_number": "001",
    "patient_name": "P1",
    "physician_name": "D1",
    "facility_name": "H1",
    "country": "India",
    "created_by": "a@example.com",
    "payment_status": "Paid",
    "sample_category": "Service",
    "order_type": "MOU",
    "order_created_raw": "02-12-2025 10:00:00",
    "accession_raw": None,
    "collection_raw": None,
    "accession_status": "Ordered",
    "test_ordered": "T1",
    "amount": 100,
    "remarks": None,
}


def order(**overrides):
    row = DEFAULT_ORDER | overrides
    return row | {"amount": None if row["amount"] is None else Decimal(row["amount"])}


def update(update_id, changed_at, exported_at=None, **overrides):
    timestamps = {"changed_at": changed_at, "exported_at": exported_at or changed_at}
    timestamps = {
        name: datetime.fromisoformat(text) for name, text in timestamps.items()
    }
    return {"update_id": update_id, **timestamps, **order(**overrides)}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples using a Spark schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_dump(spark, *orders):
    return table(spark, orders, DUMP_SCHEMA)


def make_updates(spark, *updates):
    return table(spark, updates, UPDATE_SCHEMA)


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_values(df, column):
    return sorted(row[column] for row in df.collect())


def edits(a, b):
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@contextmanager
def stop_at_call(owner, method, number, after=False):
    """Inject a failure just before or after the n-th call of a method; expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original(*args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage run."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            counts.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_table(df, expected):
    """Assert that column names, types and rows match an Arrow table, ignoring row order."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def _to_multiset(arrow_table):
    columns = (
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in arrow_table.columns
    )
    return Counter(zip(*columns))
