"""Test the generic DataFrame operators, including their behaviour under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from labledger.operators import columns, dedup
from labledger.operators.joins import join_lookup, join_null_safe
from labledger.operators.ordered import SLICE_COLUMN, SortedSlices, exact_percentiles
from tests.helpers import collect_rows, table, collect_values

N_ROWS = 4000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows have a null key."""
    key = when(col("id") % 3 == 0, (col("id") % 40).cast("string"))
    return spark.range(N_ROWS, numPartitions=8).withColumn("key", key)


def max_partition_fraction(df, partition_col):
    return (
        max(row["count"] for row in df.groupBy(partition_col).count().collect())
        / df.count()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, skewed, how):
    lookup_df = table(
        spark, [(None, 1), (None, 2), ("3", 3), ("x", 4)], "key string, value int"
    )
    salted_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert collect_rows(salted_df) == collect_rows(
        join_null_safe(skewed, lookup_df, ["key"], how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, at_scale, skewed):
    lookup_df = table(spark, [(None, 1), ("3", 3)], "key string, value int")
    partition_id = spark_partition_id()
    assert (
        max_partition_fraction(join_null_safe(skewed, lookup_df, ["key"]), partition_id)
        > 0.66
    )
    assert (
        max_partition_fraction(join_lookup(skewed, lookup_df, ["key"]), partition_id)
        < 0.45
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_window_functions(at_scale, skewed, keys):
    df = skewed.withColumn("value", nullif(col("id") % 5, lit(2)))
    slices = SortedSlices.of(df, keys, ["id"])
    result = slices.with_previous("previous", ["value"]).with_running_total(
        "sum", col("value")
    )

    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = df.select(
        "*", lag(struct("value")).over(window), F.sum("value").over(window)
    )
    assert collect_rows(result.rows) == collect_rows(
        expected_df.toDF(*result.rows.columns).fillna(0, "sum")
    )
    assert max_partition_fraction(slices.sliced, SLICE_COLUMN) < 0.4


def test_exact_percentiles_do_not_interpolate(spark, at_scale):
    counts = [
        ("a", 1, 5),
        ("a", 2, 4),
        ("a", 9, 1),
        (None, 3, 1),
        (None, 4, 2),
        ("b", 7, 1),
    ]
    counts = table(spark, counts, "key string, value int, count long")
    result = exact_percentiles(
        counts, ["key"], "value", {"p50": 50, "p90": 90, "p91": 91}
    )
    assert set(collect_rows(result)) == {
        ("a", 1, 2, 9),
        (None, 4, 4, 4),
        ("b", 7, 7, 7),
    }


def test_first_row_per_key_preserves_null_values(spark):
    rows = [(2, "a", "x"), (1, "a", None), (4, None, "z"), (3, None, "y")]
    rows = table(spark, rows, "position int, key string, value string")
    deduplicated_df = dedup.first_row_per_key(rows, ["key"], "position")
    assert set(collect_rows(deduplicated_df)) == {(1, "a", None), (3, None, "y")}


def test_deduplication_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    rows = [(None, "a"), (None, "a"), ("", "a"), ("a", None)]
    rows = table(spark, rows, "`x.y` string, z string")
    assert set(collect_rows(dedup.count_duplicates(rows))) == {
        (None, "a", 2),
        ("", "a", 1),
        ("a", None, 1),
    }
    assert dedup.distinct_rows(rows).count() == 3
    assert dedup.distinct_rows(rows, ["z"]).count() == 2
    assert dedup.select_per_distinct_row(rows, lit(1)).count() == 3
    assert rows.select(dedup.row_digest(rows.columns)).distinct().count() == 3


def test_compress_and_expand_duplicates_round_trip(skewed):
    keys_df = skewed.select("key")
    compressed_df = dedup.compress_duplicates(keys_df, at_most=33)
    assert max(collect_values(compressed_df, "n_copies")) == 33
    assert collect_rows(dedup.expand_duplicates(compressed_df)) == collect_rows(keys_df)


def test_normalize_rename_and_ensure_columns(spark):
    raw_df = spark.range(1).select(
        lit("D1").alias("\t Doctor Name\xa0"), lit("x").alias("zone")
    )
    aliases = {"Doctor Name": "physician_name", "Zone": "region", "Absent": "other"}
    renamed_df = columns.rename_columns(columns.normalize_headers(raw_df), aliases)
    result = columns.ensure_columns(renamed_df, ["physician_name", "asm"])
    assert result.first().asDict() == {"physician_name": "D1", "zone": "x", "asm": None}


def test_format_dates_skips_missing_columns(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '0099-05-01 10:00' a, CAST(NULL AS TIMESTAMP_NTZ) b"
    )
    assert tuple(columns.format_dates(df, ["a", "b", "c"]).first()) == (
        "01-May-0099",
        None,
    )
