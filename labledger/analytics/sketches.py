"""Approximate aggregations that shuffle only bounded-size sketches, not raw name columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.dates import truncate_to_month
from labledger.operators.enrich import filter_by_order_time
from labledger.storage.scratch import materialize

NAME_COLUMNS = ("patient_name", "physician_name", "facility_name", "created_by")

# Sketches of 2**14 entries have a standard error of about 0.8%.
_SKETCH_LG_K = 14
# Pre-merge sketches into this many buckets so no single task merges every partition's sketch.
_NUM_MERGE_BUCKETS = 256


def patient_sketches(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of patient names per test and month."""
    visits = _get_named_visits(dump, rules).filter(col("test_ordered").isNotNull())
    sketch = hll_sketch_agg(_patient_hash(), _SKETCH_LG_K)
    return visits.groupBy("test_ordered", "order_month").agg(sketch.alias("sketch"))


def estimate_distinct_patients(
    sketches: DataFrame, first_month: date = date.min, last_month: date = date.max
) -> DataFrame:
    """Estimate distinct patients per test and month in a month range; null keys mark totals."""
    in_range = sketches.filter(
        col("order_month").between(str(first_month), str(last_month))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return in_range.cube("test_ordered", "order_month").agg(
        estimate.alias("n_patients")
    )


def estimate_month_overlap(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the number of patient names shared by each pair of months, using theta sketches.

    The self-join runs on the merged sketches, one per calendar month, regardless of dump size.
    """
    sketches = (
        _get_named_visits(dump, rules)
        .groupBy("order_month", _merge_bucket())
        .agg(theta_sketch_agg(_patient_hash(), _SKETCH_LG_K).alias("sketch"))
        .groupBy("order_month")
        .agg(theta_union_agg("sketch", _SKETCH_LG_K).alias("sketch"))
        .withColumn("place", row_number().over(Window.orderBy("order_month")))
    )
    monthly_sketches = materialize(sketches, "month-sketches")
    earlier = monthly_sketches.toDF("earlier_month", "earlier_sketch", "place")
    later = monthly_sketches.toDF("later_month", "later_sketch", "place").filter(
        col("place") > 1
    )
    later = later.withColumn("place", explode(sequence(lit(1), col("place") - 1)))
    overlap = theta_sketch_estimate(
        theta_intersection("earlier_sketch", "later_sketch")
    )
    pairs = earlier.join(later, "place")
    return pairs.select("earlier_month", "later_month", overlap.alias("n_shared"))


def find_frequent_names(
    dump: DataFrame, columns: Sequence[str] = NAME_COLUMNS, min_share: float = 0.005
) -> DataFrame:
    """Return values that occur in more than ``min_share`` of all rows, with estimated ``n_rows``.

    The count error is under 10% of ``min_share``. Every value above the threshold is returned,
    and no value below 80% of it is.
    """
    # A frequent-items sketch with m counters has a count error of at most 3.5 / m of the rows.
    max_items_tracked = lit(math.ceil(35 / min_share))
    top_k = lit(math.ceil(1 / (0.8 * min_share)) + 1)
    partial_sketches = dump.groupBy(_merge_bucket()).agg(
        count("*").alias("all_rows"),
        *(
            call_function("approx_top_k_accumulate", col(c), max_items_tracked).alias(c)
            for c in columns
        ),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return (
        partial_sketches.unpivot("all_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("all_rows").alias("all_rows"), merged_sketch.alias("sketch"))
        .select("all_rows", "column_name", top_items.alias("name_value", "n_rows"))
        .filter(col("name_value").isNotNull())
        .filter(col("n_rows") > 0.9 * min_share * col("all_rows"))
        .drop("all_rows")
    )


def _get_named_visits(dump: DataFrame, rules: Rules) -> DataFrame:
    visits = filter_by_order_time(dump.filter(isnotnull("patient_name")), rules=rules)
    return visits.withColumn("order_month", truncate_to_month(col("order_ts")))


def _patient_hash() -> Column:
    """Hash the patient name, because sketches would otherwise ignore empty strings."""
    return xxhash64("patient_name")


def _merge_bucket() -> Column:
    return (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")
