"""Sample turnaround times from order to collection to accession."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.dates import seconds_between
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import with_timestamps
from labledger.operators.joins import join_null_safe
from labledger.operators.ordered import exact_percentiles
from labledger.storage.scratch import materialize

# Maps each stage to its start and end timestamp columns.
STAGES = {
    "order_to_collection": ("order_ts", "collection_ts"),
    "collection_to_accession": ("collection_ts", "accession_ts"),
    "order_to_accession": ("order_ts", "accession_ts"),
}


def turnaround_by_test(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum seconds per test and stage.

    Negative durations are data entry errors: they are counted but excluded from the percentiles.
    """
    group_cols = ["test_ordered", "stage"]
    seconds = col("seconds")
    durations = [
        seconds_between(*map(col, ts_cols)).alias(name)
        for name, ts_cols in STAGES.items()
    ]
    timings = with_timestamps(dump, rules)
    timings = select_per_distinct_row(
        timings, "test_ordered", *durations, identity=dump.columns
    )
    timings = timings.unpivot("test_ordered", list(STAGES), "stage", "seconds")
    histogram = materialize(
        timings.dropna(subset="seconds").groupBy(*group_cols, seconds).count(), "waits"
    )

    totals = histogram.groupBy(*group_cols).agg(
        F.sum(when(seconds >= 0, col("count")).otherwise(0)).alias("n_timed"),
        F.sum(when(seconds < 0, col("count")).otherwise(0)).alias("n_negative"),
    )
    percentile_levels = {"p50_seconds": 50, "p90_seconds": 90, "max_seconds": 100}
    percentiles = exact_percentiles(
        histogram.filter(seconds >= 0), group_cols, "seconds", percentile_levels
    )
    return join_null_safe(totals, percentiles, group_cols)


def approx_turnaround_quantiles(
    dump: DataFrame, rules: Rules = DEFAULT_RULES, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-accession turnaround per facility with quantile sketches.

    Each value is an observed duration whose rank is off by at most ``rank_error`` times the
    facility's row count.
    """
    duration = seconds_between(col("order_ts"), col("accession_ts"))
    timings = with_timestamps(dump, rules).select(
        "facility_name", duration.alias("wait")
    )
    valid_duration = when(col("wait") >= 0, col("wait"))
    percentile_levels = [50, 90, 99]
    quantiles = percentile_approx(
        valid_duration, [p / 100 for p in percentile_levels], round(1 / rank_error)
    )
    return (
        timings.groupBy("facility_name")
        .agg(
            count(valid_duration).alias("n_rows"),
            *(
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(percentile_levels)
            ),
        )
        .filter(col("n_rows") > 0)
    )
